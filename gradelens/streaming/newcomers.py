"""Streaming statistics, alerts and major recommendations for newly enrolled pupils.

Duplicates can arrive at any time and late rows must still be counted, so no watermark is used: it would drop
rows based on arrival time. The deduplication state holds one id per pupil that passes the job's filters.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradelens.functions.numeric import EPSILON, bin_number, clip
from gradelens.jobs.orientation import suggest_majors
from gradelens.operators.anchors import Anchors
from gradelens.operators.comoments import comoments
from gradelens.operators.descriptive import HISTOGRAM_BINS, moment_aggregates
from gradelens.operators.logistic import fit_logistic
from gradelens.operators.outliers import fit_z_limits, flag_outliers
from gradelens.operators.preparation import filter_complete_rows, stack_columns
from gradelens.operators.regression import line_from_comoments
from gradelens.operators.scaling import fit_scaler
from gradelens.plans.copies import deduplicate_by_key
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    LITERARY,
    MEASURES,
    NEWCOMER_ID,
    SCHOOL_ID,
    SCIENTIFIC,
    deduplicate_newcomers,
    labelled,
)
from gradelens.settings import CohortSpec, MeasureDistribution, StudySettings
from gradelens.streaming.home import StreamContext

LATENESS_THRESHOLD = timedelta(days=14)

_STATISTICS_KEYS = (SCHOOL_ID, "column_name")
_WEEKLY_KEYS = ("week_start", "bin_no")
_MONTHLY_KEYS = ("month_start", "anchor_id")


def start_school_statistics(
    newcomers: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Maintain the count, mean, standard deviation, min and max of both measures for each school."""
    values = stack_columns(_select_school_measures(newcomers), MEASURES, [SCHOOL_ID])
    statistics = values.groupBy(*_STATISTICS_KEYS).agg(
        *moment_aggregates(F.col("value"))
    )
    return [context.keep_current("statistics", statistics, _STATISTICS_KEYS)]


def read_school_statistics(context: StreamContext) -> DataFrame:
    """Return the latest statistics, one row per school and measure."""
    return context.current("statistics", _STATISTICS_KEYS)


def start_school_regressions(
    newcomers: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Maintain a least-squares regression of grade on attendance for each school."""
    models = line_from_comoments(
        comoments(_select_school_measures(newcomers), ATTENDANCE, GRADE, [SCHOOL_ID])
    )
    return [context.keep_current("lines", models, [SCHOOL_ID])]


def read_school_regressions(context: StreamContext) -> DataFrame:
    """Return the latest models in the same format as `fit_line`, usable for prediction intervals."""
    return context.current("lines", [SCHOOL_ID])


def start_weekly_histogram(
    newcomers: DataFrame,
    context: StreamContext,
    grade_distribution: MeasureDistribution = CohortSpec.grade,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> list[StreamingQuery]:
    """Maintain a histogram of clipped grades for each enrolment week, counting late rows separately.

    Late and undated rows are also written to a quarantine table with a `reason` column.
    """
    is_undated = F.col("enrolled_at").isNull()
    is_late = F.col("sent_at") > F.col("enrolled_at") + F.lit(late_after)
    quarantined = newcomers.filter(is_undated | is_late).withColumn(
        "reason", F.when(is_undated, "undated").otherwise("late")
    )

    enrolment_date = F.col("enrolled_at").cast("date")
    low = grade_distribution.minimum
    high = grade_distribution.maximum
    valid_rows = deduplicate_newcomers(
        filter_complete_rows(newcomers, [GRADE]).filter(~is_undated),
        GRADE,
        "enrolled_at",
        "sent_at",
    )
    counts = valid_rows.groupBy(
        F.date_sub(enrolment_date, F.weekday(enrolment_date)).alias("week_start"),
        bin_number(clip(GRADE, low, high), low, high, HISTOGRAM_BINS).alias("bin_no"),
    ).agg(F.count_if(~is_late).alias("n_on_time"), F.count_if(is_late).alias("n_late"))
    return [
        context.keep_current("weekly_counts", counts, _WEEKLY_KEYS),
        context.append("set_aside", deduplicate_by_key(quarantined, NEWCOMER_ID)),
    ]


def read_weekly_histogram(context: StreamContext) -> DataFrame:
    """Return `n_on_time` and `n_late` for each week and non-empty bin."""
    return context.current("weekly_counts", _WEEKLY_KEYS)


def read_quarantined_rows(context: StreamContext) -> DataFrame:
    """Return the deduplicated late and undated rows."""
    return context.appended("set_aside")


def start_outlier_alerts(
    newcomers: DataFrame,
    students: DataFrame,
    context: StreamContext,
    threshold: float = StudySettings.zscore_threshold,
) -> list[StreamingQuery]:
    """Append one alert per newcomer whose grade is a z-score outlier relative to their school's existing pupils."""
    group_cols = [SCHOOL_ID]
    z_limits = context.fitted_once(
        "norms",
        lambda: fit_z_limits(
            students.dropna(subset=group_cols), GRADE, group_cols, threshold
        ),
    )
    outliers = flag_outliers(
        newcomers, GRADE, z_limits, group_cols, z_margin=EPSILON
    ).filter(F.col("type_z").isNotNull())
    return [
        context.append(
            "alerts",
            deduplicate_newcomers(outliers, SCHOOL_ID, GRADE, "z_score", "type_z"),
        )
    ]


def read_outlier_alerts(context: StreamContext) -> DataFrame:
    """Return one row per newcomer flagged as an outlier, with `z_score` and `type_z`."""
    return context.appended("alerts")


def start_profile_counts(
    newcomers: DataFrame,
    students: DataFrame,
    anchors: DataFrame,
    context: StreamContext,
) -> list[StreamingQuery]:
    """Maintain newcomer counts by enrolment month and nearest anchor, using a scaler fitted on existing pupils."""
    scaler = context.fitted_once("scaler", lambda: fit_scaler(students, MEASURES))
    profiles = Anchors.load(
        context.fitted_once("anchors", lambda: anchors), MEASURES, scaler
    )
    valid_rows = filter_complete_rows(newcomers, MEASURES).filter(
        F.col("enrolled_at").isNotNull()
    )
    assigned = profiles.assign(
        deduplicate_newcomers(valid_rows, *MEASURES, "enrolled_at")
    )
    month = F.trunc(F.col("enrolled_at").cast("date"), "month").alias("month_start")
    counts = assigned.groupBy(month, "anchor_id").agg(F.count("*").alias("n_newcomers"))
    return [context.keep_current("monthly_counts", counts, _MONTHLY_KEYS)]


def read_profile_counts(context: StreamContext) -> DataFrame:
    """Return the monthly counts per anchor, with `month_share` as the fraction of the month's total."""
    month_total = F.sum("n_newcomers").over(Window.partitionBy("month_start"))
    return context.current("monthly_counts", _MONTHLY_KEYS).withColumn(
        "month_share", F.col("n_newcomers") / month_total
    )


def start_advice_check(
    newcomers: DataFrame, students: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Score each newcomer with teacher advice. Disagreements go to a separate partition, the review queue."""
    model = context.fitted_once(
        "model", lambda: fit_logistic(labelled(students), MEASURES)
    )
    advice = F.col("teacher_advice")
    with_advice = filter_complete_rows(newcomers, MEASURES).filter(
        advice.isin(SCIENTIFIC, LITERARY)
    )
    scored = suggest_majors(with_advice, model).filter(F.col("probability").isNotNull())
    deduplicated = deduplicate_newcomers(
        scored, "teacher_advice", "probability", "suggested_major"
    )
    with_review_flag = deduplicated.withColumn(
        "needs_review", F.col("suggested_major") != advice
    )
    return [context.append("cases", with_review_flag, ["needs_review"])]


def read_advice_check(context: StreamContext) -> DataFrame:
    """Return all scored newcomers with their `needs_review` flag."""
    return context.appended("cases")


def read_review_queue(context: StreamContext) -> DataFrame:
    """Return the newcomers whose suggested major differs from the teacher's advice."""
    return read_advice_check(context).filter("needs_review")


def _select_school_measures(newcomers: DataFrame) -> DataFrame:
    return deduplicate_newcomers(
        newcomers.filter(F.col(SCHOOL_ID).isNotNull()), SCHOOL_ID, *MEASURES
    )
