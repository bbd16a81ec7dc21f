"""Univariate analysis of grades: descriptive statistics, distribution and outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.census import GRADES, GroupStatistics
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators.descriptive import fit_summary, histogram
from gradelens.operators.outliers import (
    box_plot,
    flag_outliers,
    is_outside_fences,
    with_fences,
    with_z_threshold,
)
from gradelens.operators.preparation import nullify_non_finite
from gradelens.plans.lineage import keep, materialize
from gradelens.pupils import ATTENDANCE, GRADE, MAJOR, BASE_STUDENT_COLUMNS, STUDENT_ID
from gradelens.sources.archived_reports import Z_OUTLIERS
from gradelens.sources.reports import Report, new_report

GRADE_LABEL = "Average grade (/20)"


def run_univariate(
    students: DataFrame,
    folder: str,
    scope: AnalysisScope = AnalysisScope(),
    census: GroupStatistics | None = None,
) -> Report:
    """Write the univariate report, with the tables `iqr_outliers`, `z_outliers`, `histogram` and `box_plot`.

    As in every analysis, group statistics are computed unless `census` supplies them for the same students and scope.
    """
    census = census or GroupStatistics(students, scope, [GRADES])
    by = census.scope.by
    scoped_students = census.pupils
    scope = census.scope
    thresholds = _with_outlier_thresholds(keep(census.grade_summary(), by), scope)
    flagged = flag_grade_outliers(scoped_students, thresholds, scope)
    outliers = materialize(
        flagged.filter(is_outside_fences(GRADE) | F.col("type_z").isNotNull())
    )
    with new_report(students.sparkSession, folder) as report:
        report.write_tables(
            {
                "iqr_outliers": format_iqr_outliers(
                    outliers.filter(is_outside_fences(GRADE)), *by
                ),
                Z_OUTLIERS: format_zscore_outliers(
                    outliers.filter(F.col("type_z").isNotNull()), *by
                ),
                "histogram": lambda: compute_grade_histogram(
                    scoped_students, thresholds, *by
                ),
                "box_plot": box_plot(flagged, GRADE, thresholds, by),
            }
        )
        report.write_summary(report.table("box_plot").select(*by, *_summary_sections()))
    return report


def compute_grade_thresholds(students: DataFrame, scope: AnalysisScope) -> DataFrame:
    """Return each group's grade summary with the IQR fences and z-score threshold for its settings."""
    return _with_outlier_thresholds(fit_summary(students, GRADE, scope.by), scope)


def flag_grade_outliers(
    students: DataFrame, thresholds: DataFrame, scope: AnalysisScope
) -> DataFrame:
    """Add IQR and z-score outlier flags to each graded student, given the output of `compute_grade_thresholds`."""
    return flag_outliers(
        students, GRADE, thresholds, scope.by, z_margin=scope.settings.limit_margin
    )


def format_iqr_outliers(outliers: DataFrame, *by: str) -> DataFrame:
    """Select the report columns for IQR outliers: their unrounded values and outlier type (low or high)."""
    return nullify_non_finite(outliers, [ATTENDANCE]).select(
        *by, *BASE_STUDENT_COLUMNS, "type_iqr"
    )


def format_zscore_outliers(outliers: DataFrame, *by: str) -> DataFrame:
    """Select the report columns for z-score outliers, with numbers rounded to two decimals."""
    return nullify_non_finite(outliers, [ATTENDANCE]).select(
        *by,
        STUDENT_ID,
        *round_to_two_decimals(GRADE, ATTENDANCE),
        MAJOR,
        *round_to_two_decimals("z_score"),
        "type_z",
    )


def compute_grade_histogram(
    students: DataFrame, summary: DataFrame, *by: str
) -> DataFrame:
    """Return the grade histogram bins, with the mean and median as chart markers."""
    bins = histogram(students, GRADE, summary, by).withColumnRenamed(
        "count", "n_students"
    )
    return bins.select(
        *by,
        "bin_no",
        "lower_edge",
        "upper_edge",
        "n_students",
        *round_to_two_decimals("mean", "median"),
    )


def round_to_two_decimals(*columns: str) -> list[Column]:
    return [round_half_even(column, 2) for column in columns]


def _with_outlier_thresholds(summary: DataFrame, scope: AnalysisScope) -> DataFrame:
    summary_with_fences = with_fences(
        scope.with_settings(summary), F.col("iqr_multiplier")
    )
    return with_z_threshold(summary_with_fences, F.col("zscore_threshold"))


def _summary_sections() -> list[Column]:
    statistics = F.struct(
        "n",
        *round_to_two_decimals("mean", "median", "std_dev", "variance"),
        round_half_even(F.col("maximum") - F.col("minimum"), 2).alias("range"),
        *round_to_two_decimals("minimum", "maximum", "q1"),
        round_half_even(F.col("median"), 2).alias("q2"),
        *round_to_two_decimals("q3", "iqr"),
    )
    iqr_params = F.struct(
        *round_to_two_decimals("q1", "q3", "iqr", "lower_bound", "upper_bound"),
        F.col("iqr_multiplier").alias("multiplier"),
    )
    zscore_params = F.struct(*round_to_two_decimals("mean", "std_dev"), "z_threshold")
    return [
        F.lit(GRADE).alias("indicator"),
        F.lit(GRADE_LABEL).alias("indicator_label"),
        statistics.alias("descriptive_statistics"),
        F.struct(
            iqr_params.alias("parameters"), F.col("n_iqr_outliers").alias("n_outliers")
        ).alias("iqr_detection"),
        F.struct(
            zscore_params.alias("parameters"), F.col("n_z_outliers").alias("n_outliers")
        ).alias("zscore_detection"),
    ]
