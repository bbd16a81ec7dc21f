"""Bivariate analysis of attendance and grade: correlation, regression, prediction intervals and residual outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.census import TREND, GroupStatistics
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators.correlation import auto_correlation, interpretation
from gradelens.operators.intervals import (
    HALF_WIDTH_COLUMNS,
    X_LIMIT_COLUMNS,
    prediction_band,
    round_reliability,
    with_reliability,
)
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.quantiles import fit_quantiles
from gradelens.operators.regression import (
    round_line,
    counter_examples,
    fit_line,
    line_from_comoments,
    build_line_report,
    residual_threshold,
    top_surprises,
    with_residuals,
)
from gradelens.plans.lookup import left_join_all, colocate_groups
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MAJOR,
    MEASURES,
    BASE_STUDENT_COLUMNS,
    STUDENT_ID,
)
from gradelens.sources.reports import Report, new_report

# Counter-example categories: high attendance with a low grade, and low attendance with a high grade.
HIGH_ATTENDANCE_FAIL = "high_attendance_fail"
LOW_ATTENDANCE_SUCCEED = "low_attendance_succeed"

INTERVAL_COLUMN_ALIASES = {
    "x": ATTENDANCE,
    "predicted": "predicted_grade",
    "lower": "lower_grade",
    "upper": "upper_grade",
}


def run_bivariate(
    students: DataFrame,
    folder: str,
    scope: AnalysisScope = AnalysisScope(),
    census: GroupStatistics | None = None,
) -> Report:
    """Write the bivariate report, with the tables `correlation`, `line`, `residuals`, `prediction_band`,
    `counter_examples` and `top_surprises`.
    """
    census = census or GroupStatistics(students, scope, [TREND])
    group_cols, scoped_df, scope = census.scope.by, census.pupils, census.scope
    regression_df = scope.with_settings(line_from_comoments(census.comoments()))
    residuals_df = compute_grade_residuals(scoped_df, regression_df, scope)
    with new_report(students.sparkSession, folder) as report:
        report.write_tables(
            {
                "correlation": lambda: auto_correlation(
                    scoped_df, ATTENDANCE, GRADE, group_cols, sums=regression_df
                ),
                "line": regression_df,
                "residuals": residuals_df.withColumnsRenamed(
                    INTERVAL_COLUMN_ALIASES
                ).drop(MAJOR),
                "prediction_band": prediction_band(
                    round_line(regression_df), group_cols
                ).withColumnsRenamed(INTERVAL_COLUMN_ALIASES),
                "counter_examples": lambda: _select_counter_examples(
                    residuals_df, census.attendance_medians(), scope
                ),
                "top_surprises": list_top_residuals(residuals_df, scope),
            }
        )
        report.write_summary(_build_summary(report, regression_df, scope))
    return report


def fit_grade_regression(
    students: DataFrame, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Fit a linear regression of grade on attendance for each group and attach the group's settings."""
    return scope.with_settings(fit_line(students, ATTENDANCE, GRADE, scope.by))


def compute_grade_residuals(
    students: DataFrame,
    regression_df: DataFrame,
    scope: AnalysisScope = AnalysisScope(),
) -> DataFrame:
    """Compute each student's residual against the `fit_grade_regression` result and flag outliers."""
    sigma = F.col("residual_threshold_sigma")
    margin = scope.settings.limit_margin
    return with_residuals(
        students.select(*scope.by, *BASE_STUDENT_COLUMNS),
        ATTENDANCE,
        GRADE,
        regression_df,
        scope.by,
        sigma,
        margin,
    )


def list_counter_examples(
    students: DataFrame, residuals_df: DataFrame, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Return the students who contradict their group's trend, in the report schema."""
    medians_df = fit_quantiles(
        filter_complete_rows(students, MEASURES), ATTENDANCE, {"median": 0.5}, scope.by
    )
    return _select_counter_examples(residuals_df, medians_df, scope)


def list_top_residuals(
    residuals_df: DataFrame, scope: AnalysisScope = AnalysisScope()
) -> DataFrame:
    """Return the three students with the largest absolute residuals in each group, in the report schema."""
    return top_surprises(residuals_df, STUDENT_ID, scope.by).select(
        *scope.by, "list_rank", STUDENT_ID, *_residual_report_columns()
    )


def _select_counter_examples(
    residuals_df: DataFrame, medians_df: DataFrame, scope: AnalysisScope
) -> DataFrame:
    group_cols = scope.by
    margin = scope.settings.limit_margin
    counter_examples_df = counter_examples(
        residuals_df,
        ATTENDANCE,
        STUDENT_ID,
        medians_df,
        group_cols,
        (HIGH_ATTENDANCE_FAIL, LOW_ATTENDANCE_SUCCEED),
        margin,
    )
    return counter_examples_df.select(
        *group_cols, STUDENT_ID, "kind", "list_rank", *_residual_report_columns()
    )


def _residual_report_columns() -> list[Column | str]:
    return [
        ATTENDANCE,
        GRADE,
        F.col("predicted").alias("predicted_grade"),
        "residual",
        MAJOR,
    ]


def _build_summary(
    report: Report, regression_df: DataFrame, scope: AnalysisScope
) -> DataFrame:
    group_cols = scope.by

    def nest_as_struct(name: str, metrics_df: DataFrame) -> DataFrame:
        return metrics_df.select(
            *group_cols, F.struct(*metrics_df.drop(*group_cols).columns).alias(name)
        )

    reliability_df = round_reliability(
        with_reliability(round_line(regression_df), F.col("pi_half_width_alert"))
    ).select(
        *group_cols,
        "pi_half_width_alert",
        "globally_unreliable",
        *HALF_WIDTH_COLUMNS,
        round_half_even(F.col("x_min"), 1).alias("attendance_min"),
        round_half_even(F.col("x_max"), 1).alias("attendance_max"),
        *X_LIMIT_COLUMNS,
    )
    threshold = residual_threshold(F.col("residual_threshold_sigma"))
    grouped_counter_examples = report.table("counter_examples").groupBy(*group_cols)
    top_residuals_df = report.table("top_surprises")
    residual_struct = F.struct(*top_residuals_df.drop(*group_cols).columns)
    section_dfs = [
        nest_as_struct(
            "regression",
            build_line_report(regression_df, "attendance", "grade", group_cols),
        ),
        nest_as_struct("reliability", reliability_df),
        regression_df.select(
            *group_cols, round_half_even(threshold, 2).alias("residual_threshold")
        ),
        grouped_counter_examples.agg(
            *(
                F.count_if(F.col("kind") == kind).alias(kind)
                for kind in (HIGH_ATTENDANCE_FAIL, LOW_ATTENDANCE_SUCCEED)
            )
        ),
        colocate_groups(top_residuals_df, group_cols)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(residual_struct)).alias("top_surprises")),
    ]
    count_cols = (
        F.coalesce(kind, F.lit(0)).alias(f"n_{kind}")
        for kind in (HIGH_ATTENDANCE_FAIL, LOW_ATTENDANCE_SUCCEED)
    )
    return left_join_all(report.table("correlation"), section_dfs, group_cols).select(
        *group_cols,
        F.struct(F.lit(ATTENDANCE).alias("x"), F.lit(GRADE).alias("y")).alias(
            "variables"
        ),
        F.struct(_normality("x").alias(ATTENDANCE), _normality("y").alias(GRADE)).alias(
            "normality"
        ),
        _correlation_struct().alias("correlation"),
        "regression",
        "reliability",
        F.struct("residual_threshold", *count_cols, "top_surprises").alias(
            "counter_examples"
        ),
    )


def _rounded_metric(column: str, alias: str) -> Column:
    return round_half_even(F.col(column), 4).alias(alias)


def _normality(axis: str) -> Column:
    normality_col = f"{axis}_normality"
    return F.struct(
        F.lit("Shapiro-Wilk").alias("test"),
        _rounded_metric(f"{normality_col}.statistic", "statistic"),
        _rounded_metric(f"{normality_col}.p_value", "p_value"),
        F.col(f"{normality_col}.is_normal").alias("normal"),
        f"{normality_col}.p_reliable",
    )


def _correlation_struct() -> Column:
    return F.struct(
        "method_used",
        round_half_even("coefficient", 4),
        round_half_even("p_value", 4),
        "strength",
        "direction",
        interpretation(
            "Attendance", "grade", F.col("method_used"), F.col("coefficient")
        ).alias("interpretation"),
        F.struct(
            _rounded_metric("pearson_r", "r"), _rounded_metric("pearson_p", "p")
        ).alias("pearson"),
        F.struct(
            _rounded_metric("spearman_rho", "rho"), _rounded_metric("spearman_p", "p")
        ).alias("spearman"),
    )
