"""Correlation and regression queries for grade against attendance across all students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.bivariate import (
    INTERVAL_COLUMN_ALIASES,
    list_counter_examples,
    fit_grade_regression,
    compute_grade_residuals,
    list_top_residuals,
)
from gradelens.operators import correlation, intervals, regression
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    NEWCOMER_ID,
    SCHOOL_YEAR,
    STUDENT_ID,
    deduplicate_newcomers,
)
from gradelens.sources.tables import read_table

_INTERVAL_COLUMNS = ("predicted_grade", "lower_grade", "upper_grade")


def pearson_corr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation and its p-value."""
    result = correlation.pearson(
        read_table(spark, sf_dir, "students"), ATTENDANCE, GRADE
    )
    return result.select(
        "n",
        round_half_even("pearson_r", 4),
        round_half_even("pearson_p", 4).alias("p_value"),
    )


def spearman_corr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation and its p-value."""
    result = correlation.spearman(
        read_table(spark, sf_dir, "students"), ATTENDANCE, GRADE
    )
    return result.select(
        "n",
        round_half_even("spearman_rho", 4),
        round_half_even("spearman_p", 4).alias("p_value"),
    )


def approx_spearman(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the Spearman correlation per school year using binned ranks."""
    students_with_year = read_table(spark, sf_dir, "students").filter(
        F.col(SCHOOL_YEAR).isNotNull()
    )
    return correlation.estimate_spearman(
        students_with_year, ATTENDANCE, GRADE, STUDENT_ID, [SCHOOL_YEAR]
    ).drop("spearman_p")


def auto_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation if both measures are normally distributed, otherwise Spearman."""
    result = correlation.auto_correlation(
        read_table(spark, sf_dir, "students"), ATTENDANCE, GRADE
    )
    return result.select(
        "n",
        "method_used",
        round_half_even("coefficient", 4),
        round_half_even("p_value", 4),
    )


def correlation_strength(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Pearson correlation with its strength, direction and a text interpretation."""
    result = correlation.pearson(
        read_table(spark, sf_dir, "students"), ATTENDANCE, GRADE
    )
    interpretation = correlation.interpretation(
        "Attendance", "grade", F.lit(correlation.PEARSON), F.col("pearson_r")
    )
    return correlation.with_strength(result, "pearson_r").select(
        round_half_even("pearson_r", 4),
        "strength",
        "direction",
        interpretation.alias("interpretation"),
    )


def ols_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an OLS regression of grade on attendance and return the statistics needed to evaluate and reuse it."""
    return regression.build_line_report(
        fit_grade_regression(read_table(spark, sf_dir, "students")),
        "attendance",
        "grade",
    )


def ols_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's predicted grade and residual."""
    residuals = regression.round_residuals(_compute_residuals(spark, sf_dir))
    return residuals.select(
        STUDENT_ID, F.col("predicted").alias("predicted_grade"), "residual"
    )


def residual_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students whose absolute residual exceeds the outlier threshold."""
    return (
        _compute_residuals(spark, sf_dir)
        .filter("off_trend")
        .select(STUDENT_ID, ATTENDANCE, GRADE, "residual", "threshold")
    )


def counter_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return high-attendance underperformers and low-attendance overperformers, ranked by absolute residual."""
    return list_counter_examples(
        read_table(spark, sf_dir, "students"), _compute_residuals(spark, sf_dir)
    )


def top_surprises(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three students with the largest absolute residuals."""
    return list_top_residuals(_compute_residuals(spark, sf_dir))


def prediction_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each newcomer's grade from attendance, with a 95% prediction interval."""
    newcomers = deduplicate_newcomers(
        read_table(spark, sf_dir, "newcomers"), ATTENDANCE
    )
    predictions = intervals.with_intervals(
        newcomers, ATTENDANCE, _fit_published_line(spark, sf_dir)
    )
    return predictions.withColumnsRenamed(INTERVAL_COLUMN_ALIASES).select(
        NEWCOMER_ID, *_INTERVAL_COLUMNS
    )


def prediction_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the regression line and its 95% prediction band at 200 attendance values for plotting."""
    band = intervals.prediction_band(_fit_published_line(spark, sf_dir))
    return band.withColumnsRenamed(INTERVAL_COLUMN_ALIASES).select(
        "point_no", ATTENDANCE, *_INTERVAL_COLUMNS
    )


def prediction_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the attendance range in which grade predictions are precise enough to use."""
    reliability = intervals.round_reliability(
        intervals.with_reliability(_fit_published_line(spark, sf_dir))
    )
    return reliability.select(
        "n",
        "rmse",
        *intervals.HALF_WIDTH_COLUMNS,
        "globally_unreliable",
        *intervals.X_LIMIT_COLUMNS,
    )


def extreme_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the attendance bounds outside which the regression has little supporting data."""
    return prediction_reliability(spark, sf_dir).select(
        "n", "supported_low", "supported_high"
    )


def interval_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well prediction intervals fitted on earlier years cover each year's grades."""
    return intervals.compute_interval_coverage(
        read_table(spark, sf_dir, "students"), ATTENDANCE, GRADE, SCHOOL_YEAR
    )


def _compute_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    students = read_table(spark, sf_dir, "students")
    return compute_grade_residuals(students, fit_grade_regression(students))


def _fit_published_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    return regression.round_line(
        fit_grade_regression(read_table(spark, sf_dir, "students"))
    )
