"""Queries for descriptive statistics, normality tests and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.generation import compute_measure_statistics
from gradelens.jobs.screening import screen_outliers
from gradelens.jobs.univariate import (
    format_iqr_outliers,
    compute_grade_histogram,
    round_to_two_decimals,
    format_zscore_outliers,
)
from gradelens.operators import descriptive, normality, outliers
from gradelens.operators.preparation import nullify_non_finite
from gradelens.operators.quantiles import fit_quantiles
from gradelens.plans.lineage import new_staging_path
from gradelens.pupils import (
    GRADE,
    MAJOR,
    MEASURES,
    BASE_STUDENT_COLUMNS,
    SCHOOL_YEAR,
    STUDENT_ID,
    major_counts,
)
from gradelens.settings import StudySettings
from gradelens.sources.tables import read_table


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five students ordered by ID."""
    students = nullify_non_finite(
        read_table(spark, sf_dir, "students").select(*BASE_STUDENT_COLUMNS), MEASURES
    )
    return descriptive.preview(students, STUDENT_ID).select(
        "row_no", *BASE_STUDENT_COLUMNS
    )


def describe_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    students = read_table(spark, sf_dir, "students")
    stats_df = compute_measure_statistics(students)
    n_rows = F.lit(students.count()).cast("bigint").alias("n_rows")
    return stats_df.select("column_name", n_rows, *stats_df.drop("column_name").columns)


def descriptive_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute central tendency and dispersion statistics for the grades, rounded to two decimals."""
    summary_df = outliers.with_fences(
        descriptive.describe(read_table(spark, sf_dir, "students"), [GRADE])
    )
    stats_df = summary_df.withColumn("value_range", F.col("maximum") - F.col("minimum"))
    stat_cols = (
        "mean",
        "median",
        "std_dev",
        "variance",
        "minimum",
        "maximum",
        "value_range",
        "q1",
        "q3",
        "iqr",
    )
    return stats_df.select("n", *round_to_two_decimals(*stat_cols))


def iqr_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the grade quartiles and the IQR fences used for outlier detection."""
    multiplier = StudySettings.iqr_multiplier
    quartiles_df = fit_quantiles(
        read_table(spark, sf_dir, "students"), GRADE, descriptive.QUARTILES
    )
    stat_cols = round_to_two_decimals("q1", "q3", "iqr", "lower_bound", "upper_bound")
    return outliers.with_fences(quartiles_df, multiplier).select(
        *stat_cols, F.lit(multiplier).alias("multiplier")
    )


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count students per major, ranked by descending frequency."""
    counts_df = descriptive.value_counts(read_table(spark, sf_dir, "students"), MAJOR)
    return counts_df.withColumnRenamed("count", "n_students")


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a grade histogram with 15 equal-width bins, including the mean and median as markers."""
    students = read_table(spark, sf_dir, "students")
    return compute_grade_histogram(students, descriptive.fit_summary(students, GRADE))


def boxplot_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for the grades, with counts of low and high z-score outliers."""
    students = read_table(spark, sf_dir, "students")
    limits_df = outliers.fit_limits(students, GRADE)
    box_plot_df = outliers.box_plot(
        outliers.flag_outliers(students, GRADE, limits_df), GRADE, limits_df
    )
    fence_cols = round_to_two_decimals("lower_bound", "upper_bound")
    return box_plot_df.select(
        "n",
        "q1",
        "median",
        "q3",
        *fence_cols,
        "whisker_low",
        "whisker_high",
        "n_low_z",
        "n_high_z",
    )


def outliers_iqr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students whose grade is outside the IQR fences."""
    return format_iqr_outliers(
        outliers.iqr_outliers(read_table(spark, sf_dir, "students"), GRADE)
    )


def outliers_zscore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students whose grade is more than two standard deviations from the mean."""
    return format_zscore_outliers(
        outliers.find_zscore_outliers(read_table(spark, sf_dir, "students"), GRADE)
    )


def outlier_method_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate the IQR and z-score outlier flags, with counts per major for each combination."""
    students = read_table(spark, sf_dir, "students")
    flag_cols = ["type_iqr", "type_z"]
    flagged_df = outliers.flag_outliers(
        students, GRADE, outliers.fit_limits(students, GRADE)
    ).fillna("none", flag_cols)
    return flagged_df.groupBy(*flag_cols).agg(
        F.count("*").alias("n_students"),
        *major_counts(),
        F.min(GRADE).alias("least_grade"),
        F.max(GRADE).alias("greatest_grade"),
    )


def shapiro_wilk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on each measure over all students."""
    results_df = normality.shapiro_wilk(read_table(spark, sf_dir, "students"), MEASURES)
    return results_df.select(
        "column_name",
        "n",
        round_half_even("statistic", 4),
        round_half_even("p_value", 4),
        "is_normal",
        "p_reliable",
    )


def shapiro_wilk_sampled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on a random sample of each measure, small enough for a reliable p-value."""
    results_df = normality.shapiro_wilk_sampled(
        read_table(spark, sf_dir, "students"), MEASURES, STUDENT_ID
    )
    return results_df.select(
        "column_name",
        "n",
        "n_sampled",
        round_half_even("statistic", 4),
        round_half_even("p_value", 4),
        "is_normal",
        "sample_ids",
    )


def approx_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles of both measures per school year in a single pass."""
    students_with_year = read_table(spark, sf_dir, "students").filter(
        F.col(SCHOOL_YEAR).isNotNull()
    )
    quartiles_df = descriptive.estimate_quartiles(
        students_with_year, MEASURES, [SCHOOL_YEAR]
    )
    return quartiles_df.select(
        SCHOOL_YEAR, "column_name", "n", "minimum", "q1", "median", "q3", "maximum"
    )


def approx_outliers_iqr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count outliers per event type, using IQR fences computed from approximate quartiles."""
    events = read_table(spark, sf_dir, "events").filter(F.col("event_type").isNotNull())
    return screen_outliers(
        events, "value", ["event_type"], new_staging_path(spark, "screening")
    ).summary()
