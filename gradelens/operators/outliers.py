"""Outlier detection using Tukey's fences and z-scores.

Multipliers and thresholds may be constants, or columns of the summary when they vary by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import EPSILON
from gradelens.operators.descriptive import QUARTILES, fit_moments, fit_summary
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.quantiles import fit_quantiles
from gradelens.plans.lookup import join_model, join_on_group_keys
from gradelens.settings import StudySettings


def side(
    value: Column, lower_bound: Column, upper_bound: Column, margin: float
) -> Column:
    """Return 'low' or 'high' if the value is beyond that bound by more than `margin`, otherwise null."""
    return F.when(value < lower_bound - margin, "low").when(
        value > upper_bound + margin, "high"
    )


def is_outside_fences(column: str) -> Column:
    """Match the rows where `flag_outliers` sets `type_iqr`, using comparisons that allow predicate pushdown."""
    value = F.col(column)
    return (value < F.col("lower_bound") - EPSILON) | (
        value > F.col("upper_bound") + EPSILON
    )


def with_fences(
    summary: DataFrame, multiplier: Column | float = StudySettings.iqr_multiplier
) -> DataFrame:
    """Add `iqr`, `lower_bound` and `upper_bound` to a summary that has `q1` and `q3`."""
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = (q3 - q1) * multiplier
    return summary.withColumns(
        {
            "iqr": q3 - q1,
            "lower_bound": q1 - fence_offset,
            "upper_bound": q3 + fence_offset,
        }
    )


def with_z_threshold(
    summary: DataFrame, threshold: Column | float = StudySettings.zscore_threshold
) -> DataFrame:
    """Add `z_threshold` to a summary that has `mean` and `std_dev`."""
    return summary.withColumn("z_threshold", F.lit(threshold))


def fit_z_limits(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    threshold: float = StudySettings.zscore_threshold,
) -> DataFrame:
    """Compute only the z-score limits, which need a single pass and no quantiles."""
    return with_z_threshold(fit_moments(df, column, by), threshold)


def fit_limits(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    multiplier: float = StudySettings.iqr_multiplier,
    threshold: float = StudySettings.zscore_threshold,
) -> DataFrame:
    """Compute the column's summary statistics with both the IQR and z-score limits."""
    return with_z_threshold(
        with_fences(fit_summary(df, column, by), multiplier), threshold
    )


def flag_outliers(
    df: DataFrame,
    column: str,
    limits: DataFrame,
    by: Sequence[str] = (),
    z_margin: float = 0.0,
    fence_margin: float = EPSILON,
) -> DataFrame:
    """Check each row with a finite value against the rules in `limits`. `df` may be a streaming DataFrame.

    Fences add `type_iqr`; a z threshold adds `z_score` and `type_z`. Each type is 'low', 'high' or null. The
    applied limits are included in the output. Z-scores are null for a constant column.
    """
    value = F.col(column)
    flag_columns = {}
    limit_columns = []
    if "lower_bound" in limits.columns:
        limit_columns += ["lower_bound", "upper_bound"]
        flag_columns["type_iqr"] = side(
            value, F.col("lower_bound"), F.col("upper_bound"), fence_margin
        )
    if "z_threshold" in limits.columns:
        limit_columns += ["mean", "std_dev", "z_threshold"]
        flag_columns["z_score"] = F.try_divide(value - F.col("mean"), F.col("std_dev"))
        flag_columns["type_z"] = side(
            flag_columns["z_score"],
            -F.col("z_threshold"),
            F.col("z_threshold"),
            z_margin,
        )
    group_sizes = (
        limits.select(*by, F.col("n").alias("count")) if "n" in limits.columns else None
    )
    return join_model(
        filter_complete_rows(df, [column]),
        limits.select(*by, *limit_columns),
        by,
        sizes=group_sizes,
    ).withColumns(flag_columns)


def iqr_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    multiplier: float = StudySettings.iqr_multiplier,
) -> DataFrame:
    """Return the rows outside Tukey's fences."""
    fences = with_fences(fit_quantiles(df, column, QUARTILES, by), multiplier)
    return flag_outliers(df, column, fences, by).filter(is_outside_fences(column))


def find_zscore_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    threshold: float = StudySettings.zscore_threshold,
) -> DataFrame:
    """Return the rows more than `threshold` sample standard deviations from the mean."""
    limits = fit_z_limits(df, column, by, threshold)
    return flag_outliers(df, column, limits, by).filter(F.col("type_z").isNotNull())


def box_plot(
    flagged_df: DataFrame, column: str, limits: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add whiskers and outlier counts, computed from the flagged rows, to the IQR and z-score limits.

    Each whisker extends to the most extreme value inside its fence, but never ends inside the box.
    """
    inlier_value = F.when(F.col("type_iqr").isNull(), F.col(column))
    box_stats = flagged_df.groupBy(*by).agg(
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.count("type_iqr").alias("n_iqr_outliers"),
        F.count("type_z").alias("n_z_outliers"),
        F.count_if(F.col("type_z") == "low").alias("n_low_z"),
        F.count_if(F.col("type_z") == "high").alias("n_high_z"),
    )
    return join_on_group_keys(box_stats, limits, by).withColumns(
        {
            "whisker_low": F.least("whisker_low", "q1"),
            "whisker_high": F.greatest("whisker_high", "q3"),
        }
    )
