"""Co-moments: sufficient statistics for correlation and simple linear regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.numeric import clip, stable_mean
from gradelens.operators.preparation import filter_complete_rows


def comoments(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate complete pairs per group into `n`, each variable's mean, min and max, and the centred sums `ss_x`,
    `ss_y` and `ss_xy`, which are exactly 0 where a variable is constant. `df` may be a streaming DataFrame.
    """
    pairs = filter_complete_rows(df, [x, y]).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    return zero_constant_variance(
        pairs.groupBy(*by).agg(*comoment_aggregates("_x", "_y"))
    )


def comoment_aggregates(x: str, y: str) -> list[Column]:
    """Return the aggregates for `comoments`. `x` and `y` must be null in the same rows; see `zero_constant_variance`."""
    n = F.count(x)
    return [
        n.alias("n"),
        stable_mean(x).alias("x_mean"),
        stable_mean(y).alias("y_mean"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
        (F.var_pop(x) * n).alias("ss_x"),
        (F.var_pop(y) * n).alias("ss_y"),
        (F.covar_pop(x, y) * n).alias("ss_xy"),
    ]


def merge_comoments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the co-moments of a few disjoint subsets per group, without rescanning the source rows."""
    n = F.col("n")
    group_window = Window.partitionBy(*by)
    x_shift = F.col("x_mean") - F.col("x_pooled")
    y_shift = F.col("y_mean") - F.col("y_pooled")
    with_pooled_means = partials.withColumns(
        {
            f"{axis}_pooled": F.sum(n * F.col(f"{axis}_mean")).over(group_window)
            / F.sum(n).over(group_window)
            for axis in "xy"
        }
    )
    sums = with_pooled_means.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.max("x_pooled").alias("x_mean"),
        F.max("y_pooled").alias("y_mean"),
        F.min("x_min").alias("x_min"),
        F.max("x_max").alias("x_max"),
        F.min("y_min").alias("y_min"),
        F.max("y_max").alias("y_max"),
        F.sum(F.col("ss_x") + n * x_shift * x_shift).alias("ss_x"),
        F.sum(F.col("ss_y") + n * y_shift * y_shift).alias("ss_y"),
        F.sum(F.col("ss_xy") + n * x_shift * y_shift).alias("ss_xy"),
    )
    return zero_constant_variance(sums)


def correlation_coefficient() -> Column:
    """Compute the Pearson correlation from the centred sums; null for fewer than three pairs or a constant variable."""
    ratio = F.try_divide(F.col("ss_xy"), F.sqrt(F.col("ss_x") * F.col("ss_y")))
    return F.when(F.col("n") >= 3, clip(ratio, -1.0, 1.0))


def zero_constant_variance(sums: DataFrame) -> DataFrame:
    """Zero the centred sums of constant columns, removing floating-point error from merging partial aggregates."""
    x_varies = F.col("x_min") < F.col("x_max")
    y_varies = F.col("y_min") < F.col("y_max")
    varies = {"ss_x": x_varies, "ss_y": y_varies, "ss_xy": x_varies & y_varies}
    return sums.withColumns(
        {
            name: F.when(flag, F.col(name)).otherwise(0.0)
            for name, flag in varies.items()
        }
    )
