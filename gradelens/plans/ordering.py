"""Exact row numbering and ranking without sorting a large group in a single task.

Non-hot groups use a window function. Hot groups are range-partitioned; each partition is numbered
independently and offset by the row count of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.plans.expansion import CHUNK_ROWS, explode_large_range, explode_range
from gradelens.plans.groups import apply_by_group_size
from gradelens.plans.limits import get_parallelism
from gradelens.plans.lineage import materialize


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must have no ties within a group."""

    def number_with_window(group_df: DataFrame) -> DataFrame:
        return group_df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*by).orderBy(*order_by))
            .cast("bigint"),
        )

    def number_with_range_partitions(group_df: DataFrame) -> DataFrame:
        return _with_running_total(group_df, output_col, F.lit(1), order_by, by).drop(
            "_total"
        )

    return apply_by_group_size(df, by, number_with_window, number_with_range_partitions)


def compute_value_runs(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each distinct value per group with its `first` and `last` position among the group's `n` sorted rows.

    Values are counted before sorting, so heavily tied data is cheaper to process.
    """
    counts_df = df.groupBy(*by, value_col).count()
    runs_df = _with_running_total(
        counts_df, "last", F.col("count"), [F.col(value_col)], by
    )
    first_position = F.col("last") - F.col("count") + 1
    return runs_df.select(
        *by,
        value_col,
        first_position.alias("first"),
        "last",
        F.col("_total").alias("n"),
    )


def positions_by_window(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each value of a non-hot group with its sorted `position`, from 1 to `n`. Ties get distinct positions."""
    ordered_window = Window.partitionBy(*by).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        *by,
        value_col,
        F.count("*").over(full_window).alias("n"),
        F.row_number().over(ordered_window).alias("position"),
    )


def positions_from_runs(runs_df: DataFrame) -> DataFrame:
    """Explode the output of `compute_value_runs` into one row per `position`.

    Equivalent to `positions_by_window`, but for groups of any size. Long runs are split across tasks.
    """
    first, last = F.col("first"), F.col("last")
    short_runs_df = explode_range(
        runs_df.filter(last - first < CHUNK_ROWS), "position", first, last
    )
    long_runs_df = explode_large_range(
        runs_df.filter(last - first >= CHUNK_ROWS), "position", first, last
    )
    return short_runs_df.unionByName(long_runs_df).drop("first", "last")


def _with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column],
    by: Sequence[str],
) -> DataFrame:
    """Add the running sum of `weight` within each group as `output_col`, and the group total as `_total`."""
    # Range boundaries are sampled, so checkpoint the partitions to keep them consistent across both reads.
    partitioned_df = df.repartitionByRange(*by, *order_by)
    checkpointed_df = materialize(
        partitioned_df.withColumns(
            {"_group": F.struct(*by), "_slice": F.spark_partition_id()}
        )
    )

    # Only groups that span a partition boundary need offsets, so there are at most two offset rows per partition.
    size = F.col("size")
    group_window = Window.partitionBy("_group")
    offsets_df = (
        checkpointed_df.groupBy("_group", "_slice")
        .agg(F.sum(weight).alias("size"))
        .withColumns(
            {
                "_offset": F.sum(size).over(group_window.orderBy("_slice")) - size,
                "_total": F.sum(size).over(group_window),
            }
        )
        .filter(size < F.col("_total"))
        .drop("size")
    )

    partition_window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    running_sum = F.sum(weight).over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partition_total = F.sum(weight).over(
        partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return (
        checkpointed_df.repartitionById(get_parallelism(df.sparkSession), "_slice")
        .withColumns({output_col: running_sum, "_whole": partition_total})
        .join(F.broadcast(offsets_df), ["_group", "_slice"], "left")
        .withColumns(
            {
                output_col: F.col(output_col) + F.coalesce("_offset", F.lit(0)),
                "_total": F.coalesce("_total", "_whole"),
            }
        )
        .drop("_group", "_slice", "_offset", "_whole")
    )
