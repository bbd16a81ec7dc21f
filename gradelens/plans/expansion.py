"""Helpers for exploding an integer range into one row per value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.plans.limits import get_parallelism

CHUNK_ROWS = 4096
# Two-level chunking keeps the array of chunk offsets small, even for a range of 10**13 values.
_STRIDES = (CHUNK_ROWS * 65_536, CHUNK_ROWS)


def explode_range(
    df: DataFrame, name: str, first: Column | int, last: Column | int
) -> DataFrame:
    """Explode each row with `name` ranging from `first` to `last` inclusive. Does not shuffle; use for short ranges."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(first), F.lit(last))))


def explode_large_range(
    df: DataFrame, name: str, first: Column | int, last: Column | int
) -> DataFrame:
    """Like `explode_range`, but handles ranges of any length by splitting them into chunks and repartitioning."""
    chunks = df.withColumns(
        {"_first": F.lit(first).cast("bigint"), "_last": F.lit(last).cast("bigint")}
    )
    for stride in _STRIDES:
        chunks = chunks.withColumn(
            "_first", F.explode(F.sequence("_first", "_last", F.lit(stride)))
        )
        chunks = chunks.withColumn(
            "_last", F.least("_last", F.col("_first") + (stride - 1))
        )
    repartitioned = chunks.repartition(get_parallelism(df.sparkSession))
    return explode_range(repartitioned, name, F.col("_first"), F.col("_last")).drop(
        "_first", "_last"
    )
