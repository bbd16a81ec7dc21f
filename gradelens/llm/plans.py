"""Query plan helpers for skewed corpora, where a single hot key may account for a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelens.plans.limits import get_parallelism
from gradelens.plans.lineage import materialize, stage, stage_result
from gradelens.plans.lookup import join_on_group_keys

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NUM_SALTS = 64
_BUCKETS_PER_TASK = 4
_LEAST_CROWD = 1000
# Oversampling margin, so that even a very small sample is unlikely to fall short of the requested size.
_SAMPLE_MARGIN = 100


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block when the action ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Eagerly materialize `df` as compressed files in the shared staging directory and clean up its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return stage(df, compression="zstd", large_rows=large_rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], large_rows: bool = False
) -> DataFrame:
    """Materialize the result of `compute` as `store` does, and clean up the intermediate tables it staged."""
    with releasing_shuffles(spark):
        return stage_result(compute, compression="zstd", large_rows=large_rows)


def bottom_k_by_hash(
    df: DataFrame, ticket: Column, size: int, n_hashes: int
) -> DataFrame:
    """Return the `size` distinct rows with the lowest `ticket`, a 64-bit hash with about `n_hashes` values in `df`.

    A plain top-k sends `size` rows from every task to a single task. To avoid that, rows are first filtered to a
    hash range expected to contain twice the sample size.
    """
    fraction = min(1.0, (2 * size + _SAMPLE_MARGIN) / max(n_hashes, 1))
    return (
        df.filter(ticket <= int(fraction * 2**64) - 2**63 - 1)
        .distinct()
        .orderBy(ticket)
        .limit(size)
    )


def join_group_aggregates(
    rows: DataFrame,
    key: str,
    spread: Column,
    aggregates: Mapping[str, Column],
    refine: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the `aggregates` of its `key` group; `refine` may filter or extend the groups before the join.

    Rows are salted by a hash of `spread`, and each aggregate row is replicated only for the salts present in its group.
    This distributes hot keys across tasks without over-replicating small groups. `rows` is read twice.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread), F.lit(_NUM_SALTS)).cast("int")
    )
    salt_bitmask = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    groups_df = refine(
        salted_df.groupBy(key).agg(
            salt_bitmask, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    replicated_df = groups_df.withColumn("salt", F.explode(used_salts)).drop("salts")
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def with_offsets(
    df: DataFrame, weight: Column, ties: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the exclusive cumulative sum of `weight` in each `by` group, ordered by the 64-bit hash `ticket`.

    The leading hash bits split each group into even buckets, which are summed independently and then offset. Rows with
    equal `ticket` and `ties` are duplicates whose order is irrelevant, so large sets of them are spread over dedicated
    buckets. The result does not depend on the number of buckets or on how `df` is partitioned.

    `df` is read once. The sort is recomputed on every read of the result, so `store` it if it has multiple consumers.
    """
    bucket_bits = _get_bucket_bits(df.sparkSession)
    numbered_df = _with_hash_bucket(df, weight, bucket_bits).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    bucketed_df = _split_skewed_buckets(store(numbered_df), ties, 2**bucket_bits)
    return _shifted(
        _cumsum_within_buckets(bucketed_df, ties, by),
        _compute_bucket_offsets(bucketed_df, by),
        by,
    )


def materialize_with_offsets(
    df: DataFrame, weight: Column, ties: Sequence[str], crowded: bool
) -> DataFrame:
    """Compute `with_offsets` without grouping and materialize the result for reuse.

    Detecting heavily duplicated rows requires materializing the unsorted input. If `crowded` is false (no such skew),
    rows are sorted directly and materialized once, after the sort; bucket offsets are then applied on read.
    """
    if crowded:
        return materialize_result(
            df.sparkSession, lambda: with_offsets(df, weight, ties)
        )
    cumsum_df = store(
        _cumsum_within_buckets(
            _with_hash_bucket(df, weight, _get_bucket_bits(df.sparkSession)), ties, []
        )
    )
    return _shifted(cumsum_df, materialize(_compute_bucket_offsets(cumsum_df, [])), [])


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether any `key` has enough rows that, as duplicates, they would trigger skew handling in `with_offsets`."""
    return (
        not df.groupBy(F.xxhash64(key))
        .count()
        .filter(F.col("count") >= _LEAST_CROWD)
        .isEmpty()
    )


def _get_bucket_bits(spark: SparkSession) -> int:
    return (get_parallelism(spark) * _BUCKETS_PER_TASK - 1).bit_length()


def _with_hash_bucket(df: DataFrame, weight: Column, bucket_bits: int) -> DataFrame:
    return df.withColumns(
        {
            "slice": F.shiftright("ticket", 64 - bucket_bits),
            "weight": weight.cast("bigint"),
        }
    )


def _cumsum_within_buckets(
    bucketed_df: DataFrame, ties: Sequence[str], by: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by, "slice")
        .orderBy("ticket", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed_df.withColumn(
        "before", F.sum("weight").over(window) - F.col("weight")
    )


def _compute_bucket_offsets(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    totals_df = bucketed_df.groupBy(*by, "slice").agg(F.sum("weight").alias("total"))
    offset = F.sum("total").over(Window.partitionBy(*by).orderBy("slice")) - F.col(
        "total"
    )
    return totals_df.select(*by, "slice", offset.alias("shift"))


def _shifted(
    cumsum_df: DataFrame, offsets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Without grouping there is one offset per bucket (a few per task), so the table is small enough to broadcast.
    joined_df = join_on_group_keys(
        cumsum_df, offsets_df if by else F.broadcast(offsets_df), [*by, "slice"]
    )
    return joined_df.withColumn("before", F.col("before") + F.col("shift")).drop(
        "slice", "shift", "weight"
    )


def _split_skewed_buckets(
    rows: DataFrame, ties: Sequence[str], n_buckets: int
) -> DataFrame:
    """Split each bucket (`slice`) at its hot keys and salt their duplicate rows by `serial`, preserving bucket order.

    Only the `n_buckets` most frequent hot keys matter, since no other can exceed an even share of the rows.
    """
    row_hash = F.xxhash64("ticket", *ties)
    key_counts_df = rows.groupBy("slice", "ticket").agg(
        F.count("*").alias("copies"),
        (F.min(row_hash) == F.max(row_hash)).alias("alike"),
    )
    ranked_keys_df = key_counts_df.filter(
        F.col("alike") & (F.col("copies") >= _LEAST_CROWD)
    ).orderBy(F.desc("copies"), "ticket")
    hot_keys_df = materialize(ranked_keys_df.limit(n_buckets))
    if hot_keys_df.isEmpty():
        return rows.drop("serial")

    n_salts = F.ceil(
        F.col("copies") * n_buckets / hot_keys_df.agg(F.sum("copies")).first()[0]
    )
    splits_df = hot_keys_df.groupBy("slice").agg(
        F.map_from_entries(F.collect_list(F.struct("ticket", n_salts))).alias("parts")
    )
    sort_key = F.col("ticket")
    n_preceding = F.size(
        F.filter(F.map_keys("parts"), lambda hot_key: hot_key < sort_key)
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64("serial"), F.try_element_at("parts", sort_key)), F.lit(-1)
    )
    sub_bucket = F.struct(
        "slice", F.coalesce(n_preceding, F.lit(0)).alias("passed"), salt.alias("part")
    )
    return (
        rows.join(F.broadcast(splits_df), "slice", "left")
        .withColumn("slice", sub_bucket)
        .drop("serial", "parts")
    )
