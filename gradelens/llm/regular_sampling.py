"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its partition into a run. Keys sampled at regular intervals from all runs determine the splitters, which
range-partition the runs into segments. The segments are shuffled and merged, and a row's rank is its position within
its segment plus the number of rows in all preceding segments.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.llm.plans import store
from gradelens.llm.words import bounds_of
from gradelens.plans.limits import get_parallelism
from gradelens.plans.lookup import join_model

MAX_SEGMENTS = 2**14
# Approximate upper bound on the number of sampled keys collected in a single task.
MAX_SAMPLES = 2**19

# monotonically_increasing_id stores the row index in this many low bits and the partition ID in the bits above.
_ROW_INDEX_BITS = 33


def with_rank(
    df: DataFrame, order_col: str, fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Add a 1-based `rank` to the lowest floor(fraction * n) of the n rows where `order_col` is not null.

    All other rows get a null rank. Only segments containing ranked rows are shuffled. Ties are broken by position in the
    sorted run, so any number of equal values is distributed evenly across segments. `df` must not have columns named
    `key` or `segment`.
    """
    runs_df = store(
        df.sortWithinPartitions(order_col).withColumn(
            "key", F.struct(order_col, _row_id_column())
        )
    )
    non_null_df = runs_df.filter(F.isnotnull(order_col))
    n_rows, max_run_id = non_null_df.agg(
        F.count("*"), F.max(F.shiftright("key.serial", _ROW_INDEX_BITS))
    ).first()
    n_ranked = math.floor(fraction * n_rows)
    null_rank = F.lit(None).cast("bigint")
    if not n_ranked:
        return runs_df.drop("key").withColumn("rank", null_rank)

    n_segments = min(
        math.ceil(get_parallelism(df.sparkSession) / fraction), MAX_SEGMENTS
    )
    segmented_df = _with_segment(
        runs_df,
        _compute_splitters(non_null_df, n_rows, max_run_id + 1, n_segments),
        n_segments,
    )
    segment_ids, counts = (
        segmented_df.filter(F.isnotnull(order_col)).groupBy("segment").count().toArrow()
    )
    segment_sizes = np.zeros(n_segments, np.int64)
    segment_sizes[segment_ids.to_numpy()] = counts.to_numpy()
    segment_offsets = bounds_of(segment_sizes)
    n_ranked_segments = int(np.searchsorted(segment_offsets, n_ranked))

    in_ranked_segment = F.isnotnull(order_col) & (F.col("segment") < n_ranked_segments)
    local_rank = F.row_number().over(Window.partitionBy("segment").orderBy("key"))
    merged_df = segmented_df.filter(in_ranked_segment).repartitionById(
        n_ranked_segments, "segment"
    )
    merged_df = merged_df.withColumn(
        "rank",
        F.lit(segment_offsets[:n_ranked_segments])[F.col("segment")] + local_rank,
    )
    ranked_df = merged_df.withColumn(
        "rank", F.when(F.col("rank") <= n_ranked, F.col("rank"))
    )
    return ranked_df.unionByName(
        segmented_df.filter(~in_ranked_segment).withColumn("rank", null_rank)
    ).drop("key", "segment")


def _row_id_column() -> Column:
    return F.monotonically_increasing_id().alias("serial")


def _compute_splitters(
    runs_df: DataFrame, n_rows: int, n_runs: int, n_segments: int
) -> DataFrame:
    """Return one row of `splitters`. One sample per segment from each run caps segments at about twice the average size.

    The stride grows if the sample would exceed MAX_SAMPLES. Each run starts at its own offset to keep the sample uniform.
    """
    stride = math.ceil(n_rows / min(n_runs * n_segments, MAX_SAMPLES))
    run_id = F.shiftright("key.serial", _ROW_INDEX_BITS)
    row_index = F.col("key.serial") % 2**_ROW_INDEX_BITS
    sample_df = runs_df.filter(
        row_index % stride == F.pmod(F.hash(run_id), F.lit(stride))
    )
    keys_df = sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    boundary_indices = F.sequence(F.lit(1).cast("bigint"), F.lit(n_segments))
    quantiles = F.transform(
        boundary_indices,
        lambda i: F.get("keys", F.floor(i * F.size("keys") / n_segments).cast("int")),
    )
    return keys_df.select(F.array_compact(quantiles).alias("splitters"))


def _with_segment(
    runs_df: DataFrame, splitters_df: DataFrame, n_segments: int
) -> DataFrame:
    """Add `segment`, the number of splitters less than or equal to the row's key, found by binary search."""

    def advance_search(acc: Column, step: Column) -> Column:
        return acc + F.when(
            F.get("splitters", acc + step - 1) <= F.col("key"), step
        ).otherwise(0)

    steps = F.lit([2**power for power in reversed(range(n_segments.bit_length()))])
    return (
        join_model(runs_df, splitters_df, [])
        .withColumn("segment", F.aggregate(steps, F.lit(0), advance_search))
        .drop("splitters")
    )
