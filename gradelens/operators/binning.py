"""Deterministic, approximately equal-frequency binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.draws import uniform
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import join_model
from gradelens.settings import SEED

_SAMPLES_PER_BIN = 16


def with_quantile_bins(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    by: Sequence[str],
    n_bins: int,
    seed: int = SEED,
) -> DataFrame:
    """Add `<column>_bin`, a bin index that increases with the column's value. Values must be finite.

    A value equal to an edge gets its own bin, so a heavily tied value never shares a bin with its neighbours.
    Edges are computed from a sample selected by hashing the unique key. A quantile sketch would also work, but
    its result depends on task completion order.
    """
    group_sizes = keep(df.groupBy(*by).count(), by)
    is_sampled = (
        uniform("edges", F.lit(seed).cast("bigint"), key) * F.col("count")
        < n_bins * _SAMPLES_PER_BIN
    )
    sample = join_model(
        df.select(*by, key, *columns), group_sizes, by, sizes=group_sizes
    ).filter(is_sampled)
    sorted_sample = sample.groupBy(*by).agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )
    edges = sorted_sample.select(
        *by,
        *(
            _select_bin_edges(F.col(name), n_bins).alias(f"{name}_edges")
            for name in columns
        ),
    )

    return _with_bins(
        join_model(df, keep(edges, by), by, sizes=group_sizes), columns, n_bins
    )


def _select_bin_edges(values: Column, n_bins: int) -> Column:
    edge_indices = F.sequence(F.lit(1), F.lit(n_bins - 1))
    return F.transform(
        edge_indices,
        lambda i: F.get(values, F.floor(i / n_bins * F.size(values)).cast("int")),
    )


def _with_bins(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count the edges below each value by binary search, using one projection per step to stay in codegen."""

    def advance_search(name: str, step: int) -> Column:
        edges_below = F.col(f"{name}_bin")
        return edges_below + F.when(
            F.get(f"{name}_edges", edges_below + (step - 1)) < F.col(name), step
        ).otherwise(0)

    def to_bin_index(name: str) -> Column:
        edges_below = F.col(f"{name}_bin")
        return 2 * edges_below + F.get(f"{name}_edges", edges_below).eqNullSafe(
            F.col(name)
        ).cast("int")

    df = df.withColumns({f"{name}_bin": F.lit(0) for name in columns})
    for power in reversed(range((n_bins - 1).bit_length())):
        df = df.withColumns(
            {f"{name}_bin": advance_search(name, 2**power) for name in columns}
        )
    return df.withColumns({f"{name}_bin": to_bin_index(name) for name in columns}).drop(
        *(f"{name}_edges" for name in columns)
    )
