"""Silhouette scores for existing cluster assignments, using Euclidean distance.

MLlib's evaluator only offers squared distances, which give higher scores and can favour a different k.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import weighted_mean, weighted_variance
from gradelens.kernels.separation import (
    CellStats,
    estimate_silhouette_sum_from_blocks,
    estimate_silhouette_sum,
    select_candidate_clusters,
    mean_distance_bounds,
)
from gradelens.plans.condensing import (
    aggregate_to_grid,
    condense_around_centres,
    aggregate_to_single_cell,
)
from gradelens.plans.expansion import explode_range
from gradelens.plans.groups import solve_groups, split_by_groups, union_all
from gradelens.plans.limits import get_hot_group_threshold, get_parallelism
from gradelens.plans.lineage import keep, materialize
from gradelens.plans.lookup import join_model, join_on_group_keys

TOLERANCE = 0.01
# Capped because all of a group's centroids are collected into one row to find neighbouring clusters.
MAX_CLUSTERS = 100_000

# The error bound scales with the square of the cell size. The second grid uses the resolution this implies,
# multiplied by a safety margin and capped at a maximum.
_FINENESS_MARGIN, _GREATEST_FINENESS = 1.15, 2.25
_ADAPTIVE_CELLS_PER_CLUSTER = [12_000 * 4**refinement for refinement in range(5)]
_CELLS_PER_TASK = 1000
_LEAST_BLOCK, _LARGEST_BLOCK = 256, 4096
_PARTIAL_SCORE_SCHEMA = "n BIGINT, n_clusters INT, total DOUBLE, error DOUBLE"


def silhouette(
    df: DataFrame,
    features: Sequence[str],
    cluster: str,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Return `n`, `n_clusters` and the mean `silhouette` per group. The score is null with fewer than two clusters.

    Large clusters are aggregated into grid cells, which keeps the cost linear in the row count. The result includes a
    guaranteed `error_bound`, and a group's grid is refined until that bound is within `tolerance`. Because the cost is
    quadratic in the cell count, the second grid is only as fine as the first grid's bound requires. Later grids adapt
    to clusters of any shape.

    Clusters of up to 2,500 rows are not aggregated and add no error. Features must be finite and standardized, and
    `cluster` must not be null. Passing precomputed `cells` from `condense_around_centres` skips both aggregation
    passes, unless those cells are too coarse to meet the tolerance.
    """
    keys = [*by, cluster]
    converged = []
    unconverged = None
    for cell_budget in (None, None, *_ADAPTIVE_CELLS_PER_CLUSTER):
        if cell_budget:
            cells = materialize(aggregate_to_grid(df, features, keys, cell_budget))
        elif cells is None or unconverged is not None:
            resolution = (
                1.0
                if unconverged is None
                else _compute_required_resolution(unconverged, tolerance)
            )
            cells = condense_around_centres(
                df,
                features,
                keys,
                aggregate_to_single_cell(df, features, keys),
                resolution,
            )
        scores = keep(_score_cells(cells, list(features), cluster, by), by)
        unconverged = scores.filter(F.col("error_bound") > tolerance)
        converged.append(scores.filter(F.col("error_bound") <= tolerance))
        if unconverged.isEmpty():
            return union_all(converged)
        df, _ = split_by_groups(df, unconverged.withColumnRenamed("n", "count"), by)
    raise ValueError(
        f"the silhouette could not be bounded within {tolerance}; allow a larger error"
    )


def _compute_required_resolution(unconverged: DataFrame, tolerance: float) -> float:
    max_error = unconverged.agg(F.max("error_bound")).first()[0]
    return (
        min(_FINENESS_MARGIN * math.sqrt(max_error / tolerance), _GREATEST_FINENESS)
        if tolerance
        else _GREATEST_FINENESS
    )


def _score_cells(
    cells: DataFrame, features: list[str], cluster: str, by: Sequence[str]
) -> DataFrame:
    """Score each group by replicating its cells if they fit in one task, and block by block otherwise."""
    sizes = keep(cells.groupBy(*by).count(), by)
    is_large = F.col("count") > get_hot_group_threshold(cells.sparkSession)
    partial_scores = _score_with_replication(
        cells, features, cluster, by, sizes.filter(~is_large)
    )
    if not sizes.filter(is_large).isEmpty():
        hot_df, _ = split_by_groups(cells, sizes.filter(is_large), by)
        partial_scores = partial_scores.unionByName(
            _score_against_neighbours(hot_df, features, cluster, by),
            allowMissingColumns=True,
        )
    scores = partial_scores.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.max("n_clusters").alias("n_clusters"),
        (F.sum("total") / F.sum("n")).alias("silhouette"),
        (F.sum("error") / F.sum("n")).alias("error_bound"),
    )
    return scores.fillna(0, ["n", "n_clusters", "error_bound"])


def _score_with_replication(
    cells: DataFrame,
    features: list[str],
    cluster: str,
    by: Sequence[str],
    sizes: DataFrame,
) -> DataFrame:
    """Replicate the cells of each group in `sizes` across tasks. Each task scores one hash bucket against all cells."""

    def score_bucket(group: dict[str, np.ndarray]) -> list[dict]:
        in_bucket = group["_scored"]
        n_clusters = len(np.unique(group[cluster]))
        total, error = (
            estimate_silhouette_sum(
                _cells_from_columns(group, features), group[cluster], in_bucket
            )
            if n_clusters > 1
            else (None, 0.0)
        )
        return [
            {
                "n": int(group["count"][in_bucket].sum()),
                "n_clusters": n_clusters,
                "total": total,
                "error": error,
            }
        ]

    n_tasks = F.least(
        F.ceil(F.col("count") / _CELLS_PER_TASK),
        F.lit(get_parallelism(cells.sparkSession)),
    )
    with_task_count = join_model(
        cells, sizes.select(*by, n_tasks.alias("_tasks")), by, sizes=sizes
    )
    replicated = explode_range(with_task_count, "_task", 1, F.col("_tasks"))
    bucketed = replicated.withColumn(
        "_scored", F.pmod(F.hash(*features), "_tasks") + 1 == F.col("_task")
    )
    return solve_groups(bucketed, [*by, "_task"], score_bucket, _PARTIAL_SCORE_SCHEMA)


def _score_against_neighbours(
    cells: DataFrame, features: list[str], cluster: str, by: Sequence[str]
) -> DataFrame:
    """Score each block against the blocks of its own and neighbouring clusters, one block pair at a time."""
    n_features = len(features)
    block_keys = [*by, "_cluster", "_block"]
    blocks, cluster_index = _build_blocks(
        cells.withColumn("_cluster", F.xxhash64(cluster)), features, by
    )

    @F.arrow_udf("binary")
    def compute_distance_bounds(
        query_cells: pa.Array, target_cells: pa.Array
    ) -> pa.Array:
        pairs = (
            (CellStats.unpack(packed.as_py(), n_features) for packed in pair)
            for pair in zip(query_cells, target_cells)
        )
        return pa.array(
            [mean_distance_bounds(*pair).tobytes() for pair in pairs], pa.binary()
        )

    def score_block(group: dict[str, np.ndarray]) -> list[dict]:
        self_row = next(
            row for row, packed in enumerate(group["own_cells"]) if packed is not None
        )
        own_cells = CellStats.unpack(group["own_cells"][self_row], n_features)
        n_clusters = int(group["n_clusters"][self_row])
        indices = [np.frombuffer(packed, np.int32) for packed in group["places"]]
        bounds = [np.frombuffer(packed).reshape(2, -1) for packed in group["limits"]]
        block_bounds = zip(group["_host"], group["rows"], indices, bounds)
        total, error = (
            estimate_silhouette_sum_from_blocks(
                own_cells, group["_host"][self_row], block_bounds
            )
            if n_clusters > 1
            else (None, 0.0)
        )
        return [
            {
                "n": int(own_cells.weights.sum()),
                "n_clusters": n_clusters,
                "total": total,
                "error": error,
            }
        ]

    target_blocks = blocks.withColumnsRenamed(
        {"_cluster": "_host", "_block": "_host_block"}
    )
    candidates = explode_range(
        _build_neighbour_table(blocks, cluster_index, n_features, by),
        "_host_block",
        0,
        F.col("n_blocks") - 1,
    )
    block_pairs = join_on_group_keys(
        candidates, target_blocks.hint("merge"), [*by, "_host", "_host_block"]
    )
    is_self_pair = (F.col("_host") == F.col("_cluster")) & (
        F.col("_host_block") == F.col("_block")
    )
    distance_bounds = block_pairs.repartition(
        get_parallelism(cells.sparkSession), *block_keys, "_host", "_host_block"
    ).select(
        *block_keys,
        *("n_clusters", "_host", "rows", "places"),
        compute_distance_bounds("visitors", "cells").alias("limits"),
        F.when(is_self_pair, F.col("cells")).alias("own_cells"),
    )
    return solve_groups(distance_bounds, block_keys, score_block, _PARTIAL_SCORE_SCHEMA)


def _build_blocks(
    cells: DataFrame, features: list[str], by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each cluster's `cells` serialized into blocks of bounded size, and a per-group index of `clusters`."""
    keys, weight = [*by, "_cluster"], F.col("count")
    block_size = int(
        np.clip(
            get_hot_group_threshold(cells.sparkSession) // 2,
            _LEAST_BLOCK,
            _LARGEST_BLOCK,
        )
    )
    variance = sum(
        weighted_variance(name, weight) for name in features
    ) + weighted_mean("spread", weight)
    cluster_stats = cells.groupBy(*keys).agg(
        F.count("*").alias("n_cells"),
        F.ceil(F.count("*") / block_size).cast("int").alias("n_blocks"),
        F.array(*(weighted_mean(name, weight) for name in features)).alias("centre"),
        F.greatest(variance, F.lit(0.0)).alias("variance"),
    )
    cluster_stats = materialize(cluster_stats.withColumnRenamed("n_cells", "count"))
    if (
        not cluster_stats.groupBy(*by)
        .count()
        .filter(F.col("count") > MAX_CLUSTERS)
        .isEmpty()
    ):
        raise ValueError(f"a silhouette can compare at most {MAX_CLUSTERS} clusters")
    cluster_list = F.collect_list(
        F.struct("_cluster", "n_blocks", "variance", "centre")
    ).alias("clusters")
    cluster_index = keep(
        cluster_stats.groupBy(*by).agg(cluster_list, F.sum("n_blocks").alias("count")),
        by,
    )

    def pack_block(block: dict[str, np.ndarray]) -> list[dict]:
        return [
            {
                "cells": _cells_from_columns(block, features).pack(),
                "rows": int(block["count"].sum()),
            }
        ]

    with_block_count = join_model(
        cells, cluster_stats.select(*keys, "n_blocks"), keys, sizes=cluster_stats
    )
    block_id = F.pmod(F.hash(*features), "n_blocks").alias("_block")
    bucketed = with_block_count.select(
        *keys, block_id, *features, "count", "spread", "width"
    )
    return (
        materialize(
            solve_groups(
                bucketed, [*keys, "_block"], pack_block, "cells BINARY, rows BIGINT"
            )
        ),
        cluster_index,
    )


def _build_neighbour_table(
    blocks: DataFrame, cluster_index: DataFrame, n_features: int, by: Sequence[str]
) -> DataFrame:
    """Return one row per block and candidate cluster (`_host`) that can affect the score of some of the block's cells.

    `visitors` holds those cells in serialized form, and `places` holds their indices within the block.
    """

    @F.arrow_udf(
        "ARRAY<STRUCT<_host: BIGINT, n_blocks: BIGINT, places: BINARY, visitors: BINARY>>"
    )
    def find_candidates(
        cluster_ids: pa.Array, packed: pa.Array, cluster_lists: pa.Array
    ) -> pa.Array:
        def find_block_candidates(
            cluster_id: int, cells: CellStats, clusters: pa.StructArray
        ) -> list[dict]:
            *scalar_fields, centres = clusters.flatten()
            ids, n_blocks, variances = (column.to_numpy() for column in scalar_fields)
            centres = centres.flatten().to_numpy().reshape(-1, n_features)
            return [
                {
                    "_host": int(ids[candidate]),
                    "n_blocks": int(n_blocks[candidate]),
                    "places": indices.astype(np.int32).tobytes(),
                    "visitors": cells.take(indices).pack(),
                }
                for candidate, indices in select_candidate_clusters(
                    cells, np.argmax(ids == cluster_id), centres, variances
                ).items()
            ]

        unpacked = (CellStats.unpack(cells.as_py(), n_features) for cells in packed)
        return pa.array(
            map(
                find_block_candidates,
                cluster_ids.to_pylist(),
                unpacked,
                (clusters.values for clusters in cluster_lists),
            )
        )

    with_clusters = join_model(
        blocks, cluster_index.drop("count"), by, sizes=cluster_index
    )
    candidates = find_candidates("_cluster", "cells", "clusters").alias("visits")
    with_candidates = with_clusters.select(
        *by, "_cluster", "_block", F.size("clusters").alias("n_clusters"), candidates
    )
    return with_candidates.select("*", F.inline_outer("visits")).drop("visits")


def _cells_from_columns(
    columns: dict[str, np.ndarray], features: Sequence[str]
) -> CellStats:
    points = np.column_stack([columns[name] for name in features])
    return CellStats(
        points, columns["count"].astype(float), columns["spread"], columns["width"]
    )
