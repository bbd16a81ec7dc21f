"""K-means clustering and selection of the number of clusters.

A model row holds `k` and, for each feature, the array `<feature>_centres`. Clusters are numbered from 0 by
their position in those arrays. Features must be finite and standardized.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import as_non_nullable
from gradelens.kernels.lloyd import fit_kmeans_centroids, squared_distances
from gradelens.kernels.separation import exact_silhouettes
from gradelens.operators.silhouette import silhouette
from gradelens.plans.condensing import aggregate_to_grid, condense_around_centres
from gradelens.plans.groups import GroupSolver, solve_groups, union_all
from gradelens.plans.keys import extend_group_keys
from gradelens.plans.limits import repartition_if_small
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import (
    join_model,
    left_join_all,
    colocate_groups,
    get_column_max,
    with_group_aggregates,
)
from gradelens.settings import SEED, StudySettings

MAX_ITERATIONS = 300
# A fit has converged once every centroid is within this distance of its cluster's mean.
CENTRE_TOLERANCE = 0.015

_CELLS = 12_000
# Distance expressions are unrolled for up to this many centroids, which keeps the search in whole-stage codegen.
_MAX_UNROLLED_CENTROIDS = 32


def centroid_columns(features: Sequence[str]) -> list[str]:
    return [f"{name}_centres" for name in features]


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    ks: Sequence[int],
    by: Sequence[str] = (),
    seed: int = SEED,
    with_silhouette: bool = False,
    boxes: DataFrame | None = None,
) -> DataFrame:
    """Fit one model per group and k, returning a row with `n`, `inertia` and, optionally, `silhouette`.

    The initial fit runs on each group's pre-aggregated grid cells, so its iterations and restarts need no extra
    table scans. Where the cells only approximate the rows, Lloyd's algorithm then continues on the full data until
    it converges, usually in one iteration, and yields the exact inertia. A group is skipped unless it has at least
    max(ks) distinct points, or max(ks) + 1 with silhouettes. See `aggregate_to_grid` for `boxes`.
    """
    centroid_fields = ", ".join(
        f"{name} ARRAY<DOUBLE>" for name in centroid_columns(features)
    )
    schema = f"k INT, n BIGINT, inertia DOUBLE, silhouette DOUBLE, converged BOOLEAN, {centroid_fields}"
    solver = _make_solver(list(features), list(ks), seed, with_silhouette)
    models = keep(
        solve_groups(
            aggregate_to_grid(df, features, by, _CELLS, boxes), by, solver, schema
        ),
        by,
    )

    model_keys = extend_group_keys(by, "k", len(ks))
    converged_models = []
    cells = None
    rows = df.select(*by, *features)
    cluster_keys = extend_group_keys(model_keys, "cluster", max(ks))

    def compute_cells(
        target_models: DataFrame, models_by_group: DataFrame
    ) -> DataFrame:
        points = _assign_clusters_per_model(
            _deduplicate_points(rows, models_by_group, by),
            features,
            models_by_group,
            by,
            max(ks),
        )
        return _build_cluster_cells(points, features, target_models, cluster_keys)

    for iteration in range(MAX_ITERATIONS):
        pending = models.filter(~F.col("converged"))
        if pending.isEmpty():
            break
        converged_models.append(models.filter("converged"))
        models_by_group = _collect_models_by_group(pending, features, by)
        assigned = _assign_clusters_per_model(
            rows, features, models_by_group, by, max(ks)
        )
        # The first iteration usually converges, so derive its cluster statistics from the cells needed for silhouettes.
        cells = (
            compute_cells(pending, models_by_group)
            if with_silhouette and not iteration
            else None
        )
        cluster_stats = (
            aggregate_clusters(assigned, features, model_keys)
            if cells is None
            else _aggregate_cells(cells, features, model_keys)
        )
        models = keep(
            _run_lloyd_iteration(pending, cluster_stats, features, model_keys), by
        )
    fitted = union_all([*converged_models, models]).drop("converged")
    if not with_silhouette:
        return fitted.drop("silhouette")
    if not converged_models:
        return fitted

    unscored = fitted.filter(F.isnull("silhouette")).drop("silhouette")
    if cells is None:
        models_by_group = _collect_models_by_group(unscored, features, by)
        assigned = _assign_clusters_per_model(
            rows, features, models_by_group, by, max(ks)
        )
        cells = compute_cells(unscored, models_by_group)
    scores = silhouette(assigned, features, "cluster", model_keys, cells=cells).select(
        *model_keys, "silhouette"
    )
    return keep(left_join_all(fitted, [scores], model_keys).select(*fitted.columns), by)


def sweep_k(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    ks: Sequence[int] = StudySettings().cluster_counts,
    seed: int = SEED,
    boxes: DataFrame | None = None,
) -> DataFrame:
    """Compute the elbow and silhouette curves over consecutive ks, and mark the chosen model as `selected`."""
    return select_k(
        colocate_groups(
            fit_kmeans(df, features, ks, by, seed, with_silhouette=True, boxes=boxes),
            by,
        ),
        by,
    )


def select_k(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mark as `selected` the smaller of the k with the best silhouette and the k at the elbow, where inertia has
    its largest second difference. Ties go to the lower k.
    """
    curve = F.col("_curve")

    def elbow_sort_key(point: Column, index: Column) -> Column:
        second_difference = (
            F.get(curve, index - 1).inertia
            - 2 * point.inertia
            + F.get(curve, index + 1).inertia
        )
        return F.when(
            second_difference.isNotNull(),
            F.struct(-second_difference, point.k.alias("k")),
        )

    with_criteria = with_group_aggregates(
        curves,
        by,
        _curve=F.sort_array(F.collect_list(F.struct("k", "inertia"))),
        _best_separated=F.min(F.struct(-F.col("silhouette"), "k")).k,
    )
    selected_k = F.least(
        F.array_min(F.transform(curve, elbow_sort_key)).k, "_best_separated"
    )
    return with_criteria.withColumn("selected", F.col("k") == selected_k).drop(
        "_curve", "_best_separated"
    )


def assign_clusters(
    df: DataFrame, features: Sequence[str], model: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's nearest `cluster` and its `squared_distance`, given one model per group."""
    centroid_cols = centroid_columns(features)
    max_k = get_column_max(model, "k") or 1
    return with_nearest_centroid(
        join_model(df, model.select(*by, *centroid_cols), by), features, max_k
    ).drop(*centroid_cols)


def with_nearest_centroid(
    df: DataFrame, features: Sequence[str], max_k: int
) -> DataFrame:
    """Like `assign_clusters`, for rows already joined to at most `max_k` centroids. Ties go to the first centroid."""

    def squared_distance(index: int | str) -> str:
        diffs = (f"(`{name}` - get(`{name}_centres`, {index}))" for name in features)
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    if max_k <= _MAX_UNROLLED_CENTROIDS:
        distances = F.expr(f"array({', '.join(map(squared_distance, range(max_k)))})")
    else:
        distances = F.expr(
            f"transform(sequence(0, {max_k - 1}), _index -> {squared_distance('_index')})"
        )
    with_distances = df.withColumn("_distances", distances).withColumn(
        "squared_distance", F.array_min("_distances")
    )
    cluster = (
        as_non_nullable(F.array_position("_distances", F.col("squared_distance"))) - 1
    )
    return with_distances.withColumn("cluster", cluster.cast("int")).drop("_distances")


def aggregate_clusters(
    assigned: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the row `count`, `inertia` and feature means of each non-empty cluster."""
    means = (F.avg(name).alias(name) for name in features)
    return assigned.groupBy(*by, "cluster").agg(
        F.count("*").alias("count"), F.sum("squared_distance").alias("inertia"), *means
    )


def explode_centroids(model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each model into one row per `cluster`, with the centroid coordinates in the feature columns."""
    exploded = model.select(
        "*", F.posexplode(_zip_centroids(features)).alias("cluster", "_centre")
    )
    return exploded.select("*", "_centre.*").drop(
        "_centre", *centroid_columns(features)
    )


def _make_solver(
    features: list[str], ks: list[int], seed: int, with_silhouette: bool
) -> GroupSolver:
    centroid_cols = centroid_columns(features)

    def fit_group(cells: dict[str, np.ndarray]) -> list[dict]:
        # Sort and round so that the fit does not depend on how the table was partitioned.
        # Skip rounding if it leaves too few distinct points, as when an extreme outlier compresses the scale.
        points, min_distinct = (
            np.column_stack([cells[name] for name in features]),
            max(ks) + with_silhouette,
        )
        if len(np.unique(points.round(13), axis=0)) >= min_distinct:
            points = points.round(13)
        elif len(np.unique(points, axis=0)) < min_distinct:
            return []
        order = np.lexsort([*points.T, cells["cell"]])
        points, weights, spreads = (
            points[order],
            cells["count"][order].astype(float),
            cells["spread"][order],
        )

        fits = fit_kmeans_centroids(points, weights, spreads, ks, MAX_ITERATIONS, seed)
        distances = [squared_distances(points, centroids) for centroids in fits]
        labelings = [
            centroid_distances.argmin(axis=0) for centroid_distances in distances
        ]
        is_exact = not cells["cell"].any()
        scores = (
            exact_silhouettes(points, weights, labelings)
            if with_silhouette and is_exact
            else [None] * len(ks)
        )
        common_fields = {
            "n": int(weights.sum()),
            "converged": is_exact if with_silhouette else not spreads.any(),
        }
        return [
            common_fields
            | {
                "k": len(centroids),
                "inertia": (centroid_distances.min(axis=0) + spreads) @ weights,
                "silhouette": score,
            }
            | dict(zip(centroid_cols, centroids.T.tolist()))
            for centroids, centroid_distances, score in zip(fits, distances, scores)
        ]

    return fit_group


def _collect_models_by_group(
    models: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    all_models = F.collect_list(F.struct("k", *centroid_columns(features)))
    return keep(
        colocate_groups(models, by)
        .groupBy(*by)
        .agg(all_models.alias("_models"), F.max("n").alias("count")),
        by,
    )


def _deduplicate_points(
    rows: DataFrame, models_by_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Deduplicate the points of groups that have models, recording each point's row count in `_weight`.

    Distances are then computed once per distinct point and model, regardless of the number of duplicates.
    """
    matched_rows = (
        join_model(rows, models_by_group.select(*by), by, sizes=models_by_group)
        if by
        else rows
    )
    return matched_rows.groupBy(*rows.columns).agg(F.count("*").alias("_weight"))


def _assign_clusters_per_model(
    rows: DataFrame,
    features: Sequence[str],
    models_by_group: DataFrame,
    by: Sequence[str],
    max_k: int,
) -> DataFrame:
    """Replicate each row once per model in its group, adding that model's `k` and the assigned `cluster`."""
    with_models = join_model(
        rows if "_weight" in rows.columns else repartition_if_small(rows),
        models_by_group,
        by,
        sizes=models_by_group,
    )
    return with_nearest_centroid(
        with_models.select(*rows.columns, F.inline("_models")), features, max_k
    )


def _build_cluster_cells(
    points: DataFrame, features: Sequence[str], models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    average_stats = {
        "count": F.expr("n div k"),
        "spread": F.col("inertia") / F.col("n"),
    }
    cluster_summaries = explode_centroids(models, features).withColumns(average_stats)
    return condense_around_centres(
        points, features, keys, cluster_summaries, weight="_weight"
    )


def _aggregate_cells(
    cells: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    means = (
        (F.sum(F.col(name) * F.col("count")) / F.sum("count")).alias(name)
        for name in features
    )
    return cells.groupBy(*keys, "cluster").agg(
        F.sum("inertia").alias("inertia"), *means
    )


def _run_lloyd_iteration(
    models: DataFrame, totals: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Run one Lloyd iteration for all models from their per-cluster totals. Converged models keep their centroids."""
    model_stats = (
        colocate_groups(totals, keys)
        .groupBy(*keys)
        .agg(
            F.sum("inertia").alias("inertia"),
            F.map_from_entries(
                F.collect_list(F.struct("cluster", F.struct(*features)))
            ).alias("_means"),
        )
    )

    def distance(left: Column, right: Column) -> Column:
        return F.sqrt(sum((left[name] - right[name]) ** 2 for name in features))

    current_centroids = _zip_centroids(features)
    updated_centroids = F.transform(
        current_centroids,
        lambda centroid, cluster: F.coalesce(F.col("_means")[cluster], centroid),
    )
    converged = (
        F.array_max(F.zip_with(current_centroids, updated_centroids, distance))
        <= CENTRE_TOLERANCE
    )
    next_centroids = F.when(converged, current_centroids).otherwise(
        F.sort_array(updated_centroids)
    )
    updates = {"converged": converged} | {
        f"{name}_centres": next_centroids[name] for name in features
    }
    return (
        left_join_all(models.drop("inertia"), [model_stats], keys)
        .withColumns(updates)
        .drop("_means")
    )


def _zip_centroids(features: Sequence[str]) -> Column:
    return F.arrays_zip(*(F.col(f"{name}_centres").alias(name) for name in features))
