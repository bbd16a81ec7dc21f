"""Cluster profiles (size, centroid and name) and cluster overlap with a list of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import stable_mean, round_half_even
from gradelens.plans.lineage import materialize
from gradelens.plans.lookup import (
    join_model,
    broadcast_if_small,
    join_on_group_keys,
    with_group_aggregates,
)


def build_cluster_profiles(
    assignments: DataFrame,
    features: tuple[str, str],
    cluster_column: str,
    profile_names: tuple[str, str, str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `count`, `proportion_pct`, each `<feature>_centroid` (two decimals) and `profile_name` per cluster.

    The name is chosen by comparing the rounded centroid with the group's overall mean. `profile_names` covers,
    in order: both features above the mean, both below, only the first above, and all other cases. Clusters
    with the same name are not merged.
    """
    means = (stable_mean(name).alias(name) for name in features)
    cluster_stats = assignments.groupBy(*by, cluster_column).agg(
        F.count("*").alias("count"), *means
    )
    overall_means = {f"{name}_overall": _pooled_mean(name) for name in features}

    centroids = {
        f"{name}_centroid": round_half_even(F.col(name), 2) for name in features
    }
    first_diff, second_diff = (
        centroids[f"{name}_centroid"] - F.col(f"{name}_overall") for name in features
    )
    profile_name = (
        F.when((first_diff > 0) & (second_diff > 0), profile_names[0])
        .when((first_diff < 0) & (second_diff < 0), profile_names[1])
        .when(first_diff > 0, profile_names[2])
        .otherwise(profile_names[3])
    )
    return with_group_aggregates(
        cluster_stats, by, total=F.sum("count"), **overall_means
    ).select(
        *by,
        cluster_column,
        "count",
        round_half_even(F.col("count") / F.col("total") * 100, 1).alias(
            "proportion_pct"
        ),
        *(centroid.alias(name) for name, centroid in centroids.items()),
        profile_name.alias("profile_name"),
    )


def compute_cluster_overlap(
    assignments: DataFrame, lookup_df: DataFrame, key: str, cluster_column: str
) -> DataFrame:
    """Return the assignments whose key is in `lookup_df`, with per-cluster and total match counts."""
    keys_df = broadcast_if_small(materialize(lookup_df.select(key).distinct()))
    matched_df = materialize(
        assignments.select(key, cluster_column).join(keys_df, key, "left_semi")
    )
    cluster_sizes = materialize(matched_df.groupBy(cluster_column).count())
    counts_df = join_on_group_keys(
        cluster_sizes.withColumnRenamed("count", "n_in_cluster"),
        cluster_sizes.agg(F.sum("count").alias("n_total")),
        [],
    )
    return join_model(matched_df, counts_df, [cluster_column], sizes=cluster_sizes)


def _pooled_mean(column: str) -> Column:
    weighted_mean = F.sum(F.col(column) * F.col("count")) / F.sum("count")
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        weighted_mean
    )
