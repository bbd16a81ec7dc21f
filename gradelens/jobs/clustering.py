"""Cluster students into profiles with k-means and assign grade outliers to those clusters."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.jobs.census import CLOUD, GroupStatistics
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators.kmeans import assign_clusters, explode_centroids, sweep_k
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.profiles import build_cluster_profiles
from gradelens.operators.scaling import (
    inverse_standardize,
    scale_feature,
    scaled_names,
    standardize,
)
from gradelens.plans.concurrency import run_concurrently
from gradelens.plans.keys import extend_group_keys
from gradelens.plans.lineage import keep, materialize
from gradelens.plans.lookup import (
    join_model,
    left_join_all,
    colocate_groups,
    filter_by_keys,
)
from gradelens.pupils import ATTENDANCE, GRADE, MEASURES, PROFILE_NAMES, STUDENT_ID
from gradelens.sources.archived_reports import read_outliers
from gradelens.sources.reports import Report, new_report

SCALED_MEASURES = scaled_names(MEASURES)
PROFILE_COLUMNS = (
    "n_students",
    "proportion_pct",
    "grade_centroid",
    "attendance_centroid",
    "profile_name",
)


def run_clustering(
    students: DataFrame,
    folder: str,
    scope: AnalysisScope = AnalysisScope(),
    outlier_source: str | DataFrame | Callable[[], str] | None = None,
    census: GroupStatistics | None = None,
) -> Report:
    """Write the clustering report with tables `k_curves`, `centres`, `members` and `cluster_outliers`.

    Outliers are loaded with `read_outliers` from `outlier_source`, a new or archived grade report. If that report is
    still being written, pass a callable that blocks until it can return the path; clustering runs concurrently.
    Groups with too few distinct points to try every value of k get a summary without profiles.
    """
    census = census or GroupStatistics(students, scope, [CLOUD])
    spark = students.sparkSession
    by = census.scope.by
    settings = scope.settings
    scaler = census.cloud()
    complete_df = filter_complete_rows(census.pupils, MEASURES).select(
        *by, STUDENT_ID, *MEASURES
    )
    scaled_df = standardize(complete_df, MEASURES, scaler, by)
    bounding_boxes = _scaled_bounding_boxes(scaler, by)
    k_curves, outliers = run_concurrently(
        spark,
        lambda: keep(
            sweep_k(
                scaled_df,
                SCALED_MEASURES,
                by,
                settings.cluster_counts,
                settings.seed,
                bounding_boxes,
            ),
            by,
        ),
        lambda: _load_saved_outliers(
            scaled_df, outlier_source() if callable(outlier_source) else outlier_source
        ),
    )
    model = k_curves.filter("selected")
    assignments = assign_clusters(scaled_df, SCALED_MEASURES, model, by)
    profiles = keep(
        _with_cluster_id(compute_cluster_profiles(assignments, "cluster", by), by), by
    )

    def remap_cluster_ids(clustered_df: DataFrame, *columns: str) -> DataFrame:
        id_mapping = profiles.select(*by, "cluster", "cluster_id")
        joined_df = join_model(
            clustered_df,
            id_mapping,
            extend_group_keys(by, "cluster", settings.max_clusters),
        )
        return joined_df.select(*by, "cluster_id", *columns, *MEASURES)

    def build_centroids() -> DataFrame:
        centroids = inverse_standardize(
            explode_centroids(model, SCALED_MEASURES), MEASURES, scaler, by
        )
        return remap_cluster_ids(centroids, *SCALED_MEASURES)

    def assign_outlier_clusters() -> DataFrame:
        return remap_cluster_ids(
            assign_clusters(outliers, SCALED_MEASURES, model, by), STUDENT_ID
        )

    with new_report(spark, folder) as report:
        report.write_tables(
            {
                "k_curves": k_curves.select(
                    *by, "k", "inertia", "silhouette", "selected"
                ),
                "centres": build_centroids,
                "members": lambda: remap_cluster_ids(assignments, STUDENT_ID),
                "cluster_outliers": assign_outlier_clusters,
            }
        )
        summary_parts = [
            outliers.groupBy(*by).agg(F.count("*").alias("n_z_outliers")),
            _summarize_k_selection(k_curves, by),
            _summarize_profiles(
                profiles, report.table("cluster_outliers"), by, settings.max_clusters
            ),
        ]
        summary = left_join_all(
            scaler.select(*by, F.col("n").alias("n_students")), summary_parts, by
        )
        report.write_summary(summary.fillna(0, ["n_z_outliers"]))
    return report


def compute_cluster_profiles(
    assignments: DataFrame, cluster_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `PROFILE_COLUMNS` for each student cluster."""
    profiles = build_cluster_profiles(
        assignments, (GRADE, ATTENDANCE), cluster_col, PROFILE_NAMES, by
    )
    return profiles.withColumnsRenamed(
        {"count": "n_students", f"{GRADE}_centroid": "grade_centroid"}
    )


def _scaled_bounding_boxes(feature_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's bounding box in standardized units from its scaler and feature ranges."""
    bound_columns = []
    for name, scaled_name in zip(MEASURES, SCALED_MEASURES):
        low, high = (
            scale_feature(name, F.col(f"{name}_range")[index]) for index in (0, 1)
        )
        bound_columns += [
            low.alias(f"{scaled_name}_low"),
            (high - low).alias(f"{scaled_name}_extent"),
        ]
    return feature_stats.select(*by, F.col("n").alias("count"), *bound_columns)


def _with_cluster_id(profiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a zero-based `cluster_id` ordered by reported centroid. Each group has only a few profiles to sort."""
    profile = F.struct(
        "grade_centroid",
        "attendance_centroid",
        F.struct("cluster", *PROFILE_COLUMNS).alias("row"),
    )
    sorted_df = profiles.groupBy(*by).agg(
        F.sort_array(F.collect_list(profile)).alias("profiles")
    )
    indexed_df = sorted_df.select(
        *by, F.posexplode("profiles").alias("cluster_id", "profile")
    )
    return indexed_df.select(*by, "cluster_id", "profile.row.*")


def _load_saved_outliers(
    students: DataFrame, source: str | DataFrame | None
) -> DataFrame:
    """Return the students listed as z-score outliers in the saved reports, or no rows if `source` is None."""
    if source is None:
        return students.filter(F.lit(False))
    return materialize(
        filter_by_keys(
            students, read_outliers(students.sparkSession, source), STUDENT_ID
        )
    )


def _summarize_k_selection(k_curves: DataFrame, by: Sequence[str]) -> DataFrame:
    selection = F.struct(
        F.max(F.when(F.col("selected"), F.col("k"))).alias("k_selected"),
        F.max(F.when(F.col("selected"), F.col("inertia"))).alias("inertia"),
        F.sort_array(F.collect_list(F.struct("k", "inertia", "silhouette"))).alias(
            "curve"
        ),
    )
    return (
        colocate_groups(k_curves, by).groupBy(*by).agg(selection.alias("k_selection"))
    )


def _summarize_profiles(
    profiles: DataFrame, outliers: DataFrame, by: Sequence[str], max_clusters: int
) -> DataFrame:
    """Collect each group's `profiles` with their outlier counts, and add a `synthesis` with one line per profile."""
    cluster_keys = extend_group_keys(by, "cluster_id", max_clusters)
    profiles_with_counts = left_join_all(
        profiles,
        [outliers.groupBy(*cluster_keys).agg(F.count("*").alias("n_z_outliers"))],
        cluster_keys,
    )
    profile_array = F.sort_array(
        F.collect_list(F.struct("cluster_id", *PROFILE_COLUMNS, "n_z_outliers"))
    )
    summary = (
        profiles_with_counts.fillna(0, ["n_z_outliers"])
        .groupBy(*by)
        .agg(profile_array.alias("profiles"))
    )
    return summary.withColumn(
        "synthesis",
        F.array_join(F.transform("profiles", _format_profile_description), "\n"),
    )


def _format_profile_description(profile: Column) -> Column:
    return F.format_string(
        "%s: %d pupils (%.1f%%) with a mean grade of %.2f and a mean attendance of %.2f%%; grade outliers: %d.",
        profile.profile_name,
        profile.n_students,
        profile.proportion_pct,
        profile.grade_centroid,
        profile.attendance_centroid,
        profile.n_z_outliers,
    )
