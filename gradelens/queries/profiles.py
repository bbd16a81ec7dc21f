"""Queries that cluster students into profiles using k-means or predefined centroids (anchors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.jobs.clustering import SCALED_MEASURES, compute_cluster_profiles
from gradelens.operators import kmeans
from gradelens.operators.anchors import Anchors
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.profiles import compute_cluster_overlap
from gradelens.operators.scaling import (
    fit_scaler,
    inverse_standardize,
    standardize,
    standardize_complete_rows,
)
from gradelens.operators.silhouette import silhouette
from gradelens.plans.lookup import join_model, join_on_group_keys
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    LITERARY,
    MEASURES,
    SCIENTIFIC,
    STUDENT_ID,
    major_counts,
)
from gradelens.settings import StudySettings
from gradelens.sources.archived_reports import explode_outlier_ids
from gradelens.sources.tables import read_table

PROFILE_COUNT = 4

CENTROID_LIST_ALIASES = {
    f"{GRADE}_z_centres": "grade_centres",
    f"{ATTENDANCE}_z_centres": "attendance_centres",
}

_CENTROID_ALIASES = {GRADE: "centre_grade", ATTENDANCE: "centre_attendance"}
_SCALED_CENTROID_ALIASES = {
    f"{GRADE}_z": "centre_grade_z",
    f"{ATTENDANCE}_z": "centre_attendance_z",
}


def kmeans_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means with k=4 and return each student's cluster and its centroid in standardized and original units."""
    students = filter_complete_rows(read_table(spark, sf_dir, "students"), MEASURES)
    scaler = fit_scaler(students, MEASURES)
    scaled = standardize(students, MEASURES, scaler)
    model = kmeans.fit_kmeans(scaled, SCALED_MEASURES, [PROFILE_COUNT])
    centroids = inverse_standardize(
        kmeans.explode_centroids(model, SCALED_MEASURES), MEASURES, scaler
    )
    assignments = kmeans.assign_clusters(scaled, SCALED_MEASURES, model).select(
        STUDENT_ID, "cluster"
    )
    with_centroids = join_model(
        assignments,
        centroids.select("cluster", *SCALED_MEASURES, *MEASURES),
        ["cluster"],
    )
    return with_centroids.withColumnsRenamed(
        {"cluster": "cluster_id", **_SCALED_CENTROID_ALIASES, **_CENTROID_ALIASES}
    )


def kmeans_from_anchors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means with the anchors as initial centroids, preserving their IDs."""
    students = read_table(spark, sf_dir, "students")
    centroids = (
        _anchors(spark, sf_dir)
        .refine(students)
        .select("anchor_id", *MEASURES, "count", "inertia", "iterations")
    )
    return centroids.withColumnsRenamed(
        {**_CENTROID_ALIASES, "count": "n_students", "iterations": "rounds"}
    )


def elbow_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-means inertia for each candidate k."""
    scaled = standardize_complete_rows(read_table(spark, sf_dir, "students"), MEASURES)
    return kmeans.fit_kmeans(
        scaled, SCALED_MEASURES, StudySettings().cluster_counts
    ).select("k", "inertia")


def silhouette_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean silhouette score of k-means for each candidate k."""
    return optimal_k(spark, sf_dir).select("k", "silhouette")


def optimal_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inertia, silhouette score and centroids for each candidate k, and flag the selected k."""
    sweep_results = kmeans.sweep_k(
        standardize_complete_rows(read_table(spark, sf_dir, "students"), MEASURES),
        SCALED_MEASURES,
    )
    result = sweep_results.select(
        "k", "inertia", "silhouette", "selected", *CENTROID_LIST_ALIASES
    )
    return result.withColumnsRenamed(CENTROID_LIST_ALIASES)


def silhouette_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score of the anchor-based clusters."""
    students = filter_complete_rows(read_table(spark, sf_dir, "students"), MEASURES)
    anchors = _anchors(spark, sf_dir)
    score = silhouette(anchors.assign(students), SCALED_MEASURES, "anchor_id").drop(
        "n", "error_bound"
    )
    return join_on_group_keys(students.agg(F.count("*").alias("n")), score, [])


def cluster_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's nearest anchor, its coordinates and the distance to it."""
    anchors = _anchors(spark, sf_dir)
    centroids = standardize(
        read_table(spark, sf_dir, "profile_anchors"), MEASURES, anchors.scaler
    )
    assignments = anchors.assign(read_table(spark, sf_dir, "students")).select(
        STUDENT_ID, "anchor_id", "distance"
    )
    with_centroids = join_model(assignments, centroids, ["anchor_id"])
    result = with_centroids.select(
        STUDENT_ID, "anchor_id", *MEASURES, *SCALED_MEASURES, "distance"
    )
    return result.withColumnsRenamed(_CENTROID_ALIASES | _SCALED_CENTROID_ALIASES)


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size, centroid and profile name of each anchor's cluster."""
    return compute_cluster_profiles(_assign_clusters(spark, sf_dir), "anchor_id")


def cluster_outlier_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cluster of each student listed as a z-score outlier in any archived report."""
    outlier_ids = explode_outlier_ids(read_table(spark, sf_dir, "saved_reports"))
    return compute_cluster_overlap(
        _assign_clusters(spark, sf_dir), outlier_ids, STUDENT_ID, "anchor_id"
    )


def cluster_major_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's dominant major and the share of students in the minority major."""
    n_scientific = F.col("n_scientific")
    n_literary = F.col("n_literary")
    dominant_major = (
        F.when(n_scientific > n_literary, SCIENTIFIC)
        .when(n_literary > n_scientific, LITERARY)
        .otherwise("tied")
    )
    minority_share = F.try_divide(
        F.least(n_scientific, n_literary), n_scientific + n_literary
    )
    counts = _assign_clusters(spark, sf_dir).groupBy("anchor_id").agg(*major_counts())
    return counts.withColumns(
        {"dominant_major": dominant_major, "minority_share": minority_share}
    )


def _anchors(spark: SparkSession, sf_dir: str) -> Anchors:
    scaler = fit_scaler(read_table(spark, sf_dir, "students"), MEASURES)
    return Anchors.load(read_table(spark, sf_dir, "profile_anchors"), MEASURES, scaler)


def _assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _anchors(spark, sf_dir).assign(read_table(spark, sf_dir, "students"))
