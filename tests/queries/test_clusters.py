"""Compare k-means results and silhouette scores with brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gradelens.queries import profiles, schools
from tests.support import naive
from tests.support.frames import assert_same_rows
from tests.support.tables import filter_finite_measures, points

K_VALUES = list(range(2, 9))


def standardize_anchors(tables) -> tuple[list[int], np.ndarray]:
    anchors = filter_finite_measures(tables.read("profile_anchors")).sort_values(
        "anchor_id"
    )
    return list(anchors.anchor_id), naive.standardize(
        points(anchors), points(tables.complete)
    )


def assert_converged(scaled: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Assert that each cluster is non-empty with its centroid near its mean, and return the cluster labels."""
    labels = naive.pairwise_distances(scaled, centroids).argmin(axis=1)
    assert set(labels) == set(range(len(centroids)))
    for cluster, centroid in enumerate(centroids):
        assert np.linalg.norm(scaled[labels == cluster].mean(axis=0) - centroid) <= 0.02
    return labels


def assert_valid_sweep(scaled: np.ndarray, sweep: pd.DataFrame) -> None:
    sweep = sweep.sort_values("k")
    assert list(sweep.k) == (K_VALUES if len(np.unique(scaled, axis=0)) >= 9 else [])
    for fit in sweep.itertuples():
        centroids = np.column_stack([fit.grade_centres, fit.attendance_centres])
        labels = assert_converged(scaled, centroids)
        assert len(centroids) == fit.k
        assert fit.inertia == pytest.approx(
            naive.inertia(scaled, centroids), rel=1e-9, abs=1e-9
        )
        assert fit.silhouette == pytest.approx(
            naive.silhouette(scaled, labels), abs=0.005
        )
        assert fit.selected == (
            fit.k
            == naive.select_k(K_VALUES, list(sweep.inertia), list(sweep.silhouette))
        )


def test_kmeans_fit(tables):
    actual = tables.result(profiles.kmeans_fit)
    scaled = naive.standardize(points(tables.complete))
    assert len(actual) == (len(scaled) if len(np.unique(scaled, axis=0)) >= 4 else 0)
    if len(actual):
        clusters = (
            actual.drop(columns="student_id")
            .drop_duplicates()
            .sort_values(["centre_grade", "centre_attendance"])
        )
        centroids = clusters[["centre_grade_z", "centre_attendance_z"]].to_numpy()
        unscaled_centroids = clusters[["centre_grade", "centre_attendance"]].to_numpy()
        assert list(clusters.cluster_id) == [0, 1, 2, 3]
        assert naive.standardize(
            unscaled_centroids, points(tables.complete)
        ) == pytest.approx(centroids)
        labels = actual.set_index("student_id").cluster_id[tables.complete.student_id]
        assert list(labels) == list(assert_converged(scaled, centroids))
        assert (
            naive.inertia(scaled, centroids)
            <= 1.05 * naive.best_inertia(scaled, 4) + 1e-9
        )


def test_kmeans_from_anchors(tables):
    (anchor_ids, initial_centroids), scaled, expected = (
        standardize_anchors(tables),
        naive.standardize(points(tables.complete)),
        [],
    )
    if anchor_ids and len(scaled):
        centroids, iterations = naive.run_lloyd_kmeans(scaled, initial_centroids)
        distances = naive.pairwise_distances(scaled, centroids)
        raw = points(tables.complete)
        unscaled_centroids = centroids * np.where(
            np.ptp(raw, axis=0) > 0, raw.std(axis=0), 1
        ) + raw.mean(axis=0)
        for cluster, (anchor_id, (grade, attendance)) in enumerate(
            zip(anchor_ids, unscaled_centroids)
        ):
            member_distances = distances[distances.argmin(axis=1) == cluster, cluster]
            expected.append(
                {
                    "anchor_id": anchor_id,
                    "centre_grade": grade,
                    "centre_attendance": attendance,
                }
                | {
                    "n_students": len(member_distances),
                    "inertia": member_distances @ member_distances,
                    "rounds": iterations,
                }
            )
    assert_same_rows(tables.run(profiles.kmeans_from_anchors), expected)


def test_optimal_k(tables):
    actual = tables.result(profiles.optimal_k)
    scaled = naive.standardize(points(tables.complete))
    assert_valid_sweep(scaled, actual)
    for fit in actual.itertuples():
        assert fit.inertia <= 1.08 * naive.best_inertia(scaled, fit.k)


def test_elbow_and_silhouette_curves_match_sweep(awkward):
    sweep = awkward.result(profiles.optimal_k)
    assert_same_rows(awkward.run(profiles.elbow_curve), sweep[["k", "inertia"]])
    assert_same_rows(awkward.run(profiles.silhouette_curve), sweep[["k", "silhouette"]])


def test_school_clustering(tables):
    actual = tables.result(schools.school_clustering)
    best_inertia_by_k = dict.fromkeys(K_VALUES, 0.0)
    assert set(actual.school_id) <= set(tables.complete.school_id.dropna())
    for school_id, students in tables.complete.groupby("school_id"):
        scaled = naive.standardize(points(students))
        sweep = actual[actual.school_id == school_id]
        assert_valid_sweep(scaled, sweep)
        assert (sweep.n == len(students)).all()
        for k in sweep.k:
            best_inertia_by_k[k] += naive.best_inertia(scaled, k)
    for k, total_inertia in actual.groupby("k").inertia.sum().items():
        assert total_inertia <= 1.08 * best_inertia_by_k[k]


def test_silhouette_score_of_anchor_clusters(tables):
    (anchor_ids, anchors), scaled = standardize_anchors(tables), naive.standardize(
        points(tables.complete)
    )
    labels = (
        naive.pairwise_distances(scaled, anchors).argmin(axis=1)
        if anchor_ids
        else np.array([])
    )
    expected = {
        "n": len(scaled),
        "n_clusters": len(set(labels)),
        "silhouette": naive.silhouette(scaled, labels),
    }
    assert_same_rows(tables.run(profiles.silhouette_score), [expected], tolerance=0.003)


def test_school_silhouette(tables):
    students = tables.labelled.dropna(subset="school_id")
    actual = {
        row["school_id"]: row
        for row in tables.run(schools.school_silhouette).to_pylist()
    }
    assert actual.keys() == set(students.school_id)
    scaled = naive.standardize(points(students))
    for school_id, row_indices in students.groupby("school_id").indices.items():
        score = naive.silhouette(
            scaled[row_indices], students.label.to_numpy()[row_indices]
        )
        expected = {"school_id": school_id, "n": len(row_indices), "silhouette": score}
        assert_same_rows(
            [actual[school_id]],
            [expected],
            tolerance=1e-9 if len(row_indices) <= 2500 else 0.003,
        )
