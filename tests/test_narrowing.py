"""Tests that histogram refinement builds the same tree as exhaustive search and keeps each scan result within budget."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradelens.kernels.fitting import AggregationRequest, run_fit
from gradelens.kernels.narrowing import ScanBudget, ScanResult, grow_tree_by_refinement
from gradelens.kernels.splits import Node, WeightedPoints, grow_tree
from tests.support import naive

RNG = np.random.default_rng(5)
FEATURES = RNG.normal(size=(2, 30_000))
NOISE = RNG.normal(size=30_000)
DATASETS = {
    "noisy trend": (FEATURES, FEATURES.sum(axis=0) > NOISE),
    "pure noise": (FEATURES, NOISE > 0),
    "chequered": (FEATURES, (FEATURES[0] > 0) ^ (FEATURES[1] > 0) ^ (NOISE > 1.3)),
    "alternating labels": (np.arange(30_000.0)[None], np.arange(30_000) % 2),
    "equal features": (FEATURES[[0, 0]], FEATURES[0] > NOISE),
    "heavy ties": (
        np.minimum(FEATURES.round(1), 0.4) + 0.0,
        FEATURES.sum(axis=0) > NOISE,
    ),
    "huge offset": (1e15 + 1000 * FEATURES, FEATURES[1] > NOISE),
    "all magnitudes": (
        np.sign(FEATURES) * 10 ** (60 * FEATURES[::-1].clip(-5, 5)),
        FEATURES.sum(axis=0) > NOISE,
    ),
}
WEIGHTED_POINTS = st.tuples(
    st.floats(allow_nan=False, allow_infinity=False),
    st.integers(-3, 3),
    st.booleans(),
    st.integers(1, 9),
)


def make_points(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray | int = 1
) -> WeightedPoints:
    row_counts = np.ones(len(labels), np.int64) * weights
    return WeightedPoints(values, row_counts, row_counts * labels)


def fit_tree_by_narrowing(
    points: WeightedPoints, budget: ScanBudget, max_depth: int = 4
) -> tuple[list[Node], list[ScanResult]]:
    """Fit a tree on points split round-robin into three partitions; return its nodes and the result of each scan."""
    partitions = [
        points.take(np.arange(len(points.rows)) % 3 == partition_id)
        for partition_id in range(3)
    ]
    scan_results = []

    def aggregate(request: AggregationRequest) -> list[dict]:
        totals = reduce(request.merge, map(request.ask, partitions))
        scan_results.append(ScanResult.from_plain(totals))
        return totals

    return (
        run_fit(
            grow_tree_by_refinement(
                lambda partition: partition, len(points.values), max_depth, budget
            ),
            aggregate,
        ),
        scan_results,
    )


@pytest.mark.parametrize(
    "budget",
    [ScanBudget(2**19, 50_000), ScanBudget(4096, 300), ScanBudget(4096, 0)],
    ids=str,
)
@pytest.mark.parametrize("shape", DATASETS)
def test_refinement_matches_exhaustive_tree_within_budget(shape, budget):
    points = make_points(*DATASETS[shape])
    nodes, scan_results = fit_tree_by_narrowing(points, budget)
    assert nodes == sorted(grow_tree(points, 4))
    assert (
        max(
            sum(len(fetched.rows) for fetched in result.fetched.values())
            for result in scan_results
        )
        <= budget.rows
    )
    assert (
        max(
            sum(len(histogram.rows) for histogram in result.bins.values())
            for result in scan_results
        )
        <= budget.bins
    )


def test_leaves_match_brute_force_search_over_all_midpoints():
    values, labels = DATASETS["noisy trend"]
    nodes, _ = fit_tree_by_narrowing(make_points(values, labels), ScanBudget(4096, 300))
    expected = [
        (len(leaf), leaf.sum())
        for leaf in naive.greedy_tree_leaves(values.T, labels * 1)
    ]
    assert sorted(
        (node.n_samples, node.n_positive) for node in nodes if node.axis is None
    ) == sorted(expected)


def test_consecutive_tree_levels_share_a_scan():
    rng = np.random.default_rng(6)
    values = rng.normal([[12], [85]], [[3], [10]], (2, 400_000))
    labels = 0.42 * values[0] + 0.028 * values[1] > rng.normal(7.4, 0.85, 400_000)
    nodes, scan_results = fit_tree_by_narrowing(
        make_points(values, labels), ScanBudget(2**19, 50_000)
    )
    assert len(nodes) == 31 and len(scan_results) <= 7


@settings(max_examples=200, deadline=None)
@given(
    st.lists(WEIGHTED_POINTS, min_size=1, max_size=60),
    st.integers(0, 80),
    st.integers(1, 6),
)
def test_weighted_points_of_any_magnitude_are_equivalent_to_repeated_rows(
    rows, max_fetched_rows, max_depth
):
    feature_a, feature_b, labels, weights = map(np.array, zip(*rows))
    values = np.stack([feature_a, feature_b]) + 0.0
    nodes, _ = fit_tree_by_narrowing(
        make_points(values, labels, weights), ScanBudget(0, max_fetched_rows), max_depth
    )
    assert nodes == sorted(
        grow_tree(
            make_points(values.repeat(weights, axis=1), labels.repeat(weights)),
            max_depth,
        )
    )
