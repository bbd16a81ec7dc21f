"""Weighted k-means on a bounded set of points, vectorized over several values of k and several initializations.

All runs share one array of shape (runs, max k, features); runs with a smaller k leave some centroid slots unused.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import iadd

import numpy as np

_N_INIT = 10
_N_INIT_CANDIDATES = 3
_TRIAL_ITERATIONS = 4
# A run is stable when its squared centroid shifts sum to less than this fraction of its mean squared distance.
_CONVERGENCE_TOL = 1e-5
_TIE_BREAK_EPSILON = 1e-7


def fit_kmeans_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    spreads: np.ndarray,
    ks: Sequence[int],
    max_iterations: int,
    seed: int,
) -> list[np.ndarray]:
    """Return sorted centroids for each k. Every initialization gets a short trial and the best runs to convergence."""
    active_mask = np.arange(max(ks)) < np.array(ks)[:, None]
    initial_centroids = _init_kmeans_plus_plus(
        points, weights, max(ks), np.random.default_rng(seed)
    )
    trials, inertias = _run_trial_iterations(
        points,
        weights,
        np.tile(initial_centroids, (len(ks), 1, 1)),
        active_mask.repeat(_N_INIT, axis=0),
    )
    best_trials = trials[
        np.arange(len(ks)) * _N_INIT + inertias.reshape(len(ks), _N_INIT).argmin(axis=1)
    ]
    converged = _run_until_converged(
        points, weights, spreads, best_trials, active_mask, max_iterations
    ).round(13)
    centroids_per_k = (centroids[:k] for centroids, k in zip(converged, ks))
    return [centroids[np.lexsort(centroids.T[::-1])] for centroids in centroids_per_k]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, of shape (..., m), from centroids of shape (..., features) to m points."""
    diffs = (
        centroids[..., axis, None] - values
        for axis, values in enumerate(np.ascontiguousarray(points.T))
    )
    return reduce(iadd, (np.square(diff, out=diff) for diff in diffs))


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007). The first j centroids are a valid start for k = j."""
    init_idx = np.arange(_N_INIT)
    centroids = np.empty((_N_INIT, k, points.shape[1]))
    min_distances = np.full((_N_INIT, len(points)), np.inf)
    sampling_weights = np.tile(weights, (_N_INIT, 1))
    for slot in range(k):
        cumulative = sampling_weights.cumsum(axis=1)
        draws = (
            rng.random((_N_INIT, _N_INIT_CANDIDATES if slot else 1))
            * cumulative[:, -1:]
        )
        candidates = points[(cumulative[:, None, :] > draws[:, :, None]).argmax(axis=2)]
        candidate_distances = np.minimum(
            min_distances[:, None, :], squared_distances(points, candidates)
        )
        best = (candidate_distances @ weights).argmin(axis=1)
        centroids[:, slot], min_distances = (
            candidates[init_idx, best],
            candidate_distances[init_idx, best],
        )
        sampling_weights = min_distances * weights
    return centroids


def _run_trial_iterations(
    points: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    active_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a few fast Lloyd iterations as matrix products. Return the centroids and rough inertias for ranking runs."""
    augmented_points = np.vstack([-2 * points.T, np.ones(len(points))])
    moments = np.column_stack([weights, points * weights[:, None]])
    # Score only the active centroids. Consecutive runs with the same k are compared in one block.
    ks = active_mask.sum(axis=1)
    active_centroids = centroids[active_mask]
    scores = np.empty((len(active_centroids), len(points)))
    min_scores = np.empty((len(centroids), 1, len(points)))
    offsets = [0, *ks.cumsum().tolist()]
    block_ranges = pairwise([0, *(np.flatnonzero(np.diff(ks)) + 1).tolist(), len(ks)])
    blocks = [
        (
            scores[offsets[a] : offsets[b]].reshape(b - a, -1, len(points)),
            min_scores[a:b],
        )
        for a, b in block_ranges
    ]
    for _ in range(_TRIAL_ITERATIONS):
        np.matmul(
            np.column_stack(
                [active_centroids, np.square(active_centroids).sum(axis=1)]
            ),
            augmented_points,
            out=scores,
        )
        for block, block_min in blocks:
            np.equal(block, block.min(axis=1, keepdims=True, out=block_min), out=block)
        active_centroids = _means(scores @ moments, fallback=active_centroids)
    updated_centroids = centroids.copy()
    updated_centroids[active_mask] = active_centroids
    return updated_centroids, min_scores[:, 0] @ weights


def _run_until_converged(
    points: np.ndarray,
    weights: np.ndarray,
    spreads: np.ndarray,
    centroids: np.ndarray,
    active_mask: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run full Lloyd iterations until each run has been stable for two consecutive iterations.

    Ties are broken alternately toward the first and the last centroid. Reassigning a tied point always lowers the
    inertia, so no run ends with an ambiguous cluster assignment.
    """
    moments = np.column_stack([weights, points * weights[:, None]])
    slots = np.arange(centroids.shape[1])[:, None]
    stable_iterations = np.zeros(len(centroids), dtype=int)
    for iteration in range(max_iterations):
        [unconverged] = np.nonzero(stable_iterations < 2)
        if not len(unconverged):
            break
        distances = squared_distances(
            points,
            np.where(active_mask[unconverged, :, None], centroids[unconverged], np.inf),
        )
        distances += np.finfo(float).tiny
        distances *= 1 + (-1) ** iteration * _TIE_BREAK_EPSILON * slots
        min_distances = distances.min(axis=1)
        mean_sq_distances = min_distances @ weights / weights.sum()
        sums = (
            _soft_assignments(
                distances - min_distances[:, None], spreads, mean_sq_distances
            )
            @ moments
        )
        # Reinitialize an empty cluster at the point farthest from its nearest centroid.
        means = _means(sums, fallback=points[min_distances.argmax(axis=1), None])
        shifts = (
            np.square(means - centroids[unconverged])
            * active_mask[unconverged, :, None]
        ).sum(axis=(1, 2))
        moved = shifts > _CONVERGENCE_TOL * mean_sq_distances
        centroids[unconverged[moved]] = means[moved]
        stable_iterations[unconverged] = np.where(
            moved, 0, stable_iterations[unconverged] + 1
        )
    return centroids


def _soft_assignments(
    excess: np.ndarray, spreads: np.ndarray, mean_sq_distances: np.ndarray
) -> np.ndarray:
    """Return each point's cluster membership weights, given the `excess` of each squared distance over the minimum.

    A point with nonzero spread represents a grid cell of rows, which a nearby cluster boundary can split. With hard
    assignments the centroids would get stuck on the grid, short of where they would converge on the original rows.
    """
    if not spreads.any():
        return (excess == 0).astype(float)
    # Neighbouring centroids are about two RMS distances apart, which converts the excess into a length.
    temperature = 1.5 * np.sqrt(mean_sq_distances[:, None, None] * spreads)
    memberships = np.exp(
        -np.divide(
            excess,
            temperature,
            out=np.where(excess > 0, np.inf, 0.0),
            where=excess < 20 * temperature,
        )
    )
    return memberships / memberships.sum(axis=1, keepdims=True)


def _means(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Compute cluster means from `sums` (total weight, then weighted feature sums). Use `fallback` if weight < 0.5."""
    return np.where(
        sums[..., :1] >= 0.5, sums[..., 1:] / np.maximum(sums[..., :1], 0.5), fallback
    )
