"""Silhouette scores (Rousseeuw, 1987) of weighted cells, with error bounds relative to the row-level scores."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gradelens.kernels.lloyd import squared_distances

_MAX_DISTANCES_PER_BLOCK = 2**16


class CellStats(NamedTuple):
    """Per-cell centroid (`points`), row count (`weights`), total variance (`spreads`) and diameter (`widths`)."""

    points: np.ndarray
    weights: np.ndarray
    spreads: np.ndarray
    widths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> CellStats:
        return CellStats(*(values[indices] for values in self))

    def pack(self) -> bytes:
        return np.column_stack(self).tobytes()

    @classmethod
    def unpack(cls, packed: bytes, dimension: int) -> CellStats:
        table = np.frombuffer(packed).reshape(-1, dimension + 3)
        return cls(table[:, :dimension].copy(), *table[:, dimension:].T.copy())


def exact_silhouettes(
    points: np.ndarray, weights: np.ndarray, labelings: Sequence[np.ndarray]
) -> list[float | None]:
    """Return the weighted mean silhouette score for each labeling, or None for a labeling with a single cluster.

    Intended for small inputs. Pairwise distances are computed once and shared across labelings.
    """
    memberships = [labels[:, None] == np.unique(labels) for labels in labelings]
    member_weights = np.hstack(memberships) * weights[:, None]
    blocks = _iter_block_slices(len(points), len(points))
    totals = np.vstack(
        [
            np.sqrt(squared_distances(points, points[block])) @ member_weights
            for block in blocks
        ]
    )

    def mean_silhouette(sums: np.ndarray, members: np.ndarray) -> float:
        sizes = weights @ members
        n_peers = members @ sizes - 1
        intra = sums[members] / np.maximum(n_peers, 1)
        inter = np.where(members, np.inf, sums / sizes).min(axis=1)
        return float(
            np.average(
                _silhouette_scores(intra, inter) * (n_peers > 0), weights=weights
            )
        )

    by_labeling = zip(
        np.hsplit(totals, np.cumsum([members.shape[1] for members in memberships])),
        memberships,
    )
    return [
        mean_silhouette(sums, members) if members.shape[1] > 1 else None
        for sums, members in by_labeling
    ]


def estimate_silhouette_sum(
    cells: CellStats, labels: np.ndarray, score_mask: np.ndarray
) -> tuple[float, float]:
    """Return the estimated silhouette sum over the rows of the cells in `score_mask`, and its error bound.

    The bound is 0 if every cell has zero variance. Requires at least two clusters. Each cell is compared only with
    its own cluster and the candidates for its nearest cluster.
    """
    order = np.argsort(labels, kind="stable")
    members = np.split(order, np.unique(labels[order], return_index=True)[1][1:])
    clusters = [cells.take(indices) for indices in members]
    centroids = np.array(
        [np.average(c.points, axis=0, weights=c.weights) for c in clusters]
    )
    scatter = (
        np.square(c.points - centroid).sum(axis=1) + c.spreads
        for c, centroid in zip(clusters, centroids)
    )
    variances = np.array(
        [
            np.average(sq_dists, weights=c.weights)
            for sq_dists, c in zip(scatter, clusters)
        ]
    )

    total = error = 0.0
    for cluster_id, indices in enumerate(members):
        indices = (
            indices[score_mask[indices]]
            if clusters[cluster_id].weights.sum() > 1
            else indices[:0]
        )
        for block in _iter_block_slices(len(indices), len(clusters)):
            batch = cells.take(indices[block])
            candidates = _nearest_candidate_mask(
                batch, cluster_id, centroids, variances
            )
            lower, upper = np.full((2, len(clusters), len(batch.points)), np.inf)
            for other_id in np.flatnonzero(candidates.any(axis=1)):
                mask = candidates[other_id]
                lower[other_id, mask], upper[other_id, mask] = mean_distance_bounds(
                    batch.take(mask), clusters[other_id]
                )
            size = clusters[cluster_id].weights.sum()
            scores, errors = _silhouettes_with_error_bounds(
                batch,
                mean_distance_bounds(batch, clusters[cluster_id]),
                lower,
                upper,
                size,
            )
            total = total + scores @ batch.weights
            error = error + errors @ batch.weights
    return total, error


def select_candidate_clusters(
    cells: CellStats, cluster_id: int, centroids: np.ndarray, variances: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each cluster to the indices of the cells that must be compared with it.

    The cells' own cluster, `cluster_id`, gets every cell. Any other cluster gets the cells it could be nearest to.
    """
    indices_by_cluster = defaultdict(list)
    for block in _iter_block_slices(len(cells.points), len(centroids)):
        candidates = _nearest_candidate_mask(
            cells.take(block), cluster_id, centroids, variances
        )
        candidates[cluster_id] = True
        for cluster in np.flatnonzero(candidates.any(axis=1)):
            indices_by_cluster[cluster].append(
                block.start + np.flatnonzero(candidates[cluster])
            )
    return {
        cluster: np.concatenate(indices)
        for cluster, indices in indices_by_cluster.items()
    }


def mean_distance_bounds(cells: CellStats, cluster: CellStats) -> np.ndarray:
    """Return lower and upper bounds on the mean distance from each cell's rows to the cluster's rows."""
    norm_weights = cluster.weights / cluster.weights.sum()
    bounds = np.empty((2, len(cells.points)))
    is_exact = not (cells.spreads.any() or cluster.spreads.any())
    for block in _iter_block_slices(len(cells.points), len(norm_weights)):
        sq_dists = squared_distances(cluster.points, cells.points[block])
        bounds[:, block] = np.sqrt(sq_dists) @ norm_weights
        if not is_exact:
            bounds[1, block] = (
                np.sqrt(sq_dists + cluster.spreads + cells.spreads[block, None])
                @ norm_weights
            )
    return bounds


def estimate_silhouette_sum_from_blocks(
    cells: CellStats,
    cluster_id: int,
    block_results: Iterable[tuple[int, int, np.ndarray, np.ndarray]],
) -> tuple[float, float]:
    """Compute `estimate_silhouette_sum` for cells of one cluster from per-block distance bounds.

    Each block result holds the block's cluster and row count, the cell indices from `select_candidate_clusters`,
    and the `mean_distance_bounds` of those cells.
    """
    sums = defaultdict(lambda: np.zeros((2, len(cells.points))))
    cell_indices = {}
    sizes = Counter()
    for cluster, n_rows, indices, bounds in block_results:
        sums[cluster][:, indices] += n_rows * bounds
        cell_indices[cluster] = indices
        sizes[cluster] += n_rows
    if sizes[cluster_id] == 1:
        return 0.0, 0.0
    other_ids = sorted(cell_indices.keys() - {cluster_id})
    bounds = np.full((2, len(other_ids), len(cells.points)), np.inf)
    for row, cluster in enumerate(other_ids):
        bounds[:, row, cell_indices[cluster]] = (
            sums[cluster][:, cell_indices[cluster]] / sizes[cluster]
        )
    scores, errors = _silhouettes_with_error_bounds(
        cells, sums[cluster_id] / sizes[cluster_id], *bounds, sizes[cluster_id]
    )
    return scores @ cells.weights, errors @ cells.weights


def _iter_block_slices(n_rows: int, distances_per_row: int) -> Iterator[slice]:
    step = max(1, _MAX_DISTANCES_PER_BLOCK // distances_per_row)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _silhouette_scores(intra: np.ndarray, inter: np.ndarray) -> np.ndarray:
    denominator = np.maximum(intra, inter)
    return np.divide(
        inter - intra,
        denominator,
        out=np.zeros(len(denominator)),
        where=denominator > 0,
    )


def _nearest_candidate_mask(
    cells: CellStats, cluster_id: int, centroids: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return a (cluster, cell) mask of the other clusters that could be nearest to a row of each cell.

    The mean distance to a cluster lies between the distance to its centroid and the root mean square distance.
    """
    sq_dists = squared_distances(cells.points, centroids)
    sq_dists[cluster_id] = np.inf
    return (
        np.sqrt(sq_dists)
        <= np.sqrt(sq_dists + variances[:, None]).min(axis=0) + 2 * cells.widths
    )


def _silhouettes_with_error_bounds(
    cells: CellStats,
    intra_bounds: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    cluster_size: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's score at the midpoint of its distance bounds, and an error bound for its rows' mean score.

    Mean distance is 1-Lipschitz in the query point, so its variance within a cell is at most the cell's variance.
    This bounds the two errors that the distance bounds do not cover: rows with a different nearest cluster
    (Scarf, 1958), and the curvature of the score, which is greater where the score can change sign.
    """
    self_correction = cluster_size / (cluster_size - 1)
    intra_lower, intra_upper = intra_bounds * self_correction
    nearest = upper.argmin(axis=0), np.arange(upper.shape[1])
    is_alternative = np.isfinite(lower)
    is_alternative[nearest] = False
    margin = np.where(is_alternative, lower - upper[nearest], 0)
    switch_error = (
        is_alternative * (np.sqrt(margin**2 + 4 * cells.spreads) - margin)
    ).sum(axis=0) / 2

    intra = (intra_lower + intra_upper) / 2
    inter = (lower[nearest] + upper[nearest]) / 2
    scores = _silhouette_scores(intra, inter)
    min_scores = _silhouette_scores(
        intra_upper, np.maximum(lower[nearest] - switch_error, 0)
    )
    max_scores = _silhouette_scores(intra_lower, upper[nearest])
    denominator = np.maximum(intra_lower, lower[nearest] - switch_error)
    is_sign_stable = (
        np.maximum(
            lower[nearest] - switch_error - intra_upper, intra_lower - upper[nearest]
        )
        > 3 * cells.widths
    )
    variance = np.where(is_sign_stable, 2, 9) * cells.spreads * self_correction**2
    curvature = np.divide(
        variance,
        denominator**2,
        out=2.0 * (variance > 0),
        where=denominator**2 > variance / 2,
    )
    return scores, np.maximum(scores - min_scores, max_scores - scores) + curvature
