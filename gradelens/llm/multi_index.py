"""Quantisation and cell traversal for an inner-product inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised independently, so two codebooks of K centroids give K * K cells. A vector with
a large norm can score highest despite low cosine similarity, so vectors are grouped into norm bands with separate cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12
_POINT_BATCH_SIZE = 4096
# Standard deviations of quantisation error added to a cell's estimated inner product to make it optimistic.
_ERROR_BOUND_SIGMAS = 3


class Codebooks(NamedTuple):
    first: np.ndarray
    second: np.ndarray

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, [self.first.shape[1]], axis=-1)

    def quantise(
        self, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest centroid index for each half of each direction, and the mean squared quantisation error."""
        first, second = (
            _nearest(half, centroids)
            for half, centroids in zip(self.halves(directions), self)
        )
        return (
            first,
            second,
            np.square(
                directions - np.hstack([self.first[first], self.second[second]])
            ).mean(axis=1),
        )


class NormBands(NamedTuple):
    """Per-band maximum norm, relative to the global maximum, and RMS quantisation error of the band's directions."""

    lengths: np.ndarray
    errors: np.ndarray


def split_norm_and_direction(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log2 norm and unit direction of each vector. Vectors must be non-zero."""
    max_abs = np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    scaled_norms = np.maximum(
        np.linalg.norm(vectors / max_abs, axis=1, keepdims=True), 1
    )
    return (
        np.log2(max_abs) + np.log2(scaled_norms)
    ).ravel(), vectors / max_abs / scaled_norms


def fit_codebooks(directions: np.ndarray, num_centroids: int) -> Codebooks:
    """Fit k-means on each half of a shuffled sample, initialised from its first distinct rows."""
    return Codebooks(
        *(
            _fit_kmeans(half, num_centroids)
            for half in np.array_split(directions, 2, axis=1)
        )
    )


def compute_subspace_distances(
    codebooks: Codebooks, bands: NormBands, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each half's term of the optimistic inner product by band and centroid, negated so smaller is nearer."""
    first, second = (
        centroids @ half
        for half, centroids in zip(codebooks.halves(direction), codebooks)
    )
    return (
        -bands.lengths[:, None] * (first + _ERROR_BOUND_SIGMAS * bands.errors[:, None]),
        -bands.lengths[:, None] * second,
    )


def iter_cells_by_distance(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all cells by ascending `first[band, i] + second[band, j]`, keeping only each band's frontier in the heap.

    Cells are yielded as (band * K + i, j). With a single band, the distance arrays may be one-dimensional.
    """
    first, second = np.atleast_2d(first, second)
    row_order, column_order = (
        np.argsort(half, kind="stable").tolist() for half in (first, second)
    )
    row_dists, column_dists = (np.sort(half).tolist() for half in (first, second))
    n_rows = first.shape[1]
    n_columns = second.shape[1]
    frontier = sorted(
        (row_dists[band][0] + column_dists[band][0], band, 0, 0)
        for band in range(len(row_order))
    )
    while frontier:
        _, band, row, column = heapq.heappop(frontier)
        yield band * n_rows + row_order[band][row], column_order[band][column]
        if column + 1 < n_columns:
            heapq.heappush(
                frontier,
                (
                    row_dists[band][row] + column_dists[band][column + 1],
                    band,
                    row,
                    column + 1,
                ),
            )
        if column == 0 and row + 1 < n_rows:
            heapq.heappush(
                frontier,
                (row_dists[band][row + 1] + column_dists[band][0], band, row + 1, 0),
            )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    distinct_rows = {point.tobytes(): row for row, point in enumerate(points)}
    centroids = points[list(distinct_rows.values())[:num_centroids]]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        for coordinates, values in zip(centroids.T, points.T):
            np.divide(
                np.bincount(assignments, values, len(sizes)),
                sizes,
                out=coordinates,
                where=sizes > 0,
            )
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    return np.concatenate(
        [
            (batch @ centroids.T - half_squared_norms).argmax(axis=1)
            for batch in batches
        ],
        dtype=np.int32,
    )
