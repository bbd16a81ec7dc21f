"""Greedy in-memory decision tree training on weighted points, using Gini impurity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A tree node. Node i has left child 2i (feature `axis` <= `threshold`) and right child 2i + 1.

    For a leaf, `axis` and `threshold` are None.
    """

    node_id: int
    n_samples: int
    n_positive: int
    axis: int | None = None
    threshold: float | None = None

    def may_split(self, max_depth: int) -> bool:
        return self.node_id < 2**max_depth and 0 < self.n_positive < self.n_samples

    def cut_costs(self, n_left: np.ndarray, n_left_pos: np.ndarray) -> np.ndarray:
        """Return the size-weighted impurity of each split, given its left child's sample and positive counts."""
        return _weighted_gini(n_left, n_left_pos) + _weighted_gini(
            self.n_samples - n_left, self.n_positive - n_left_pos
        )

    def cut_between(self, axis: int, lower: float, upper: float) -> Node:
        # The midpoint of adjacent doubles may round up to `upper`, which belongs in the right child.
        midpoint = lower / 2 + upper / 2
        return self._replace(
            axis=int(axis), threshold=float(midpoint if midpoint < upper else lower)
        )


class WeightedPoints(NamedTuple):
    """Feature `values` (one row per feature), with each point's sample count (`rows`) and label-1 count (`positives`)."""

    values: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    def take(self, indices: np.ndarray) -> WeightedPoints:
        return WeightedPoints(
            self.values[:, indices], self.rows[indices], self.positives[indices]
        )


def grow_tree(
    points: WeightedPoints, max_depth: int, node_id: int = 1
) -> Iterator[Node]:
    """Grow a tree of depth at most `max_depth` and yield its nodes in preorder."""
    node = Node(node_id, int(points.rows.sum()), int(points.positives.sum()))
    if node.may_split(max_depth):
        node = _with_best_split(node, points)
    yield node
    if node.axis is not None:
        left_mask = points.values[node.axis] <= node.threshold
        for child_id, mask in enumerate((left_mask, ~left_mask), 2 * node_id):
            yield from grow_tree(points.take(mask), max_depth, child_id)


def _with_best_split(node: Node, points: WeightedPoints) -> Node:
    """Return the node with its lowest-impurity split, or unchanged if all points have identical features.

    Ties are broken by lowest feature index, then by lowest threshold.
    """
    order = points.values.argsort(axis=1)
    sorted_values = np.take_along_axis(points.values, order, axis=1)
    can_split = sorted_values[:, :-1] < sorted_values[:, 1:]
    if not can_split.any():
        return node
    costs = node.cut_costs(
        *(
            counts[order[:, :-1]].cumsum(axis=1)
            for counts in (points.rows, points.positives)
        )
    )
    axis, split_idx = np.unravel_index(
        np.where(can_split, costs, np.inf).argmin(), costs.shape
    )
    return node.cut_between(axis, *sorted_values[axis, split_idx : split_idx + 2])


def _weighted_gini(n_samples: np.ndarray, n_positive: np.ndarray) -> np.ndarray:
    return n_positive * ((n_samples - n_positive) / np.maximum(n_samples, 1))
