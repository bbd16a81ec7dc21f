"""Grow an exact greedy Gini decision tree on a table of any size, using bounded-size histograms.

Impurity is concave, so no split inside a bin can beat sending each of its classes entirely to one side. A bin is "open"
while that lower bound could match the best split between bins. Each pass refines the open bins until they contain few
rows. The next pass fetches those rows to determine the exact split, and also aggregates all other rows into the
histograms of the node's children. Each tree level therefore costs one pass, plus one per refinement its size requires.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any, NamedTuple

import numpy as np

from gradelens.kernels.fitting import FitCoroutine, AggregationRequest
from gradelens.kernels.histograms import Histogram, BinGrid
from gradelens.kernels.splits import Node, WeightedPoints

# Prevents rounding errors from pruning a bin that ties with the best split.
_COST_TOLERANCE_FACTOR = 1 + 1e-12
_LEAST_GRID, _LARGEST_GRID = 32, 4096
# The root grid must span all doubles because the value range is not yet known.
_MAX_ROOT_BINS = 2**17
_MIN_SUBDIVISIONS = 8


class ScanBudget(NamedTuple):
    """The maximum histogram `bins` and fetched `rows` that one pass returns, per task or for the whole table."""

    bins: int
    rows: int


class NodeScanPlan(NamedTuple):
    """Specifies how a pass processes the points that reach a node.

    Points in any `fetched` interval are collected. The rest are binned into `grids` and routed to a child by `split`.
    Intervals and grids are keyed by feature axis.
    """

    split: Node | None = None
    grids: Mapping[int, BinGrid] = {}
    fetched: Mapping[int, tuple[float, float]] = {}


@dataclass
class ScanResult:
    """The output of a pass: histogram `bins` keyed by (node ID, axis), and `fetched` points keyed by node ID."""

    bins: dict[tuple[int, int], Histogram] = field(default_factory=dict)
    fetched: dict[int, WeightedPoints] = field(default_factory=dict)

    def __add__(self, other: ScanResult) -> ScanResult:
        merged = ScanResult(self.bins | other.bins, self.fetched | other.fetched)
        for key in self.bins.keys() & other.bins.keys():
            merged.bins[key] = self.bins[key].plus(other.bins[key])
        for key in self.fetched.keys() & other.fetched.keys():
            merged.fetched[key] = WeightedPoints(
                *map(np.hstack, zip(self.fetched[key], other.fetched[key]))
            )
        return merged

    def to_plain(self) -> list[dict]:
        """Convert to built-in containers, because executors cannot resolve this module's classes by name."""
        return [
            {key: tuple(arrays) for key, arrays in part.items()}
            for part in (self.bins, self.fetched)
        ]

    @classmethod
    def from_plain(cls, parts: list[dict]) -> ScanResult:
        return cls(
            *(
                {key: value_type(*arrays) for key, arrays in part.items()}
                for value_type, part in zip((Histogram, WeightedPoints), parts)
            )
        )


def scan_points(
    plans: Mapping[int, NodeScanPlan], points: WeightedPoints, node_id: int = 1
) -> ScanResult:
    """Apply the scan plans of a node and its descendants to a batch of that node's points."""
    plan, result = plans[node_id], ScanResult()
    if plan.fetched:
        masks = [
            (low <= points.values[a]) & (points.values[a] <= high)
            for a, (low, high) in plan.fetched.items()
        ]
        is_fetched = np.any(masks, axis=0)
        result.fetched[node_id], points = points.take(is_fetched), points.take(
            ~is_fetched
        )
    for axis, grid in plan.grids.items():
        result.bins[node_id, axis] = Histogram.count(
            grid, points.values[axis], points.rows, points.positives
        )
    for child_id in plans.keys() & {2 * node_id, 2 * node_id + 1}:
        goes_right = points.values[plan.split.axis] > plan.split.threshold
        result += scan_points(plans, points.take(goes_right == child_id % 2), child_id)
    return result


def grow_tree_by_refinement(
    to_points: Callable[[Any], WeightedPoints],
    n_features: int,
    max_depth: int,
    budget: ScanBudget,
) -> FitCoroutine:
    """Fit the same nodes as `grow_tree` would on all rows, as a coroutine. `to_points` converts a batch of rows.

    A very small budget may be exceeded, because each histogram needs a minimum number of bins to make progress.
    """
    nodes: dict[int, Node] = {}
    searches: list[_SplitSearch] = []
    root_grid = BinGrid.over_all_doubles(
        int(np.clip(budget.bins // n_features, _LEAST_GRID, _MAX_ROOT_BINS))
    )
    pending_plans = {1: NodeScanPlan(grids=dict.fromkeys(range(n_features), root_grid))}
    while searches or pending_plans:
        grid_size = max(
            _LEAST_GRID,
            budget.bins // (n_features * 2 * (len(searches) + len(pending_plans))),
        )
        plans = {
            node_id: NodeScanPlan(node) for node_id, node in nodes.items()
        } | pending_plans
        remaining_rows = budget.rows
        for search in sorted(searches, key=_SplitSearch.contested_rows):
            remaining_rows -= search.contested_rows()
            plans |= (
                search.closing_probes(max_depth, grid_size)
                if remaining_rows >= 0
                else search.finer_probes(grid_size)
            )

        response = yield _build_scan_request(plans, to_points)
        if response is None:
            return []

        result = ScanResult.from_plain(response)
        updated_searches = [
            _SplitSearch.begin(node_id, result, n_features) for node_id in pending_plans
        ]
        for search in searches:
            updated_searches += search.learn(plans, result)
        searches, pending_plans = [], {}
        # Parents precede their children, so a child's search overrides the entries its parent adds here.
        for search in updated_searches:
            node_id = search.node.node_id
            pending_plans.pop(node_id, None)
            nodes[node_id] = search.node
            if search.node.may_split(max_depth) and search.has_open_bins():
                searches.append(search)
            elif search.node.may_split(max_depth):
                nodes |= {
                    node.node_id: node for node in (search.split, *search.children())
                }
                pending_plans |= search.child_probes(
                    max_depth, grid_size, only_impure=True
                )
    return [nodes[node_id] for node_id in sorted(nodes)]


def _build_scan_request(
    plans: Mapping[int, NodeScanPlan], to_points: Callable[[Any], WeightedPoints]
) -> AggregationRequest:
    return AggregationRequest(
        ask=lambda rows: scan_points(plans, to_points(rows)).to_plain(),
        merge=lambda left, right: (
            ScanResult.from_plain(left) + ScanResult.from_plain(right)
        ).to_plain(),
    )


class _SplitSearch:
    """Search state for one node: a histogram per axis, the best `split` between bins, and masks of the `open` bins."""

    def __init__(self, node_id: int, histograms: Sequence[Histogram]) -> None:
        self.histograms = histograms
        self.split = self.node = Node(
            node_id, int(histograms[0].rows.sum()), int(histograms[0].positives.sum())
        )
        best_cost = np.inf
        for axis, bins in enumerate(histograms):
            costs = self.node.cut_costs(
                bins.rows.cumsum()[:-1], bins.positives.cumsum()[:-1]
            )
            if costs.min(initial=np.inf) < best_cost:
                split_idx = costs.argmin()
                best_cost, self.split = costs[split_idx], self.node.cut_between(
                    axis, bins.high[split_idx], bins.low[split_idx + 1]
                )
        self.bounds = [self._least_costs(bins) for bins in histograms]
        self.open = [
            np.isfinite(bound) & (bound <= best_cost * _COST_TOLERANCE_FACTOR)
            for bound in self.bounds
        ]

    @classmethod
    def begin(cls, node_id: int, result: ScanResult, n_features: int) -> _SplitSearch:
        return cls(node_id, [result.bins[node_id, axis] for axis in range(n_features)])

    def has_open_bins(self) -> bool:
        return any(is_open.any() for is_open in self.open)

    def children(self) -> list[Node]:
        if self.split.axis is None:
            return []
        child_histograms = enumerate(self._sides(), 2 * self.node.node_id)
        return [
            Node(child_id, int(bins.rows.sum()), int(bins.positives.sum()))
            for child_id, bins in child_histograms
        ]

    def child_probes(
        self, max_depth: int, grid_size: int, only_impure: bool
    ) -> dict[int, NodeScanPlan]:
        """Build initial scan plans for the splittable children, with grids derived from this node's histograms."""
        plans, n_bins = {}, min(grid_size, _LARGEST_GRID)
        for side_idx, child in enumerate(self.children()):
            if (
                child.may_split(max_depth)
                if only_impure
                else child.node_id < 2**max_depth
            ):
                histograms_by_axis = dict(enumerate(self.histograms)) | {
                    self.split.axis: self._sides()[side_idx]
                }
                grids = {
                    axis: bins.even_grid(n_bins)
                    for axis, bins in histograms_by_axis.items()
                }
                # The threshold may still move and send lower values to the right child.
                grids[self.split.axis].starts[0] = -np.inf
                plans[child.node_id] = NodeScanPlan(grids=grids)
        return plans

    def contested_rows(self) -> int:
        return sum(
            int(self.histograms[axis].rows[mask].sum())
            for axis, mask in self._contested().items()
        )

    def closing_probes(self, max_depth: int, grid_size: int) -> dict[int, NodeScanPlan]:
        """Build plans that fetch the rows in the candidate ranges and bin the rest for the best split's children."""
        candidate_bins = {
            axis: self.histograms[axis].take(mask)
            for axis, mask in self._contested().items()
        }
        node_plan = NodeScanPlan(
            self.split,
            fetched={
                axis: (bins.low[0], bins.high[-1])
                for axis, bins in candidate_bins.items()
            },
        )
        return {self.node.node_id: node_plan} | self.child_probes(
            max_depth, grid_size, only_impure=False
        )

    def finer_probes(self, grid_size: int) -> dict[int, NodeScanPlan]:
        """Build a plan that subdivides the open bins. If there are too many, prioritize the lowest cost bounds."""
        grids = {}
        for axis, (bins, bounds, is_open) in enumerate(
            zip(self.histograms, self.bounds, self.open)
        ):
            if n_selected := min(int(is_open.sum()), grid_size // _MIN_SUBDIVISIONS):
                selected = bins.take(np.sort(bounds.argsort()[:n_selected]))
                grids[axis] = BinGrid.within(
                    selected.low,
                    selected.high,
                    min(grid_size // n_selected, _LARGEST_GRID),
                )
        return {self.node.node_id: NodeScanPlan(grids=grids)}

    def learn(
        self, plans: Mapping[int, NodeScanPlan], result: ScanResult
    ) -> list[_SplitSearch]:
        """Return the updated search after a pass, plus the children's searches if the pass produced their histograms."""
        node_id = self.node.node_id
        histograms = list(self.histograms)
        plan = plans[node_id]
        fetched = result.fetched.get(node_id)
        for axis, grid in plan.grids.items():
            is_subdivided = np.isin(histograms[axis].high, grid.ends)
            histograms[axis] = histograms[axis].refined(
                is_subdivided, result.bins[node_id, axis]
            )
        for axis, interval in plan.fetched.items():
            values = np.unique(fetched.values[axis].clip(*interval))
            exact_bins = Histogram.count(
                BinGrid(values, values),
                fetched.values[axis],
                fetched.rows,
                fetched.positives,
            )
            histograms[axis] = histograms[axis].refined(
                self._contested()[axis], exact_bins
            )
        search = _SplitSearch(node_id, histograms)

        child_ids = sorted(plans.keys() & {2 * node_id, 2 * node_id + 1})
        if not child_ids or search.split.axis != self.split.axis:
            return [search]
        full_result = result + scan_points(
            {**plans, node_id: NodeScanPlan(search.split)}, fetched, node_id
        )
        return [
            search,
            *(
                _SplitSearch.begin(child_id, full_result, len(histograms))
                for child_id in child_ids
            ),
        ]

    def _sides(self) -> tuple[Histogram, Histogram]:
        bins = self.histograms[self.split.axis]
        return bins.take(bins.high <= self.split.threshold), bins.take(
            bins.high > self.split.threshold
        )

    def _least_costs(self, bins: Histogram) -> np.ndarray:
        """Return a lower bound on the cost of any split inside each bin, or infinity for single-value bins."""
        cum_rows = bins.rows.cumsum()
        cum_positives = bins.positives.cumsum()
        right_counts = product((0, bins.positives), (0, bins.rows - bins.positives))
        corner_costs = [
            self.node.cut_costs(cum_rows - n_pos - n_neg, cum_positives - n_pos)
            for n_pos, n_neg in right_counts
        ]
        return np.where(bins.low < bins.high, np.min(corner_costs, axis=0), np.inf)

    def _contested(self) -> dict[int, np.ndarray]:
        """Return a mask of each axis's candidate range: first to last open bin, extended to the best split on its axis.

        Rows outside these ranges cannot change sides unless the split moves to another axis.
        """
        masks = {}
        for axis, (bins, is_open) in enumerate(zip(self.histograms, self.open)):
            if is_open.any():
                endpoints = [bins.low[is_open][0], bins.high[is_open][-1]]
                endpoints += [self.split.threshold] if axis == self.split.axis else []
                masks[axis] = (bins.low >= min(endpoints)) & (
                    bins.high <= max(endpoints)
                )
        return masks
