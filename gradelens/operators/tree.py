"""Shallow decision trees for binary (0/1) classification, trained with the Gini criterion.

A tree is a DataFrame with one row per node. The root is node 1. Node i has left child 2i, for values at or below
its threshold, and right child 2i + 1. MLlib's learner is not used because it merges sibling leaves that predict the
same class, which hides their purity, and because it cannot train one tree per group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.kernels.fitting import FitCoroutine, combine_fits
from gradelens.kernels.narrowing import ScanBudget, grow_tree_by_refinement
from gradelens.kernels.splits import Node, WeightedPoints, grow_tree
from gradelens.operators.preparation import filter_complete_rows
from gradelens.plans.groups import apply_by_group_size, solve_groups
from gradelens.plans.limits import get_hot_group_threshold
from gradelens.plans.lineage import cached, keep
from gradelens.plans.lookup import (
    join_model,
    colocate_groups,
    get_column_max,
    with_group_aggregates,
)
from gradelens.plans.passes import ColumnArrays, GroupFit, fit_iteratively
from gradelens.settings import StudySettings

MAX_DEPTH = 10
NODE_SCHEMA = (
    "node_id INT, n_samples BIGINT, n_positive BIGINT, feature STRING, threshold DOUBLE"
)

# Total histogram bins across all trees trained in the same pass (20 MB).
_BINS_PER_PASS = 2**19


@dataclass(frozen=True)
class TreeLearner:
    """Fits one group's tree from its features, `label` and optional `weight`, producing `NODE_SCHEMA` rows.

    Each pass fetches at most `fetched_rows` rows in total across the groups that share it.
    """

    features: tuple[str, ...]
    max_depth: int
    fetched_rows: int

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be between 1 and {MAX_DEPTH}, not {self.max_depth}"
            )

    def in_memory(self, group: ColumnArrays) -> list[dict]:
        return self._rows(grow_tree(self._points(group), self.max_depth))

    def by_passes(self, n_groups: int) -> FitCoroutine:
        budget = ScanBudget(_BINS_PER_PASS // n_groups, self.fetched_rows // n_groups)
        return self._rows(
            (
                yield from grow_tree_by_refinement(
                    self._points, len(self.features), self.max_depth, budget
                )
            )
        )

    def _points(self, columns: ColumnArrays) -> WeightedPoints:
        weights = (
            columns["weight"]
            if "weight" in columns
            else np.ones(len(columns["label"]), np.int64)
        )
        # Adding zero normalizes -0.0 to 0.0.
        return WeightedPoints(
            np.stack([columns[name] for name in self.features]) + 0.0,
            weights,
            weights * columns["label"],
        )

    def _rows(self, nodes: Iterable[Node]) -> list[dict]:
        feature_by_axis = dict(enumerate(self.features))
        return [
            node._asdict() | {"feature": feature_by_axis.get(node.axis)}
            for node in nodes
        ]


def fit_decision_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    by: Sequence[str] = (),
    max_depth: int = StudySettings.tree_depth,
) -> DataFrame:
    """Fit one tree per group on the complete rows. See `describe_nodes` for the output columns.

    Splits are exact at any data size: each is the best of all midpoints between adjacent values. Ties are broken by
    feature order and then by the lowest threshold. Ordinary groups are fitted in memory within one task. Hot groups
    are never shuffled or sorted: histogram refinement locates each split in about one pass per tree level.
    """
    learner = TreeLearner(
        tuple(features), max_depth, get_hot_group_threshold(df.sparkSession)
    )

    def start_fit(n_groups: int) -> GroupFit:
        return (yield from combine_fits({"tree": learner.by_passes(n_groups)}))["tree"]

    def fit_hot_groups(hot_df: DataFrame) -> DataFrame:
        with cached(hot_df):
            return fit_iteratively(hot_df, by, start_fit, NODE_SCHEMA)

    training_df = filter_complete_rows(df, features).filter(F.col(label).isNotNull())
    feature_cols = (F.col(name).cast("double") for name in features)
    nodes = apply_by_group_size(
        training_df.select(*by, *feature_cols, F.col(label).cast("int").alias("label")),
        by,
        ordinary=lambda ordinary_df: keep(
            solve_groups(ordinary_df, by, learner.in_memory, NODE_SCHEMA), by
        ),
        hot=fit_hot_groups,
    )
    return describe_nodes(nodes, by)


def describe_nodes(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive node statistics from `NODE_SCHEMA` rows, returning `node_id`, `depth`, `feature` and `threshold` (both
    null for leaves), the exact `n_samples`, `n_positive` and `n_negative` counts, `impurity` and `prediction`.
    """
    positive_rate = F.col("n_positive") / F.col("n_samples")
    return nodes.select(
        *by,
        "node_id",
        (F.length(F.bin("node_id")) - 1).alias("depth"),
        "feature",
        "threshold",
        "n_samples",
        "n_positive",
        (F.col("n_samples") - F.col("n_positive")).alias("n_negative"),
        (2 * positive_rate * (1 - positive_rate)).alias("impurity"),
        (2 * F.col("n_positive") > F.col("n_samples")).cast("int").alias("prediction"),
    )


def predict_tree(
    df: DataFrame, features: Sequence[str], tree: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `leaf_id` and `prediction`, dropping incomplete rows and groups that have no tree."""
    current_node = F.get("_nodes", F.col("leaf_id"))
    feature_value = F.coalesce(
        *(
            F.when(current_node.axis == index, F.col(name))
            for index, name in enumerate(features)
        )
    )
    child_id = 2 * F.col("leaf_id") + (feature_value > current_node.threshold).cast(
        "int"
    )
    routed = join_model(
        filter_complete_rows(df, features), _collect_node_array(tree, features, by), by
    ).withColumn("leaf_id", F.lit(1))
    for _ in range(get_column_max(tree, "depth") or 0):
        routed = routed.withColumn("leaf_id", F.coalesce(child_id, "leaf_id"))
    return routed.withColumn("prediction", current_node.prediction).drop("_nodes")


def get_leaf_bounds(
    tree: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each leaf with its feature ranges, from `<feature>_above` (exclusive) to `<feature>_up_to` (inclusive).

    A bound is null if no split constrains that side.
    """

    def get_path_thresholds(name: str, side: int) -> Column:
        def get_ancestor_threshold(levels_up: Column) -> Column:
            path_node_id = F.call_function("shiftright", F.col("node_id"), levels_up)
            parent = F.col("_splits")[F.shiftright(path_node_id, 1)]
            return F.when(
                (path_node_id % 2 == side) & (parent.feature == name), parent.threshold
            )

        return F.transform(F.sequence(F.lit(0), "depth"), get_ancestor_threshold)

    splits = F.map_from_entries(
        F.collect_list(F.struct("node_id", F.struct("feature", "threshold")))
    )
    leaves = with_group_aggregates(
        colocate_groups(tree, by), by, _splits=splits
    ).filter(F.col("feature").isNull())
    for name in features:
        bounds = {
            f"{name}_above": F.array_max(get_path_thresholds(name, 1)),
            f"{name}_up_to": F.array_min(get_path_thresholds(name, 0)),
        }
        leaves = leaves.withColumns(bounds)
    return leaves.drop("_splits")


def _collect_node_array(
    tree: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Collect each group's tree into a single `_nodes` array indexed by node ID."""
    axis = F.array_position(F.lit(list(features)), F.col("feature")) - 1
    entries = F.collect_list(
        F.struct("node_id", F.struct(axis.alias("axis"), "threshold", "prediction"))
    )
    node_maps = (
        colocate_groups(tree, by)
        .groupBy(*by)
        .agg(F.map_from_entries(entries).alias("nodes"))
    )
    node_array = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("nodes"))),
        lambda i: F.col("nodes")[i],
    )
    return keep(
        node_maps.filter(F.size("nodes") > 0).select(*by, node_array.alias("_nodes")),
        by,
    )
