"""Cluster similar members of arbitrarily large groups into connected components without materializing all pairs.

Each task loads one or two blocks of a group, compares their rows in memory, and emits only the edges that merge
components. Every pair in a group is either compared, already connected or proven dissimilar, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.components import connected_components
from gradelens.llm.plans import join_group_aggregates, store
from gradelens.plans.groups import solve_groups, split_by_groups
from gradelens.plans.lookup import join_model

# Takes the payloads of a task's rows and returns a function that tests one row for similarity to an array of others.
ComparatorFactory = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]
# Takes `node` and `label` columns and returns every `node` that may be similar to a node with a different label.
CandidateFilter = Callable[[DataFrame], DataFrame]

_NUM_PIVOTS = 12
# The first pass only needs to compare each member with the pivots, so it uses small blocks to balance the load.
_FIRST_PASS_LOAD = 1 / 12
# Up to this many outlier blocks, comparing them with the whole group is cheaper than running the candidate filter.
_SMALL_GROUP_MAX_BLOCKS = 2


def cluster_by_similarity(
    members: DataFrame,
    payloads: DataFrame,
    comparer: ComparatorFactory,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Return the `connected_components` of the graph linking nodes that share a group and that `comparer` finds similar.

    `members` has `group`, `node` and `load`, the fraction of a block that the node occupies; `payloads` has `node` and
    `payload`. The first pass clusters each block together with a few pivots from its group, which merges a group of
    near-duplicates in linear time. Only the outliers, the nodes left outside a large group's main component, are then
    compared with the group's other blocks. Groups with many outliers are first pruned by `candidate_filter`.
    """
    n_blocks = F.least(F.ceil(F.sum("load") / _FIRST_PASS_LOAD), F.count("*"))
    aggregates = {
        "size": F.count("*"),
        "blocks": n_blocks,
        "lightest": F.min_by("node", "load"),
    }
    members_with_stats = store(
        join_group_aggregates(
            members,
            "group",
            F.col("node"),
            aggregates,
            lambda groups: groups.filter("size > 1"),
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.select(
            "group", "first", "second", "in_second", "label", "payload"
        )
        edges = solve_groups(
            tile_rows,
            ["group", "first", "second"],
            partial(_find_links_in_tile, comparer),
            "node bigint, root bigint",
        )
        return edges.select("node", "root")

    components = connected_components(
        find_edges(_build_pivot_blocks(members_with_stats.join(payloads, "node")))
    )
    large_group_members = members_with_stats.filter("blocks > 1")
    if not large_group_members.count():
        return components
    labelled_df = large_group_members.join(components, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    labelled_df = store(labelled_df.select("group", "node", "load", "label"))
    unresolved_groups = _find_unresolved_groups(labelled_df)
    groups_to_prune = unresolved_groups.filter(
        F.col("stray_blocks") > _SMALL_GROUP_MAX_BLOCKS
    )
    if groups_to_prune.count():
        members_to_prune, other_members = split_by_groups(
            labelled_df, groups_to_prune, ["group"]
        )
        candidates = candidate_filter(
            members_to_prune.select("node", "label").distinct()
        )
        labelled_df = store(
            other_members.unionByName(
                members_to_prune.join(candidates, "node", "left_semi")
            )
        )
        unresolved_groups = _find_unresolved_groups(labelled_df)
    new_edges = store(
        find_edges(
            _block_pairs(
                join_model(
                    labelled_df, unresolved_groups, ["group"], sizes=unresolved_groups
                ).join(payloads, "node")
            )
        )
    )
    return (
        connected_components(components.unionByName(new_edges))
        if new_edges.count()
        else components
    )


def _block(blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "node"), blocks)


def _build_pivot_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to a block by hash, and replicate the pivots to every block of their group.

    The pivots are a few members sampled by hash, plus the one with the smallest load, which is often the text that the
    others extend.
    """
    is_pivot = (F.pmod(F.xxhash64(F.lit("pivot"), "node"), "size") < _NUM_PIVOTS) | (
        F.col("node") == F.col("lightest")
    )
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_block("blocks"))
    )
    assigned_df = members.withColumn("first", F.explode(block_ids))
    return assigned_df.withColumns(
        {"second": F.col("first"), "in_second": F.lit(False), "label": F.col("node")}
    )


def _find_unresolved_groups(labelled_df: DataFrame) -> DataFrame:
    """Return the groups that still have outliers, with `main` set to the label of their largest component by load."""
    component_stats = labelled_df.groupBy("group", "label").agg(
        F.sum("load").alias("load"), F.count("*").alias("count")
    )
    group_stats = component_stats.groupBy("group").agg(
        F.max_by("label", "load").alias("main"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        F.sum("count").alias("count"),
    )
    return store(group_stats.filter("stray_blocks > 0"))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members to every pair of blocks in their group that includes at least one outlier block.

    Outlier blocks are numbered first, followed by the main component's blocks.
    """
    n_outlier_blocks = F.col("stray_blocks")
    in_main = F.col("label") == F.col("main")
    block_id = F.when(in_main, n_outlier_blocks + _block("main_blocks")).otherwise(
        _block(n_outlier_blocks)
    )
    n_partners = F.when(in_main, n_outlier_blocks).otherwise(
        n_outlier_blocks + F.col("main_blocks")
    )
    paired_df = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    partner_id = F.col("partner")
    tile_columns = {
        "first": F.least(block_id, partner_id),
        "second": F.greatest(block_id, partner_id),
        "in_second": block_id > partner_id,
    }
    return paired_df.withColumns(tile_columns)


def _find_links_in_tile(
    comparer: ComparatorFactory, tile: dict[str, np.ndarray]
) -> list[dict[str, int]]:
    """Compare the first block with the second, or a single block with itself, skipping pairs that are already connected."""
    is_similar = comparer(tile["payload"])
    labels = tile["label"].copy()
    candidate_mask = (
        tile["in_second"].copy()
        if tile["in_second"].any()
        else np.ones(len(labels), bool)
    )
    for row in np.flatnonzero(~tile["in_second"]).tolist():
        candidate_mask[row] = False
        (candidates,) = np.nonzero(candidate_mask & (labels != labels[row]))
        if candidates.size and (
            matched_labels := labels[candidates[is_similar(row, candidates)]].tolist()
        ):
            min_label, *labels_to_merge = sorted({labels[row], *matched_labels})
            for label in labels_to_merge:
                labels[labels == label] = min_label
    label_pairs = set(zip(tile["label"].tolist(), labels.tolist()))
    return [
        {"node": old_label, "root": new_label}
        for old_label, new_label in label_pairs
        if old_label != new_label
    ]
