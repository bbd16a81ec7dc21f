"""Exact, linear-time pruning of sets in a large candidate group that cannot be similar to any other set.

Texts generated from the same template overlap without being near-duplicates, and comparing all pairs would take
quadratic time. This is the prefix and positional filter of Xiao, Wang, Lin and Yu (2008), expressed as aggregations.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradelens.llm.plans import join_group_aggregates, store


def find_candidate_nodes(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the nodes with Jaccard similarity of at least `threshold` to a node with a different label.

    `shingles` has one row of `node`, `label`, `n_shingles` and `shingle` per set element. With all sets sorted by
    ascending shingle frequency, the overlap of two sets is bounded by the suffix starting at their first common
    shingle. Similar sets need an overlap of at least threshold / (1 + threshold) of their combined size.
    """
    node = F.col("node")
    size = F.col("n_shingles")
    scale = threshold.numerator
    label_aggs = {"mixed": F.min("label") != F.max("label")}

    def filter_mixed_labels(groups_df: DataFrame) -> DataFrame:
        return groups_df.filter("mixed").drop("mixed")

    counted_df = join_group_aggregates(
        store(shingles),
        "shingle",
        node,
        label_aggs | {"frequency": F.count("*")},
        filter_mixed_labels,
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy(node).orderBy(F.desc("frequency"), "shingle"))
        .cast("bigint")
    )
    # Upper bound on the size of a similar set if this is the first common shingle, multiplied by `scale`.
    max_match_size = suffix_length * (scale + threshold.denominator) - size * scale
    bounded_df = counted_df.withColumns(
        {"following": suffix_length, "room": max_match_size}
    ).drop("frequency")
    prefixes_df = store(
        bounded_df.filter(F.col("following") * threshold.denominator >= size * scale)
    )

    bound_aggs = label_aggs | {"least_size": F.min(size), "most_room": F.max("room")}
    matched_df = join_group_aggregates(
        prefixes_df, "shingle", node, bound_aggs, filter_mixed_labels
    )
    within_bounds = (F.col("room") >= F.col("least_size") * scale) & (
        F.col("most_room") >= size * scale
    )
    return matched_df.filter(within_bounds).select(node).distinct()
