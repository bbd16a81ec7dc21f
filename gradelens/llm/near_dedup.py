"""Near-duplicate document detection based on the Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gradelens.llm.documents import (
    analyze_text_column,
    document_key,
    unpack_row,
    pack_row,
)
from gradelens.llm.linking import CandidateFilter, cluster_by_similarity
from gradelens.llm.plans import join_group_aggregates, store, materialize_result
from gradelens.llm.prefix_filter import find_candidate_nodes
from gradelens.llm.sketching import (
    SKETCH_SIZE,
    choose_band_width,
    compute_sketch,
    compute_min_agreement,
    hash_shingles,
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Two documents are linked if their `shingle_words`-word shingle sets have Jaccard similarity >= `threshold`.

    `miss_rate` bounds the false negative rate of the sketches for a pair exactly at the threshold; the rate drops
    quickly for more similar pairs. The block sizes limit the work per task and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    block_rows: int = 1024
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `kept` per document.

    Null texts and texts without words are never linked. Links depend only on the text, so rows that share an id may
    belong to different components. Null ids sort last; `component_id` is null if all ids in the component are null.
    """
    components = _assign_components(docs, rule)
    doc_id = F.col("key.doc_id")
    component_id = F.col("keeper.doc_id")
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return components.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id. Rows with equal id and text are returned once.

    Line deduplication removes the shared text that identifies a near duplicate. To catch those, pass the earlier texts
    of `docs` as `originals`: an id is then also dropped if all its originals are near duplicates of a smaller id's.
    """
    spark = docs.sparkSession
    canonical_keys = materialize_result(
        spark,
        lambda: _assign_components(docs, rule).filter("key = keeper").select("key"),
    )
    if originals is not None:
        duplicate_ids = materialize_result(
            spark, lambda: _find_duplicate_ids(originals, docs.select("doc_id"), rule)
        )
        canonical_keys = canonical_keys.join(
            duplicate_ids, F.col("key.doc_id") == F.col("doc_id"), "left_anti"
        )
    return unpack_row(
        pack_row(docs, key=document_key())
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi"),
        {},
    )


def _find_duplicate_ids(
    docs: DataFrame, candidate_ids: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    texts = store(
        docs.select("doc_id", "text").join(
            candidate_ids.distinct(), "doc_id", "left_semi"
        )
    )
    kept_by_id = (
        cluster_near_duplicates(texts, rule)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return kept_by_id.filter(~F.col("kept")).select("doc_id")


def _assign_components(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return each row's `key` and `n_shingles`, and the key of its component's canonical row as `keeper`.

    Rows with identical shingle sets collapse into one node. Nodes that share an LSH band and match in enough sketch
    coordinates form candidate groups. Only those nodes' texts are re-read and verified on their full shingle sets.
    """
    rows = _build_sketch_nodes(docs, rule.shingle_words)
    nodes = rows.filter("row_id = node AND n_shingles > 0")
    candidate_filter = partial(_filter_linkable_nodes, docs, nodes, rule)
    components = _verify_candidates(
        docs,
        _find_candidate_groups(nodes, rule, candidate_filter),
        rule,
        candidate_filter,
    )

    def with_root(groups: DataFrame) -> DataFrame:
        return groups.join(components, "node")

    rows_with_root = join_group_aggregates(
        rows, "node", F.col("row_id"), {}, with_root, how="left"
    )
    labelled = store(
        rows_with_root.select(
            "row_id", "key", "n_shingles", F.coalesce("root", "node").alias("root")
        )
    )
    return join_group_aggregates(
        labelled, "root", F.col("row_id"), {"keeper": F.min("key")}
    )


def _build_sketch_nodes(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_text(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        hashes = hash_shingles(text, shingle_words)
        if not hashes.size:
            return 0, None, None
        # One byte per coordinate is enough: collisions can add false positives but never false negatives.
        return (
            len(hashes),
            xxh3_128_digest(hashes.data),
            compute_sketch(hashes).astype(np.uint8).tobytes(),
        )

    sketch_struct = analyze_text_column(
        sketch_text, "n_shingles bigint, digest binary, sketch binary"
    )
    keyed = docs.select(document_key().alias("key"), sketch_struct.alias("found"))
    rows = store(
        keyed.select("key", "found.*", F.monotonically_increasing_id().alias("row_id"))
    )

    def filter_duplicate_sets(shingle_sets: DataFrame) -> DataFrame:
        return shingle_sets.filter("copies > 1").drop("copies")

    aggregates = {"node": F.min("row_id"), "copies": F.count("*")}
    grouped = join_group_aggregates(
        rows, "digest", F.col("row_id"), aggregates, filter_duplicate_sets, how="left"
    )
    return store(
        grouped.withColumn("node", F.coalesce("node", "row_id")).drop("digest")
    )


def _find_candidate_groups(
    nodes: DataFrame, rule: NearDuplicateConfig, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return the nodes that may have a near duplicate, each with its candidate group id as `group`."""
    band_width = choose_band_width(rule.threshold, rule.miss_rate / 2)
    min_agreement = compute_min_agreement(rule.threshold, rule.miss_rate / 2)

    def build_sketch_matcher(
        sketches: Sequence[bytes],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH_SIZE)
        return (
            lambda row, others: (matrix[others] == matrix[row]).sum(
                axis=1, dtype=np.int16
            )
            >= min_agreement
        )

    band_starts = range(1, SKETCH_SIZE - band_width + 2, band_width)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("sketch", start, band_width))
            for start in band_starts
        )
    )
    members = nodes.select(
        F.explode(buckets).alias("group"),
        "node",
        F.lit(1 / rule.block_rows).alias("load"),
    )
    linked = cluster_by_similarity(
        members,
        nodes.select("node", F.col("sketch").alias("payload")),
        build_sketch_matcher,
        candidate_filter,
    )
    with_roots = linked.unionByName(
        linked.select(F.col("root").alias("node"), "root").distinct()
    )
    return nodes.join(with_roots, "node").select(
        F.col("root").alias("group"), "node", "key", "n_shingles"
    )


def _verify_candidates(
    docs: DataFrame,
    candidate_groups: DataFrame,
    rule: NearDuplicateConfig,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    shingle_words = rule.shingle_words
    threshold = rule.exact_threshold

    def build_jaccard_matcher(
        texts: Sequence[bytes],
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        hashes = [hash_shingles(text, shingle_words) for text in texts]
        sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
        distinct_hashes, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])

        def is_similar(row: int, others: np.ndarray) -> np.ndarray:
            in_row_set = np.zeros(len(distinct_hashes), bool)
            in_row_set[shingle_sets[row]] = True
            hits = in_row_set[np.concatenate([shingle_sets[other] for other in others])]
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64
            )
            return overlap * threshold.denominator >= threshold.numerator * (
                sizes[row] + sizes[others] - overlap
            )

        return is_similar

    candidates = _join_texts(candidate_groups, docs)
    load = (1 / rule.block_rows + F.col("n_shingles") / rule.block_shingles).alias(
        "load"
    )
    payloads = candidates.select("node", F.col("text").cast("binary").alias("payload"))
    return cluster_by_similarity(
        candidates.select("group", "node", load),
        payloads,
        build_jaccard_matcher,
        candidate_filter,
    )


def _filter_linkable_nodes(
    docs: DataFrame, nodes: DataFrame, rule: NearDuplicateConfig, labelled: DataFrame
) -> DataFrame:
    shingle_words = rule.shingle_words
    shingle_struct = analyze_text_column(
        lambda text: (hash_shingles(text, shingle_words).view(np.int64),),
        "shingles array<bigint>",
    )
    node_texts = _join_texts(
        labelled.join(nodes.select("node", "key", "n_shingles"), "node"), docs
    )
    shingles = node_texts.select(
        "node",
        "label",
        "n_shingles",
        F.explode(shingle_struct["shingles"]).alias("shingle"),
    )
    return find_candidate_nodes(shingles, rule.exact_threshold)


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text")
    return store(texts.join(nodes.hint("shuffle_hash"), "key").dropDuplicates(["node"]))
