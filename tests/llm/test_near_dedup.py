from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gradelens.llm import linking, queries, sketching
from gradelens.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gradelens.llm.prefix_filter import find_candidate_nodes
from gradelens.llm.sketching import SKETCH_SIZE, compute_sketch, compute_min_agreement
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_documents,
    add_conflicting_columns,
    words_of,
)
from tests.support.frames import assert_same_rows, create_df


def reference_near_dedup(rows, shingle_words: int) -> list[dict]:
    word_lists = [words_of(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(1, len(words) - shingle_words + 1))
        }
        - {()}
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    results = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        min_id = min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_shingles": len(shingles),
                "component_id": min_id,
                "kept": doc_id == min_id,
            }
        )
    return results


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_threshold_texts() -> list[str]:
    """Return edited copies of one text, overlapping sliding windows, and texts that only share a long passage."""
    rng = random.Random(0)
    long_text = generate_text(2, 400).split()
    edited_copies = [
        apply_random_edits(generate_text(1, 60), rng.randrange(6), rng)
        for _ in range(150)
    ]
    windows = [
        " ".join(long_text[start : start + 91])
        for start in (*range(0, 150, 10), *range(151, 300, 10))
    ]
    return [
        *edited_copies,
        *windows,
        *(
            f"{generate_text(3, 80)} {generate_text(100 + i, 6 + i % 12)}"
            for i in range(60)
        ),
    ]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketch_jaccard_estimate_is_unbiased_and_within_error_bound(size):
    hash_sets = np.random.default_rng(size).integers(
        2**63, size=(200, size), dtype=np.uint64
    )
    match_counts = np.array(
        [
            (compute_sketch(hashes) == compute_sketch(hashes[size // 5 :])).sum()
            for hashes in hash_sets
        ]
    )
    assert match_counts.mean() / SKETCH_SIZE == pytest.approx(0.8, abs=0.006)
    assert match_counts.min() >= compute_min_agreement(0.8, 1e-5)
    assert match_counts.std() < 1.15 * np.sqrt(SKETCH_SIZE * 0.8 * 0.2)


def test_single_shingle_fills_every_bin_regardless_of_round_batching(monkeypatch):
    single_shingle = np.array([7], np.uint64)
    batched_sketch = compute_sketch(single_shingle)
    monkeypatch.setattr(sketching, "_DRAWS_TO_FILL", 1)
    assert (
        len(set(batched_sketch)) == SKETCH_SIZE
        and (compute_sketch(single_shingle) == batched_sketch).all()
    )


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_clusters_match_brute_force_for_any_block_size(spark, block_rows):
    texts = make_near_threshold_texts()
    rows = [
        *make_edge_case_rows(),
        *zip(random.Random(1).sample(range(100, 1000), len(texts)), texts),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "kept").repartition(5)
    result_df = cluster_near_duplicates(
        docs, NearDuplicateConfig(shingle_words=2, block_rows=block_rows)
    )
    assert_same_rows(result_df, reference_near_dedup(rows, 2))


def test_prefix_filter_keeps_every_node_with_a_cross_label_edge(spark):
    rng = random.Random(2)
    sets = [
        {
            *rng.sample(range(12), rng.randrange(1, 12)),
            *rng.sample(range(-9000, 0), n % 4),
        }
        for n in range(300)
    ]
    rows = [
        (node, node % 50, len(shingles), shingle)
        for node, shingles in enumerate(sets)
        for shingle in shingles
    ]
    shingles_df = create_df(
        spark, "node BIGINT, label BIGINT, n_shingles BIGINT, shingle BIGINT", rows
    )
    candidates = {
        row.node for row in find_candidate_nodes(shingles_df, Fraction(4, 5)).collect()
    }
    pairs = [(a, b) for a, b in combinations(range(300), 2) if a % 50 != b % 50]
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert (
        edges
        and {node for edge in edges for node in edge} <= candidates
        and len(candidates) < 200
    )


def test_documents_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    texts = [
        f"{generate_text(0, 100)} {generate_text(i, 15 + i % 10)}"
        for i in range(1, 600)
    ]
    rows = list(enumerate([*texts, f"{texts[0]} indeed"]))
    original_block_pairs = linking._block_pairs
    node_counts = []

    def spy_block_pairs(members):
        node_counts.append(members.select("node").distinct().count())
        return original_block_pairs(members)

    monkeypatch.setattr(linking, "_block_pairs", spy_block_pairs)
    result_df = cluster_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(block_rows=50)
    )
    assert_same_rows(result_df, reference_near_dedup(rows, 5))
    assert node_counts[-1] <= 2


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (9, other_text),
        (10, ""),
        (11, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 9, 10, 11]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_job_matches_brute_force(spark):
    assert_same_rows(
        queries.near_duplicates(spark, get_sample_dir()),
        reference_near_dedup(read_sample_documents(), 2),
    )
