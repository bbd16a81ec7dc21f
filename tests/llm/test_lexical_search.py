from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from gradelens.llm import queries, queries_sql
from gradelens.llm.lexical_search import index_documents, rank_documents
from gradelens.llm.max_sketch import (
    MAX_IMPACT,
    DocumentVectors,
    QueryVectors,
    update_top_k,
    score_upper_bounds,
)
from gradelens.llm.words import bounds_of
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_table,
    extract_terms,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows


def reference_search_results(rows, query_rows, k: int) -> list[dict]:
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for query_id, text in query_rows:
        query_terms[query_id] |= set(extract_terms(text))

    def bm25_score(terms: set[str], counts: Counter) -> int:
        length_norm = 50 + 50 * counts.total() * n_docs // total_terms
        idfs = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term, idf in idfs.items()
        )

    results = []
    for query_id, terms in query_terms.items():
        hits = [
            {"doc_id": doc_id, "score": score}
            for doc_id, counts in doc_term_counts
            if (score := bm25_score(terms, counts))
        ]
        hits.sort(
            key=lambda hit: (-hit["score"], hit["doc_id"] is None, hit["doc_id"] or 0)
        )
        results += [
            {"query_id": query_id, "rank": rank} | hit
            for rank, hit in enumerate(hits[:k], 1)
        ]
    return results


def create_queries_df(spark, query_rows):
    return add_conflicting_columns(
        documents(spark, query_rows).withColumnRenamed("doc_id", "query_id"),
        "term",
        "score",
    )


def test_sketches_upper_bound_scores_and_prune_most_documents():
    rng = np.random.default_rng(0)
    vocabulary = np.sort(rng.integers(-(2**63), 2**63, 3000))
    dense = rng.integers(1, MAX_IMPACT + 1, (2000, 3000)) * (
        rng.random((2000, 3000)) < rng.random((2000, 1)) / 10
    )
    dense[:, 0] = MAX_IMPACT
    doc_vectors = DocumentVectors(
        vocabulary[dense.nonzero()[1]],
        dense[dense > 0],
        bounds_of((dense > 0).sum(axis=1)),
    )
    query_vectors = QueryVectors(
        vocabulary,
        rng.integers(1, 9000, 3000),
        rng.permutation(3000)[:400],
        np.arange(0, 401, 20),
    )

    all_bounds = score_upper_bounds(
        doc_vectors.sketches(), doc_vectors.sketch_widths(), query_vectors
    )
    total_scored = 0
    for query_index, (codes, bounds) in enumerate(
        zip(query_vectors.codes.reshape(-1, 20), all_bounds, strict=True)
    ):
        exact_scores = dense[:, codes] @ query_vectors.weights[codes]
        top_k, n_scored = update_top_k(
            np.empty((0, 2), int),
            doc_vectors,
            np.arange(2000),
            bounds,
            query_vectors.vector(query_index),
            10,
        )
        assert (bounds >= exact_scores).all() and top_k[:, 1].tolist() == np.argsort(
            -exact_scores, kind="stable"
        )[:10].tolist()
        total_scored += n_scored
    assert total_scored < 0.05 * all_bounds.size


@pytest.mark.parametrize(("k", "terms_per_batch"), [(3, 40), (500, 2**16)])
def test_edge_cases_ties_and_duplicates_match_reference(
    spark, monkeypatch, k, terms_per_batch
):
    monkeypatch.setattr("gradelens.llm.lexical_search._BOUNDS_AT_ONCE", 1)
    rows = [
        *make_edge_case_rows(),
        *((300 - i, generate_text(i if i % 3 else 0, 30, 200)) for i in range(150)),
    ]
    query_rows = [
        *(
            (1, "word WORD"),
            (2, None),
            (3, "?!"),
            (4, "unheard of"),
            (5, "北京 É it's"),
            (5, "several"),
        ),
        *(
            (None, "a line that"),
            (6, generate_text(0, 30, 200)),
            (7, generate_text(99, 40, 200)),
        ),
    ]
    index = index_documents(
        add_conflicting_columns(documents(spark, rows), "terms", "length").repartition(
            3
        )
    )
    actual = rank_documents(
        index, create_queries_df(spark, query_rows), k, terms_per_batch
    )
    assert_same_rows(actual, reference_search_results(rows, query_rows, k))


@pytest.mark.parametrize(
    ("rows", "questions"),
    [([], [(1, "a")]), ([(1, None), (2, "-")], [(1, "a")]), ([(1, "a")], [])],
)
def test_returns_no_results_without_documents_or_queries(spark, rows, questions):
    actual = rank_documents(
        index_documents(documents(spark, rows)), create_queries_df(spark, questions), 5
    )
    assert (actual.columns, actual.count()) == (
        ["query_id", "rank", "doc_id", "score"],
        0,
    )


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pa.Table.from_pylist(read_sample_table(name)))
        expected = connection.sql(queries_sql.LEXICAL_SEARCH).to_arrow_table()
    assert len(expected) == 50 * len(read_sample_table("benchmark"))
    assert_same_rows(queries.lexical_search(spark, get_sample_dir()), expected)
