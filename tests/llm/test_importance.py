from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradelens.llm import queries
from gradelens.llm.hashed_ngrams import ngram_buckets
from gradelens.llm.importance import (
    fit_importance_model,
    resample,
    with_importance_weights,
)
from gradelens.llm.regular_sampling import with_rank
from gradelens.llm.words import count_terms, split_terms
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_documents,
    read_sample_table,
    extract_terms,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, get_physical_plan

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def buckets_of(text: str | None) -> list[int]:
    words = extract_terms(text)
    ngrams = (
        words[start : start + length]
        for length in (1, 2, 3)
        for start in range(len(words) - length + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_importance_scores(rows, targets, percent: int) -> list[dict]:
    features = [buckets_of(text) for _, text in rows]
    source_counts, target_counts = (
        Counter(bucket for doc in corpus for bucket in doc)
        for corpus in (features, map(buckets_of, targets))
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    results = []
    for (doc_id, _), buckets in zip(rows, features):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append(
            dict(zip(RESULT_COLUMNS, (doc_id, len(buckets), weight, score, None)))
        )
    eligible = [
        result
        for result, (_, text) in zip(results, rows)
        if len(extract_terms(text)) >= 20
    ]
    eligible.sort(
        key=lambda result: (
            -result["score"],
            result["doc_id"] is None,
            result["doc_id"] or 0,
        )
    )
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result["rank"] = rank
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB9 é_@\n\x00\x7f\xa0😀") | st.just("x" * 5000 + " y z"),
        min_size=1,
    )
)
def test_ngram_buckets_match_crc32_of_joined_words(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_terms(array)
    buckets_by_length = list(ngram_buckets(words, 3, 10_000))
    actual = [
        [b for buckets in buckets_by_length for b in buckets[start:end] if b < 10_000]
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [buckets_of(text) for text in texts]
    assert count_terms(array).to_pylist() == [
        len(extract_terms(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("percent", "targets"), [(100, [generate_text(7, 60), None, ""]), (57, [])]
)
def test_edge_cases_match_reference_and_preserve_extra_columns(spark, percent, targets):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_text(doc_id, 15 + doc_id % 10))
            for doc_id in range(100, 160)
        ),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "WEIGHT", "order", "segment", "rank"
    ).repartition(3)
    model = fit_importance_model(
        docs, documents(spark, [(None, text) for text in targets])
    )
    resampled = resample(with_importance_weights(docs, model), percent / 100)
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMN_NAMES, "order", "segment"), "mine"
    )
    assert_same_rows(
        resampled.drop("text", "n_words"),
        [
            row | extra_columns
            for row in reference_importance_scores(rows, targets, percent)
        ],
    )


@pytest.mark.parametrize("max_samples", [2**19, 60])
def test_skewed_keys_get_balanced_partitions_and_exact_ranks(
    spark, monkeypatch, max_samples
):
    monkeypatch.setattr("gradelens.llm.regular_sampling.MAX_SAMPLES", max_samples)
    skewed = spark.range(9000, numPartitions=12).withColumn(
        "value", F.expr("if(id % 3 = 0, 0, hash(id) % 1000)")
    )
    ranked = (
        with_rank(skewed, "value")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("rank")
    )
    assert (
        list(ranked["rank"]) == list(range(1, 9001))
        and ranked.value.is_monotonic_increasing
    )
    assert ranked.task.value_counts().max() <= 2 * 9000 / 8


def test_ranking_uses_single_exchange(spark):
    ranked = with_rank(spark.range(1000), "id", Fraction(1, 20))
    assert get_physical_plan(ranked).count(") Exchange") == 1
    assert sorted(ranked.dropna().collect()) == [(i, i + 1) for i in range(50)]


def test_handles_empty_table(spark):
    docs = documents(spark, [])
    assert (
        resample(with_importance_weights(docs, fit_importance_model(docs, docs)), 0.5)
        .select(*RESULT_COLUMNS)
        .count()
        == 0
    )


def test_job_matches_reference(spark):
    expected = reference_importance_scores(
        read_sample_documents(),
        [item["text"] for item in read_sample_table("benchmark")],
        5,
    )
    assert_same_rows(queries.importance_resampling(spark, get_sample_dir()), expected)
