from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gradelens.llm import queries
from gradelens.llm.decision_list import first_matching_rule, learn_rules
from gradelens.llm.quality import apply_quality_rules, learn_quality_rules
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_documents,
    read_sample_table,
    add_conflicting_columns,
    words_of,
)
from tests.support.frames import assert_same_rows, columns, create_df

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def reference_quality_metrics(doc_id: int | None, text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_sequential_covering_recovers_a_rule_list_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    train, test = (dict(zip("abcd", rng.random((4, 4000)))) for _ in range(2))

    def compute_true_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.7) & (features["b"] <= 0.5) | (features["c"] <= 0.1)

    rules = learn_rules(
        train,
        compute_true_labels(train) ^ (rng.random(4000) < 0.03),
        min_precision=0.8,
        min_cover=5,
    )
    assert len(rules) <= 4
    matched_df = columns(spark, **test).select(
        first_matching_rule(rules, {name: F.col(name) for name in test})
    )
    assert (
        np.array([row[0] is not None for row in matched_df.collect()])
        == compute_true_labels(test)
    ).mean() > 0.99


def test_learns_no_rules_from_single_class_or_constant_features():
    for labels in (np.ones(9, bool), np.zeros(9, bool)):
        assert learn_rules({"a": np.arange(9.0)}, labels, 0.8, 2) == []
    assert learn_rules({"a": np.zeros(9)}, np.arange(9) < 4, 0.8, 2) == []


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    half_repeated_text = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(3, 49)),
        (21, generate_text(3, 50)),
        (22, half_repeated_text),
        (23, "a a a a\n# | <b>\n# | <b>\n \n "),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "kept", "n_words")
    result_df = apply_quality_rules(
        docs, learn_quality_rules(docs, create_df(spark, LABEL_SCHEMA, []))
    )
    metrics = [reference_quality_metrics(*row) for row in rows]
    expected = [
        row | {"kept": not row["base_failed"], "key": "mine"} for row in metrics
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        apply_quality_rules(
            docs, learn_quality_rules(docs, create_df(spark, LABEL_SCHEMA, [(1, 0)]))
        ).count()
        == 0
    )


def test_learned_rules_generalize_to_held_out_labels(spark):
    docs, labels = (
        spark.read.parquet(f"{get_sample_dir()}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result = (
        apply_quality_rules(
            docs, learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
        )
        .drop("text")
        .toPandas()
    )
    held_out = result.query("doc_id % 2 == 1 and not base_failed").merge(
        pd.DataFrame(read_sample_table("labels"))
    )
    keep_rate = held_out.groupby("quality").kept.mean()
    assert keep_rate[0] < 0.1 and keep_rate[1] > 0.98


def test_quality_rules_job_computes_metrics_for_every_document(spark):
    result_df = queries.quality_rules(spark, get_sample_dir()).drop(
        "kept", "rejected_by"
    )
    assert_same_rows(
        result_df, [reference_quality_metrics(*row) for row in read_sample_documents()]
    )
