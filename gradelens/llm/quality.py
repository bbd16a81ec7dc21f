"""Document quality filtering with interpretable rules on text statistics: two fixed rules plus learned ones."""

from __future__ import annotations

import string
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.decision_list import Rule, first_matching_rule, learn_rules
from gradelens.llm.documents import sample_labelled_documents, with_text_analysis

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The bytes counted by each character statistic. Every UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_CLASS_MATRIX = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    np.int64,
)

STATISTIC_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_text_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)

# Features available to rules in addition to the word count, as (name, numerator, denominator).
_RATIO_FEATURES = (
    ("mean_word_length", "word_chars", "n_words"),
    ("symbol_share", "n_symbols", "word_chars"),
    ("capital_share", "n_capitals", "word_chars"),
    ("digit_share", "n_digits", "word_chars"),
    ("punctuation_share", "n_punctuation", "word_chars"),
    ("words_per_line", "n_words", "n_text_lines"),
    ("dup_line_share", "n_dup_lines", "n_text_lines"),
    ("distinct_word_share", "n_distinct_words", "n_words"),
    ("repeat_word_share", "n_repeat_words", "n_words"),
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add STATISTIC_COLUMNS (all 0 for null text) and `base_failed`, which flags text that is too short or repetitive.

    Characters are counted as code points. `n_text_lines` counts non-blank lines, and `n_dup_lines` counts those
    that duplicate an earlier line. `n_repeat_words` counts the words covered by any word trigram that occurs more
    than once in the text.
    """
    stats_df = with_text_analysis(
        docs,
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_precision: float = 0.8,
    min_cover: int = 2,
) -> list[Rule]:
    """Learn rules that reject documents whose `quality` in `labels` is 0, among those that pass the fixed rules.

    Training uses the statistics of at most `max_examples` labelled documents. Returns no rules unless both classes
    are present.
    """
    examples_df = with_statistics(
        sample_labelled_documents(docs, labels, "quality", max_examples)
    )
    feature_cols = [
        column.alias(name) for name, column in _build_feature_columns().items()
    ]
    table = (
        examples_df.select("doc_id", "label", "base_failed", *feature_cols)
        .toArrow()
        .sort_by("doc_id")
    )
    passed_mask = ~table["base_failed"].to_numpy()
    features = {
        name: table[name].to_numpy()[passed_mask] for name in _build_feature_columns()
    }
    return learn_rules(
        features, table["label"].to_numpy()[passed_mask] == 0, min_precision, min_cover
    )


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the `with_statistics` columns, `rejected_by` (the first rule that rejects the document) and the `kept` flag.

    Each row is evaluated on its own text only, so identical texts always get the same result.
    """
    evaluated_df = with_statistics(docs).withColumn(
        "rejected_by", first_matching_rule(rules, _build_feature_columns())
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.isnull("rejected_by")
    )


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
        for name, numerator, denominator in _RATIO_FEATURES
    }
    return ratios | {"n_words": F.col("n_words").cast("double")}


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    char_counts = _CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    first_positions: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(first_positions.setdefault, text.split(), count()), np.int64
    )
    line_counts = len(lines), len(lines) - len(set(lines))
    return (
        len(word_ids),
        *char_counts.tolist(),
        *line_counts,
        len(first_positions),
        _count_repeated_trigram_words(word_ids),
    )


def _count_repeated_trigram_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated trigram. IDs must be in [0, len(word_ids)), with equal words sharing an ID."""
    if len(word_ids) < 4:
        return 0
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(word_ids) + word_ids[2:],
        return_inverse=True,
        return_counts=True,
    )
    return np.count_nonzero(np.convolve(counts[trigram_ids] - 1, (1, 1, 1)))
