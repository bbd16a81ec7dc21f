"""Toxicity scoring based on the density of weighted lexicon terms in a text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.documents import sample_labelled_documents, with_text_analysis
from gradelens.llm.lexicon import Lexicon, normalize_and_tokenize
from gradelens.llm.plans import store

# Common English insults and threats, weighted by how rarely they are benign. A trailing * marks a stem (prefix match).
SEED_TERMS = {
    **dict.fromkeys(
        (
            "asshole*",
            "bastard",
            "bitch*",
            "cretin*",
            "dumbass*",
            "fuck*",
            "idiot*",
            "imbecile*",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "go to hell",
            "i hate you",
            "kill yourself",
            "moron*",
            "piece of shit",
            "scumbag*",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "dumb",
            "jerk",
            "loser",
            "losers",
            "pathetic",
            "scum",
            "shut up",
            "stupid",
            "worthless",
        ),
        0.7,
    ),
    **dict.fromkeys(
        ("clown", "disgusting", "filthy", "fool", "garbage", "trash", "ugly"), 0.4
    ),
}
# Allowlist of benign phrases that contain a seed term.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal*",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin",
    "trash can",
    "ugly duckling",
)

# Smoothing constant added to the word count, so that a single match does not flag a short text.
LENGTH_PRIOR = 200

_STEM_LENGTHS = range(3, 9)
# Require several distinct words per stem; a stem learned from a single word would also match unrelated words.
_MIN_WORDS_PER_STEM = 3
# Priors: the expected number of terms per toxicity marker, and the factor by which a marker raises a document's odds.
_TERMS_PER_MARKER, _MARKER_ODDS = 1000, 100
_MIN_TERM_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model that scores a text as `sigmoid(intercept + slope * evidence)`.

    With the defaults, a 100-word text with three terms of weight 1 scores about 0.9.
    """

    lexicon: Lexicon
    intercept: float = -5.0
    slope: float = 10.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1, the matched lexicon `terms`, and `predicted`, which is 1 if `score >= threshold`.

    Texts with no matches, including empty and null texts, get the minimum score. Only the text column is used.
    """

    def score_text(text: bytes) -> tuple[float, int, list[str]]:
        evidence, terms = _compute_evidence(model.lexicon, model.lexicon.weights, text)
        score = float(_sigmoid(model.intercept + model.slope * evidence))
        return score, int(score >= threshold), sorted(set(terms))

    return with_text_analysis(
        docs, score_text, "score double, predicted int, terms array<string>"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Mapping[str, float] = SEED_TERMS,
    allowed_phrases: Sequence[str] = ALLOWED_PHRASES,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Extend the seed terms with words and stems that predict `toxic` = 1, then calibrate the score.

    Trains on at most `max_examples` labelled documents and keeps every term that gets a positive weight. If either
    class has no examples, returns a model with the seed terms and the default calibration.
    """
    seed_weights = {
        variant: weight
        for term, weight in seed_terms.items()
        for variant in (term.replace("l", "1"), term)
    }
    examples = sample_labelled_documents(docs, labels, "toxic", max_examples)
    length = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    base_rate = examples.agg(F.sum(length * F.col("label")) / F.sum(length)).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(Lexicon(seed_weights, allowed_phrases))

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    term_weights = _extract_candidate_terms(examples).select(
        "term",
        _weight(toxic_count, clean_count, base_rate).alias("weight"),
        _weight(toxic_count, F.greatest(clean_count - 1, F.lit(0)), base_rate).alias(
            "less_one_clean"
        ),
        _weight(toxic_count - 1, clean_count, base_rate).alias("less_one_toxic"),
    )
    learned_rows = term_weights.filter("less_one_clean > 0").collect()

    def merge_weights(column: str) -> dict[str, float]:
        return seed_weights | {
            row.term: max(row[column], seed_weights.get(row.term, 0.0))
            for row in learned_rows
        }

    calibration = _calibrate(
        examples,
        (merge_weights("less_one_clean"), merge_weights("less_one_toxic")),
        allowed_phrases,
    )
    lexicon = Lexicon(
        {
            term: weight
            for term, weight in merge_weights("weight").items()
            if weight > 0
        },
        allowed_phrases,
    )
    return ToxicityModel(lexicon, *calibration)


def _compute_evidence(
    lexicon: Lexicon, weights: Mapping[str, float], text: bytes
) -> tuple[float, list[str]]:
    """Return log(1 + weight per 100 words) and the matched terms, keeping the highest-weighted match per position."""
    words = normalize_and_tokenize(text)
    terms = [max(matches, key=weights.__getitem__) for matches in lexicon.find(words)]
    return (
        math.log1p(
            100 * sum(weights[term] for term in terms) / (len(words) + LENGTH_PRIOR)
        ),
        terms,
    )


def _extract_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return the words and stems found in toxic documents, with their `toxic` and `clean` document frequencies."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = store(counts.filter("toxic > 0"))
    words = counts.filter(~F.col("term").endswith("*"))
    stems = F.array_distinct(
        F.array(
            *(F.concat(F.left("term", F.lit(n)), F.lit("*")) for n in _STEM_LENGTHS)
        )
    )
    words_per_stem = (
        words.select(F.explode(stems).alias("term")).groupBy("term").count()
    )
    return words.union(
        counts.join(
            words_per_stem.filter(F.col("count") >= _MIN_WORDS_PER_STEM),
            "term",
            "left_semi",
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean, toxic = Counter(), Counter()
        for text, label in zip(
            batch["text"].cast(pa.binary()), batch["label"].to_pylist()
        ):
            words = set(normalize_and_tokenize(text.as_py() or b""))
            stems = {
                word[:length]
                for length in _STEM_LENGTHS
                for word in words
                if len(word) >= length
            }
            (toxic if label else clean).update(
                [*words, *(f"{stem}*" for stem in stems)]
            )
        terms = list(clean.keys() | toxic.keys())
        counts = {
            "toxic": [toxic.get(term, 0) for term in terms],
            "clean": [clean.get(term, 0) for term in terms],
        }
        if terms:
            yield pa.record_batch({"term": terms} | counts)


def _weight(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Return the posterior probability that a term marks toxicity rather than occurring in toxic text at `base_rate`."""
    marker_rate = _MARKER_ODDS * base_rate / (_MARKER_ODDS * base_rate + 1 - base_rate)
    log_odds = toxic_count * math.log(marker_rate / base_rate) + clean_count * math.log(
        (1 - marker_rate) / (1 - base_rate)
    )
    probability = 1 / (1 + _TERMS_PER_MARKER * F.exp(-log_odds))
    return F.when(probability >= _MIN_TERM_WEIGHT, probability).otherwise(0.0)


def _calibrate(
    examples: DataFrame,
    weights_by_label: Sequence[Mapping[str, float]],
    allowed_phrases: Sequence[str],
) -> tuple[float, float]:
    """Fit the logistic intercept and slope, with weak L2 regularization towards the defaults.

    Each example is scored with leave-one-out term weights, so that it behaves like unseen text.
    """
    lexicon = Lexicon(weights_by_label[0], allowed_phrases)

    @F.arrow_udf("double")
    def unbiased_evidence(texts: pa.Array, labels: pa.Array) -> pa.Array:
        pairs = zip(texts, labels.to_pylist())
        return pa.array(
            [
                _compute_evidence(
                    lexicon, weights_by_label[label], text.as_py() or b""
                )[0]
                for text, label in pairs
            ]
        )

    scored = examples.select(
        "doc_id", unbiased_evidence(F.col("text").cast("binary"), "label"), "label"
    )
    _, evidence, labels = (
        column.to_numpy() for column in scored.toArrow().sort_by("doc_id")
    )
    design = np.column_stack([np.ones(len(labels)), evidence])
    l2_penalty = 0.05
    coefs = prior = np.array([ToxicityModel.intercept, ToxicityModel.slope])
    # The Hessian never exceeds this bound, so every step improves the fit (Böhning and Lindsay, 1988).
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + l2_penalty * np.eye(2))
    for _ in range(2000):
        coefs = coefs + inv_hessian_bound @ (
            design.T @ (labels - _sigmoid(design @ coefs))
            - l2_penalty * (coefs - prior)
        )
    return float(coefs[0]), max(0.0, float(coefs[1]))


def _sigmoid(value: float | np.ndarray) -> np.ndarray:
    return (1 + np.tanh(value / 2)) / 2
