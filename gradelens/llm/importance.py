"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The source and target corpora are each modelled by hashed word n-gram frequencies. A document's weight is its
log-likelihood ratio under the two models. Gumbel top-k sampling then draws documents without replacement, in proportion
to the likelihood ratios. Log values are stored as integer thousandths so that sums do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.documents import unpack_row, pack_row
from gradelens.llm.hashed_ngrams import ngram_buckets
from gradelens.llm.regular_sampling import with_rank
from gradelens.llm.words import bounds_of, split_terms, rebatch_by_text_size

_UNITS_PER_NAT = 1000
_SCORE_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios (`gains`) for hashed n-grams of up to `longest_run` words."""

    gains: np.ndarray
    longest_run: int


def fit_importance_model(
    docs: DataFrame, target: DataFrame, max_n: int = 3, n_buckets: int = 10_000
) -> ImportanceModel:
    """Fit the model from the n-gram counts of `text` in both tables, with add-one smoothing. Either may be empty."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets + 1, np.int64)
        for chunk in rebatch_by_text_size(batches):
            for bucket_ids in ngram_buckets(
                split_terms(chunk["text"]), max_n, n_buckets
            ):
                counts += np.bincount(bucket_ids, minlength=n_buckets + 1)
        nonzero_buckets = np.flatnonzero(counts[:n_buckets])
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    def compute_smoothed_counts(df: DataFrame) -> np.ndarray:
        partial_counts = df.select("text").mapInArrow(
            count_ngrams, "bucket bigint, count bigint"
        )
        nonzero_buckets, totals = (
            partial_counts.groupBy("bucket").sum("count").toArrow()
        )
        return (
            np.bincount(nonzero_buckets.to_numpy(), totals.to_numpy(), n_buckets) + 1.0
        )

    source_counts = compute_smoothed_counts(docs)
    target_counts = compute_smoothed_counts(target)
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        np.array([math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        max_n,
    )


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight` (the sum of n-gram log ratios). All are 0 for a text with no words."""
    log_ratios = np.append(model.gains, 0)
    max_n = model.longest_run

    def score_texts(texts: pa.Array) -> np.ndarray:
        words = split_terms(texts)
        word_weights = np.zeros(len(words.codes), np.int64)
        for bucket_ids in ngram_buckets(words, max_n, len(log_ratios) - 1):
            word_weights += log_ratios[bucket_ids]
        n_words = np.diff(words.bounds)
        n_features = sum(np.maximum(n_words - offset, 0) for offset in range(max_n))
        return np.stack(
            [n_words, n_features, np.diff(bounds_of(word_weights)[words.bounds])]
        )

    @F.arrow_udf(", ".join(f"{name} bigint" for name in _SCORE_COLUMNS))
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            score_texts(chunk["text"])
            for chunk in rebatch_by_text_size([pa.record_batch({"text": texts})])
        ]
        return pa.StructArray.from_arrays(list(np.hstack(chunks)), _SCORE_COLUMNS)

    return unpack_row(
        pack_row(docs, found=score_batch("text")),
        {name: F.col("found")[name] for name in _SCORE_COLUMNS},
    )


def resample(
    weighted_df: DataFrame, share: float, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add `score` and a 1-based `rank` (null for unsampled rows) to the output of `with_importance_weights`.

    Of the n documents with at least `min_words` words, the top floor(share * n) by score are sampled. Ties are broken
    by ascending id, nulls last, and rows with the same score and id get consecutive ranks. The noise depends only on
    the seed and the id, with a null id treated as an empty string. All columns are materialized once, so drop `text`
    first if it is not needed.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share to draw must lie between 0 and 1, not {share}")
    score = F.col("weight") + _gumbel_noise(seed)
    sort_key = F.struct(
        (-score).alias("negated"), F.isnull("doc_id").alias("unnamed"), "doc_id"
    )
    scored_df = pack_row(
        weighted_df, score=score, order=F.when(F.col("n_words") >= min_words, sort_key)
    )
    ranked_df = with_rank(scored_df, "order", Fraction(share).limit_denominator(10**9))
    return unpack_row(ranked_df, {"score": F.col("score"), "rank": F.col("rank")})


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("bigint") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
