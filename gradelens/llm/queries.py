"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and reads its tables in full."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.llm.documents import in_fold
from gradelens.llm.importance import (
    fit_importance_model,
    resample,
    with_importance_weights,
)
from gradelens.llm.language_model import train_and_score
from gradelens.llm.lexical_search import index_documents, rank_documents
from gradelens.llm.licenses import scan_licenses
from gradelens.llm.line_dedup import dedup_lines
from gradelens.llm.mixing import MixPlan, plan_mix
from gradelens.llm.near_dedup import NearDuplicateConfig, cluster_near_duplicates
from gradelens.llm.neighbours import build_index, search
from gradelens.llm.packing import chunk_documents, pack
from gradelens.llm.pii import detect_pii, train_pii_model
from gradelens.llm.pii_examples import generate_synthetic_examples
from gradelens.llm.pii_patterns import PATTERN_KINDS
from gradelens.llm.quality import apply_quality_rules, learn_quality_rules
from gradelens.llm.tokenizing import load_word_bpe
from gradelens.llm.toxicity import train_toxicity_model, score_toxicity
from gradelens.llm.training_order import write_training_order
from gradelens.plans.lineage import new_staging_path
from gradelens.sources.tables import read_table

SEQUENCE_LENGTH = 4096


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 5, 2, 1, a budget of 1.5x the corpus and at most two epochs per source."""
    return plan_mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in the training sequences, with its token IDs replaced by their checksum."""
    chunks_df = chunk_documents(docs, load_word_bpe(), SEQUENCE_LENGTH)
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, and the first shard containing it."""
    mix = build_standard_mix(read_table(spark, sf_dir, "documents"))
    join_keys = ["source_index", "before", "size"]
    sampled_df = mix.draws.groupBy(*join_keys).agg(
        F.sum("size").alias("taken"), F.min("shard").alias("first_shard")
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "first_shard"]
    return (
        mix.documents.join(sampled_df, join_keys, "left")
        .fillna({"taken": 0})
        .select(*columns)
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of lines dropped as duplicates of an earlier document's, and a checksum of the rest."""
    deduped_df = dedup_lines(_read_texts(spark, sf_dir), min_documents=2, min_chars=10)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each text's probability under a hidden Markov model trained on four fifths of the corpus."""
    _, scores_df = train_and_score(
        _read_texts(spark, sf_dir), held_out=in_fold(1, folds=5)
    )
    return scores_df


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking texts whose word bigram sets are at least 80% similar."""
    return cluster_near_duplicates(
        _read_texts(spark, sf_dir), NearDuplicateConfig(shingle_words=2, threshold=0.8)
    )


def training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards in the shared staging directory and return each sequence's location."""
    output_dir = new_staging_path(spark, "token-shards")
    return write_training_order(
        _read_texts(spark, sf_dir), output_dir, load_word_bpe(), SEQUENCE_LENGTH
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose ID is divisible by 20, excluding itself."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    return search(
        build_index(vectors_df, k=20),
        vectors_df.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences with the minimum bin slack heuristic and return their positions."""
    return build_packing_plan(_read_texts(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the corpus."""
    docs = _read_texts(spark, sf_dir)
    held_out = in_fold(1, folds=3)
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = _read_texts(spark, sf_dir)
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "rejected_by"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes."""
    return scan_licenses(_read_texts(spark, sf_dir)).drop("text", "spans")


def importance_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, with ranks for the 5% that are resampled."""
    docs = _read_texts(spark, sf_dir)
    weighted_df = with_importance_weights(
        docs, fit_importance_model(docs, read_table(spark, sf_dir, "benchmark"))
    )
    return resample(weighted_df.drop("text"), share=0.05).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts and a checksum of the pattern matches, plus all detected spans."""
    docs = _read_texts(spark, sf_dir)
    detected_df = detect_pii(docs, train_pii_model(generate_synthetic_examples(docs)))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detected_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    queries_df = read_table(spark, sf_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    return rank_documents(
        index_documents(_read_texts(spark, sf_dir)), queries_df, k=50
    ).withColumnRenamed("query_id", "item_id")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
