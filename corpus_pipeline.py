"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so that a low-quality document is never the one retained for a duplicate line or a
near-duplicate group. Line deduplication runs before near-duplicate detection, so that boilerplate does not inflate
similarity. The remaining documents are resampled by source and then packed.

Every stage except the last returns only `COLUMNS`, dropping any other input columns. All of them are nullable, null
text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.llm.line_dedup import dedup_lines
from gradelens.llm.mixing import apply_mix_plan
from gradelens.llm.near_dedup import drop_near_duplicates
from gradelens.llm.plans import materialize_result
from gradelens.llm.quality import apply_quality_rules, learn_quality_rules
from gradelens.llm.queries import build_packing_plan, build_standard_mix
from gradelens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from `labels`, including null and empty texts."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute `n_chars`. Empty documents are retained."""
    return (
        dedup_lines(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .select(*COLUMNS)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group with at least 80% five-word shingle similarity, and drop duplicate rows.

    Both the current text and the original text in `documents` are compared, because line deduplication reduces a
    near-duplicate to only the lines that differed, or to empty text.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), originals=read_table(spark, sf_dir, "documents")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target weight. Documents with no words are dropped."""
    return apply_mix_plan(docs, build_standard_mix(docs)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk a position in a sequence. Upsampled documents are packed once per occurrence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
