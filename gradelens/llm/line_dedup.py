"""Remove boilerplate lines that are duplicated across documents, such as menus, footers and notices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gradelens.llm.documents import (
    analyze_text_column,
    document_key,
    unpack_row,
    pack_row,
)
from gradelens.llm.plans import join_group_aggregates, store


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z. A line of
    at least `min_chars` code points that appears in at least `min_documents` documents is dropped from all of them.
    With `keep_first`, it is kept in the document with the smallest `doc_id`.

    Rows with the same ID count as one document, as do all rows with a null ID, which sort last. A null text is
    treated as one empty line and returned as an empty string. A document whose lines are all dropped is kept with
    an empty text.

    Only line hashes are aggregated and joined; the texts are shuffled once, to join them with the positions to drop.
    """
    line_hashes = store(explode_line_hashes(docs, min_chars))
    doc_id = F.col("key.doc_id")
    duplicate_lines = join_group_aggregates(
        line_hashes,
        "digest",
        spread=F.col("key"),
        aggregates={
            "n_documents": F.count_distinct(F.struct(doc_id)),
            "owner": F.min(doc_id),
        },
        refine=lambda groups: groups.filter(F.col("n_documents") >= min_documents),
    )
    lines_to_drop = (
        duplicate_lines.filter(~doc_id.eqNullSafe(F.col("owner")))
        if keep_first
        else duplicate_lines
    )
    return _remove_lines(
        docs,
        lines_to_drop.groupBy("key").agg(F.collect_set("position").alias("dropped")),
    )


def explode_line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document `key`, `position` and `digest` of every line with at least `min_chars` code points."""
    hashes_col = analyze_text_column(
        partial(_hash_lines, min_chars),
        "lines array<struct<position: int, digest: binary>>",
    )
    # Use two selects: in a single one, Spark would rehash the whole text to compute the key for every line.
    keyed_df = docs.select(document_key().alias("key"), hashes_col.alias("hashed"))
    return keyed_df.select("key", F.inline("hashed.lines"))


def _hash_lines(min_chars: int, text: bytes) -> tuple[list[tuple[int, bytes]]]:
    normalized_lines = enumerate(line.strip() for line in text.lower().split(b"\n"))
    return (
        [
            (position, xxh3_128_digest(line))
            for position, line in normalized_lines
            if len(line.decode(errors="replace")) >= min_chars
        ],
    )


def _remove_lines(docs: DataFrame, positions_to_drop: DataFrame) -> DataFrame:
    joined_df = pack_row(docs, key=document_key()).join(
        positions_to_drop.hint("shuffle_hash"), "key", "left"
    )
    lines_df = joined_df.select(
        "row",
        F.split(F.coalesce("row.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    output_columns = {
        "text": F.array_join(
            F.transform(kept_positions, lambda position: F.col("lines")[position]), "\n"
        ),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.size("dropped").cast("bigint"),
    }
    return unpack_row(lines_df, output_columns)
