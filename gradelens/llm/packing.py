"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.bin_slack import PackingPattern, pack_bins
from gradelens.llm.documents import row_hash, unpack_row, pack_row
from gradelens.llm.plans import store, with_offsets
from gradelens.llm.tokenizing import TokenizerConfig, tokenize
from gradelens.plans.lineage import create_local_df

ID_TYPE = np.dtype("<u4")

_PLACEMENT_SCHEMA = "length bigint, first bigint, count bigint, per_bin bigint, first_bin bigint, first_offset bigint"


def chunk_documents(
    docs: DataFrame, encoding: TokenizerConfig, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of `capacity` tokens; the last chunk may be shorter.

    Returns `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document), `length` and `token_ids`, as
    little-endian unsigned 32-bit integers. An empty or null text yields one chunk containing only the end token.
    """
    chunks = tokenize(docs, encoding, ID_TYPE, capacity)
    start = F.col("piece").cast("bigint") * capacity
    length = F.expr(f"octet_length(token_ids) div {ID_TYPE.itemsize}")
    return chunks.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` (0-based) and an `offset` in that sequence, leaving no gaps between chunks.

    Raises ValueError unless every `length` in `chunks` is between 1 and `capacity`.
    Chunks of equal length are assigned to slots in row hash order, and duplicate rows each get their own slot, so the
    result does not depend on the input partitioning.

    Bin packing is solved globally, but only the length histogram (at most `capacity` rows) is collected to the driver.
    The planned bins define numbered slots for each length, and chunks are joined to them by their rank within that length.
    """
    hashed = pack_row(chunks, length=F.col("length").cast("bigint")).withColumn(
        "ticket", row_hash(chunks)
    )
    ranked = store(with_offsets(hashed, F.lit(1), by=["length"]).drop("ticket"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(ranked.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    placements = create_local_df(
        chunks.sparkSession,
        list(_iter_placements(pack_bins(histogram, capacity))),
        _PLACEMENT_SCHEMA,
    )
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        "before >= first AND before < first + count"
    )
    sequence_id = F.expr("first_bin + (before - first) div per_bin")
    offset = F.expr("first_offset + (before - first) % per_bin * length")
    return unpack_row(assigned, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_placements(patterns: Iterable[PackingPattern]) -> Iterator[dict[str, int]]:
    """For each pattern and chunk length, yield the range of chunk ranks assigned to the pattern's bins."""
    assigned_counts: Counter[int] = Counter()
    first_bin = 0
    for counts_by_length, num_bins in patterns:
        offset = 0
        for length, per_bin in sorted(counts_by_length.items(), reverse=True):
            rank_range = {
                "length": length,
                "first": assigned_counts[length],
                "count": per_bin * num_bins,
            }
            yield rank_range | {
                "per_bin": per_bin,
                "first_bin": first_bin,
                "first_offset": offset,
            }
            assigned_counts[length] += per_bin * num_bins
            offset += per_bin * length
        first_bin += num_bins
