"""Write a corpus as pre-shuffled binary token shards that a trainer can read sequentially."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.llm.feistel import permute
from gradelens.llm.plans import (
    has_hot_key,
    releasing_shuffles,
    materialize_with_offsets,
)
from gradelens.llm.token_shards import (
    INDEX_DIR,
    MANIFEST_FILE,
    ShardLayout,
    index_name,
    find_missing_shards,
    resolve_filesystem,
    shard_name,
    write_layout,
)
from gradelens.llm.tokenizing import TokenizerConfig, tokenize
from gradelens.llm.words import bounds_of
from gradelens.plans.limits import get_parallelism
from gradelens.sources.files import (
    make_dir,
    list_matching_names,
    read_text,
    to_arrow_uri,
    write_text,
)

INDEX_SCHEMA = "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, ids_crc32 bigint"

_BEGUN = "_BEGUN"


def write_training_order(
    docs: DataFrame,
    folder: str,
    encoding: TokenizerConfig,
    sequence_length: int = 4096,
    sequences_per_shard: int = 2048,
    seed: int = 0,
    waves: int = 2,
) -> DataFrame:
    """Tokenize `docs`, write the shards to `folder` (accessible to all executors), and return the sequence index.

    Documents are terminated with the EOS token, sorted by a hash of their id and tokens, and concatenated. This
    stream is split into sequences; only the last is padded, with EOS. A Feistel permutation keyed by `seed` maps
    each `sequence_id` to a `slot`, and each task writes the shards for one slot range. The output bytes depend
    only on the rows and arguments, not on the cluster. `n_tokens` and `ids_crc32` exclude padding.

    Duplicate rows are kept, a null text becomes a single EOS token, and an empty table produces a manifest with no
    shards. Shards are written in `waves` jobs, so that shuffle files hold only one wave's tokens at a time. The
    index is saved alongside the shards. The texts are read once, after one pass over the ids.

    Rerunning an interrupted write with the same rows and arguments writes only the missing shards. Any other
    non-empty folder raises FileExistsError. `folder` is resolved like any other Spark path.
    """
    spark = docs.sparkSession
    folder_uri = to_arrow_uri(docs.sparkSession, folder)
    existing_names = list_matching_names(spark, folder, "*")
    if MANIFEST_FILE in existing_names or (
        existing_names and _BEGUN not in existing_names
    ):
        raise FileExistsError(f"{folder} is not empty")

    id_type = encoding.narrowest_type()
    length = F.expr(f"octet_length(token_ids) div {id_type.itemsize}")
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "token_ids")
    tokens = tokenize(docs, encoding, id_type).select(
        "token_ids", length.alias("length"), sort_key.alias("ticket")
    )
    stream = materialize_with_offsets(
        tokens, F.col("length"), ties=["token_ids"], crowded=has_hot_key(docs, "doc_id")
    )
    n_tokens, checksum = stream.agg(
        F.sum("length"), F.bit_xor(F.xxhash64("ticket", "before"))
    ).first()
    layout = ShardLayout(
        n_tokens or 0,
        sequence_length,
        sequences_per_shard,
        id_type.str,
        encoding.end_id,
        seed,
    )
    _init_output_folder(spark, folder, repr((layout, checksum)))

    for shards in np.array_split(find_missing_shards(folder_uri, layout), waves):
        if len(shards):
            with releasing_shuffles(spark):
                _write_wave(stream.drop("ticket"), folder_uri, layout, shards).collect()
    write_layout(folder_uri, layout)
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX_DIR}")


def _init_output_folder(spark: SparkSession, folder: str, contents: str) -> None:
    """Record the expected contents in a marker file, so that shards from different corpora are never mixed."""
    if read_text(spark, f"{folder}/{_BEGUN}") not in (None, contents):
        raise FileExistsError(f"{folder} was begun with other documents or settings")
    write_text(spark, f"{folder}/{_BEGUN}", contents)
    make_dir(spark, f"{folder}/{INDEX_DIR}")


def _write_wave(
    stream: DataFrame, folder: str, layout: ShardLayout, shards: np.ndarray
) -> DataFrame:
    fragments = stream.mapInArrow(
        partial(_split_into_fragments, layout, shards),
        "slot bigint, start bigint, token_ids binary",
    )
    # Slots are dense, so range partitioning is balanced without sampling the data.
    shard_span = shards[-1] - shards[0] + 1
    n_partitions = min(len(shards), get_parallelism(stream.sparkSession))
    partition_id = F.expr(
        f"int((slot div {layout.sequences_per_shard} - {shards[0]}) * {n_partitions} div {shard_span})"
    )
    sorted_fragments = fragments.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("slot", "start")
    return sorted_fragments.mapInArrow(
        partial(_write_shards, folder, layout), "shard bigint"
    )


def _split_into_fragments(
    layout: ShardLayout, shards: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and keep the fragments that belong to `shards`."""
    seq_len = layout.sequence_length
    id_bytes = layout.id_bytes
    for batch in batches:
        doc_starts = batch["before"].to_numpy()
        doc_ends = doc_starts + batch["length"].to_numpy()
        fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        rows = np.repeat(np.arange(batch.num_rows), fragment_counts)
        seq_ids = (
            doc_starts[rows] // seq_len
            + np.arange(len(rows))
            - bounds_of(fragment_counts)[rows]
        )
        slots = permute(seq_ids, layout.n_sequences, layout.seed)

        in_wave = np.isin(slots // layout.sequences_per_shard, shards)
        rows, seq_ids = rows[in_wave], seq_ids[in_wave]
        starts = np.maximum(doc_starts[rows], seq_ids * seq_len)
        stops = np.minimum(doc_ends[rows], (seq_ids + 1) * seq_len)
        byte_ranges = zip(
            rows.tolist(),
            ((starts - doc_starts[rows]) * id_bytes).tolist(),
            ((stops - starts) * id_bytes).tolist(),
        )
        documents = batch["token_ids"]
        ids = [
            documents[row].as_buffer().slice(offset, length).to_pybytes()
            for row, offset, length in byte_ranges
        ]
        yield pa.record_batch(
            {
                "slot": slots[in_wave],
                "start": starts,
                "token_ids": pa.array(ids, pa.binary()),
            }
        )


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard to a temp file and rename it once it and its index are complete. Task retries are idempotent."""
    fs, root = resolve_filesystem(folder)
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()
    fragments = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for shard, shard_fragments in groupby(
        fragments, lambda fragment: fragment[0] // layout.sequences_per_shard
    ):
        index_rows = []
        temp_path = f"{root}/.unfinished-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            for slot, sequence_fragments in groupby(shard_fragments, itemgetter(0)):
                _, starts, parts = zip(*sequence_fragments)
                ids = b"".join(parts)
                key_fields = {
                    "slot": slot,
                    "sequence_id": starts[0] // layout.sequence_length,
                    "shard": shard,
                }
                content_fields = {
                    "n_tokens": len(ids) // layout.id_bytes,
                    "ids_crc32": zlib.crc32(ids),
                }
                index_rows.append(
                    key_fields | {"byte_offset": file.tell()} | content_fields
                )
                file.write(ids + padding[len(ids) :])
        pq.write_table(
            pa.Table.from_pylist(index_rows),
            f"{root}/{index_name(shard)}",
            filesystem=fs,
        )
        fs.move(temp_path, f"{root}/{shard_name(shard)}")
        yield pa.record_batch({"shard": [shard]})
