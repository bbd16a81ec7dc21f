"""Distributed vocabulary table with each word's exact count and expected count per state.

The table grows with the corpus, so it is sharded by word hash and never collected or broadcast. Each (block, shard)
pair exchanges one packed row for all shared words, so a word is shuffled once per block regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelens.llm.token_blocks import (
    WORD_TYPE,
    TokenBlock,
    TokenBlockTable,
    iter_blocks,
)
from gradelens.llm.words import bounds_of, pack_arrays, unpack_arrays

SHARD_SCHEMA = "shard bigint, words binary, counts binary, by_state binary"

_COUNT_TYPE = np.dtype("<i8")


class WordCounts(NamedTuple):
    """Sorted distinct `words`, their `counts`, and a `by_state` matrix with one row of expected counts per word."""

    words: np.ndarray
    counts: np.ndarray
    by_state: np.ndarray

    def take(self, indices: np.ndarray) -> WordCounts:
        return WordCounts(*(values.take(indices, axis=0) for values in self))

    def of(self, words: np.ndarray) -> WordCounts:
        """Look up the counts for `words`, returning 0 for missing words."""
        if not len(self.words):
            return WordCounts(
                words,
                *(
                    np.zeros((len(words), *values.shape[1:]), values.dtype)
                    for values in self[1:]
                ),
            )
        nearest = self.take(
            np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        )
        is_missing = nearest.words != words
        nearest.counts[is_missing] = nearest.by_state[is_missing] = 0
        return nearest._replace(words=words)


@dataclass(frozen=True)
class Sharding:
    """Serializes word counts to `SHARD_SCHEMA` rows. A shard is a hash range of up to about `words_in_memory` words."""

    shards: int
    words_in_memory: int
    states: int
    precision: np.dtype

    def cuts(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard ids for sorted `words` and the offsets of each shard's slice."""
        shards, starts = np.unique((words >> 32) * self.shards >> 32, return_index=True)
        return shards.astype(np.int64), np.append(starts, len(words))

    def rows(self, word_counts: WordCounts, shard: int | None = None) -> pa.RecordBatch:
        """Serialize `word_counts` as one row per shard, or as a single row if `shard` is given."""
        shards, offsets = (
            self.cuts(word_counts.words)
            if shard is None
            else ([shard], bounds_of([len(word_counts.words)]))
        )
        return pa.record_batch({"shard": shards} | self.pack(word_counts, offsets))

    def pack(self, word_counts: WordCounts, offsets: np.ndarray) -> dict[str, pa.Array]:
        return {
            "words": pack_arrays(word_counts.words, offsets),
            "counts": pack_arrays(
                word_counts.counts.astype(_COUNT_TYPE, copy=False), offsets
            ),
            "by_state": pack_arrays(
                word_counts.by_state.astype(self.precision, copy=False).ravel(),
                offsets * self.states,
            ),
        }

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> tuple[WordCounts, np.ndarray]:
        """Deserialize `rows` into concatenated word counts and per-row offsets."""
        words, sizes = unpack_arrays(rows["words"], WORD_TYPE)
        by_state = unpack_arrays(rows["by_state"], self.precision)[0].reshape(
            -1, self.states
        )
        return WordCounts(
            words, unpack_arrays(rows["counts"], _COUNT_TYPE)[0], by_state
        ), bounds_of(sizes)


@dataclass(frozen=True)
class Vocabulary:
    """Materialized `rows`, one per shard, covering `n_distinct` words with `n_tokens` total occurrences."""

    rows: DataFrame
    sharding: Sharding
    n_tokens: int
    n_distinct: int


def merge_word_counts(partial_counts: DataFrame, sharding: Sharding) -> DataFrame:
    """Sum partial counts into one row per shard. Tasks stream their input and hold only the shard's distinct words."""

    def merge_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = WordCounts(
            np.empty(0, WORD_TYPE),
            np.empty(0, _COUNT_TYPE),
            np.empty((0, sharding.states)),
        )
        for batch in batches:
            batch_counts, offsets = sharding.unpack(batch)
            words, indices = np.unique(
                np.concatenate([batch_counts.words, total.words]), return_inverse=True
            )
            total = total.of(words)
            for start, end in pairwise(offsets):
                total.counts[indices[start:end]] += batch_counts.counts[start:end]
                total.by_state[indices[start:end]] += batch_counts.by_state[start:end]
        yield sharding.rows(total, key[0].as_py())

    return partial_counts.groupBy("shard").applyInArrow(merge_shard, SHARD_SCHEMA)


def map_blocks_with_counts(
    blocks: TokenBlockTable,
    vocabulary: Vocabulary,
    func: Callable[[TokenBlock, WordCounts], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each block and the vocabulary counts of its distinct words.

    If a shard would receive more lookups than a task should hold, shards are replicated and the lookups are salted
    by block across the replicas. This also mitigates skew from words that occur in every block.
    """
    sharding = vocabulary.sharding

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["words"]):
                words = np.frombuffer(packed.as_buffer(), WORD_TYPE)
                shards, offsets = sharding.cuts(words)
                keys = {"block": pa.repeat(block, len(shards)), "shard": shards}
                yield pa.record_batch(keys | {"words": pack_arrays(words, offsets)})

    def lookup_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
        words, sizes = unpack_arrays(requests["words"], WORD_TYPE)
        keys = {name: requests[name] for name in ("block", "shard")}
        return pa.table(
            keys | sharding.pack(sharding.unpack(shard)[0].of(words), bounds_of(sizes))
        )

    def apply_to_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        [block] = iter_blocks(block_row.to_batches())
        return pa.table(func(block, sharding.unpack(responses.sort_by("shard"))[0]))

    n_replicas = math.ceil(
        max(blocks.n_entries / sharding.shards, blocks.n_blocks, 1)
        / sharding.words_in_memory
    )
    requests = blocks.rows.select("block", "words").mapInArrow(
        build_requests, "block bigint, shard bigint, words binary"
    )
    salted = requests.withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
    ).groupBy("shard", "copy")
    replicated = vocabulary.rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    responses = salted.cogroup(replicated.groupBy("shard", "copy")).applyInArrow(
        lookup_counts, f"block bigint, {SHARD_SCHEMA}"
    )
    return (
        blocks.rows.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )
