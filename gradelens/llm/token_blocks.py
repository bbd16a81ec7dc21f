"""Dictionary-encode a corpus into blocks of documents, each with its own local vocabulary.

A token is an ASCII-lowercased word or the end-of-text marker, and is identified by a 64-bit hash. A task that
processes a block only needs statistics for that block's vocabulary, regardless of the size of the corpus vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from xxhash import xxh3_64_intdigest

from gradelens.llm.plans import store
from gradelens.llm.words import (
    bounds_of,
    iter_chunk_slices,
    pack_arrays,
    words_to_bytes,
    split_words,
    rebatch_by_text_size,
)

# End-of-text marker. Words are never empty, so it cannot collide with one.
END = ""
WORD_TYPE = np.dtype("<u8")

_CODE_TYPE = np.dtype("<i4")


class TokenBlock(NamedTuple):
    """A block of `documents` whose concatenated tokens are `words[codes]`. `words` is sorted and has no duplicates."""

    documents: pa.RecordBatch
    words: np.ndarray
    codes: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.documents["n_tokens"].to_numpy()

    def without(self, flag_col: str) -> TokenBlock:
        """Return a block with the same vocabulary and only the documents where `flag_col` is false."""
        mask = ~self.documents[flag_col].to_numpy(zero_copy_only=False)
        return TokenBlock(
            self.documents.filter(mask),
            self.words,
            self.codes[np.repeat(mask, self.lengths)],
        )


@dataclass(frozen=True)
class TokenBlockTable:
    """A table with one row per block. `n_blocks` and `n_entries` (the sum of the vocabulary sizes) are approximate."""

    rows: DataFrame
    n_blocks: int
    n_entries: int

    def split(self, n_parts: int) -> list[TokenBlockTable]:
        sizes = self.n_blocks // n_parts, self.n_entries // n_parts
        return [
            TokenBlockTable(self.rows.filter(F.col("block") % n_parts == part), *sizes)
            for part in range(n_parts)
        ]


def encode(docs_df: DataFrame, block_bytes: int) -> TokenBlockTable:
    """Encode and materialize documents in blocks of about `block_bytes` of text, without splitting any document.

    Each document keeps its columns other than `text` and gains `n_tokens`.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            yield from (
                _encode_block(batch[rows])
                for rows in iter_chunk_slices(sizes, block_bytes)
            )

    doc_schema = StructType(
        [*docs_df.drop("text").schema, *StructType.fromDDL("n_tokens bigint")]
    )
    fields = [
        StructField("documents", ArrayType(doc_schema)),
        *StructType.fromDDL("words binary, codes binary"),
    ]
    metadata_cols = {
        "block": F.monotonically_increasing_id(),
        "word_bytes": F.octet_length("words"),
    }
    blocks_df = store(
        docs_df.mapInArrow(encode_batches, StructType(fields)).withColumns(
            metadata_cols
        ),
        large_rows=True,
    )
    n_blocks, word_bytes = blocks_df.agg(F.count("*"), F.sum("word_bytes")).first()
    return TokenBlockTable(
        blocks_df.drop("word_bytes"), n_blocks, (word_bytes or 0) // WORD_TYPE.itemsize
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    for batch in batches:
        for documents, words, codes in zip(
            batch["documents"], batch["words"], batch["codes"]
        ):
            arrays = np.frombuffer(words.as_buffer(), WORD_TYPE), np.frombuffer(
                codes.as_buffer(), _CODE_TYPE
            )
            yield TokenBlock(
                pa.RecordBatch.from_struct_array(documents.values), *arrays
            )


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), WORD_TYPE)


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    chunk_vocabs, chunk_codes, lengths = [], [], []
    for chunk in rebatch_by_text_size([batch]):
        distinct_words, codes, offsets = split_words(pc.ascii_lower(chunk["text"]))
        chunk_vocabs.append(
            np.append(
                hash_words(words_to_bytes(distinct_words)), hash_words([END.encode()])
            )
        )
        chunk_codes.append(np.insert(codes, offsets[1:], len(distinct_words)))
        lengths.append(np.diff(offsets) + 1)

    words, inverse_indices = np.unique(
        np.concatenate(chunk_vocabs), return_inverse=True
    )
    code_maps = np.split(
        inverse_indices.astype(_CODE_TYPE),
        np.cumsum([len(vocab) for vocab in chunk_vocabs]),
    )
    codes = np.concatenate(
        [code_map[local_codes] for code_map, local_codes in zip(code_maps, chunk_codes)]
    )
    documents = batch.drop_columns("text").append_column(
        "n_tokens", pa.array(np.concatenate(lengths), pa.int64())
    )
    return pa.record_batch(
        {
            "documents": pa.ListArray.from_arrays(
                [0, len(documents)], documents.to_struct_array()
            ),
            "words": pack_arrays(words, bounds_of([len(words)])),
            "codes": pack_arrays(codes, bounds_of([len(codes)])),
        }
    )
