"""Vectorized word splitting for Arrow text batches, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 4 * 2**20
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_TERM_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS, b" " * len(_SEPARATORS)
).lower()


class Words(NamedTuple):
    """Dictionary-encoded words. Text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split each text into matches of `WORD_PATTERN`. A null text yields no words."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.not_equal(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    offsets = tokens.offsets.to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_terms(texts: pa.Array) -> Words:
    """Like `split_words`, but lowercase A-Z and split on every non-alphanumeric ASCII character."""
    normalized, offsets = _normalize_text_bytes(texts)
    return split_words(pack_arrays(normalized, offsets).view(pa.string()))


def count_terms(texts: pa.Array) -> pa.Array:
    """Count the terms that `split_terms` would find in each text, at a fraction of its cost."""

    def count_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        normalized, offsets = _normalize_text_bytes(chunk["text"])
        is_separator = normalized == ord(" ")
        follows_boundary = np.append(True, is_separator)
        follows_boundary[offsets] = True
        return np.diff(
            np.searchsorted(
                np.flatnonzero(follows_boundary[:-1] & ~is_separator), offsets
            )
        )

    return pa.array(
        np.concatenate(
            [
                count_chunk(chunk)
                for chunk in rebatch_by_text_size([pa.record_batch({"text": texts})])
            ]
        )
    )


def words_to_bytes(words: pa.StringArray) -> np.ndarray:
    """Return an object array with the UTF-8 bytes of each word."""
    return words.view(pa.binary()).to_numpy(zero_copy_only=False)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to a few megabytes of `text` each, to bound memory use when splitting words."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _CHUNK_BYTES
        ):
            yield batch[row_slice]


def iter_chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes, excluding each slice's last item, sum to less than `chunk_size`."""
    chunk_ids = bounds_of(sizes)[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_lengths(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into chunks of `max_length` plus any remainder. Return each chunk's item index, ordinal and length."""
    chunk_counts = -(-lengths // max_length)
    item_indices = np.repeat(np.arange(len(lengths)), chunk_counts)
    ordinals = np.arange(len(item_indices)) - bounds_of(chunk_counts)[item_indices]
    return (
        item_indices,
        ordinals.astype(np.int32),
        np.minimum(lengths[item_indices] - ordinals * max_length, max_length),
    )


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each `values[offsets[i]:offsets[i + 1]]` as binary, which Spark transfers much faster than numeric arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_arrays(
    packed: pa.Array, value_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the packed arrays and the length of each array."""
    lengths = (
        pc.binary_length(packed).to_numpy().astype(np.int64) // value_type.itemsize
    )
    return np.frombuffer(b"".join(packed.to_pylist()), value_type), lengths


def _normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and replace separators with spaces. Return the concatenated bytes and per-text offsets."""
    binary_texts = texts.cast(pa.binary()).fill_null(b"")
    normalized = b"".join(binary_texts.to_numpy(zero_copy_only=False)).translate(
        _TERM_NORMALIZATION_TABLE
    )
    return np.frombuffer(normalized, np.uint8), bounds_of(
        pc.binary_length(binary_texts).to_numpy()
    )
