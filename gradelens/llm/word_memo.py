"""Per-worker cache of token ids by word, which avoids re-encoding repeated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradelens.llm.words import words_to_bytes

ID_LIST_TYPE = pa.list_(pa.uint32())

# Average bytes and token ids per word, used to size the buffers.
_WORD_BYTES, _WORD_IDS = 10, 5


class WordCache:
    """Words and token ids in buffers of `max_bytes`, with a hash index. Call cost is independent of the cache size.

    When full, the cache keeps entries that have had a hit and evicts the rest, so it adapts to vocabulary drift
    within a corpus. A pickled copy sent to another process starts empty.
    """

    def __init__(self, max_bytes: int) -> None:
        capacity = max(max_bytes // (_WORD_BYTES + 4 * _WORD_IDS), 1)
        self._max_bytes = max_bytes
        self._capacity = capacity
        self._size = 0
        self._letters = np.empty(capacity * _WORD_BYTES, np.uint8)
        self._ids = np.empty(capacity * _WORD_IDS, np.uint32)
        self._letter_bounds, self._id_bounds = np.zeros((2, capacity + 1), np.int32)
        self._hashes = np.empty(capacity, np.int64)
        self._reused = np.zeros(capacity, bool)
        # Hash table with linear probing. Each slot holds an entry index plus one, or 0 if it is free.
        self._slots = np.zeros(2 * capacity, np.int32)

    def __reduce__(self) -> tuple:
        return WordCache, (self._max_bytes,)

    def recall(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices of the cache hits in `words` and their token ids."""
        hashes = _hashes(words)
        entries = np.full(len(words), -1)
        indices = np.arange(len(words))
        slots = hashes % len(self._slots)
        while len(indices):
            candidates = entries[indices] = self._slots[slots] - 1
            is_collision = (candidates >= 0) & (
                self._hashes[candidates] != hashes[indices]
            )
            indices = indices[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)

        cached_words, ids = self._contents()
        indices = np.flatnonzero(entries >= 0)
        indices = indices[
            pc.equal(cached_words.take(entries[indices]), words.take(indices)).to_numpy(
                zero_copy_only=False
            )
        ]
        self._reused[entries[indices]] = True
        return indices, ids.take(entries[indices])

    def add(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        """Insert as many new words as fit, evicting entries first if needed."""
        if self._room_for(words, ids) < len(words):
            self._forget_unused()
        indices = np.arange(self._room_for(words, ids))
        words = words.take(indices)
        ids = ids.take(indices)
        self._append(words, ids, _hashes(words))

    def _contents(self) -> tuple[pa.StringArray, pa.ListArray]:
        """Return zero-copy views of the buffers. Unlike `from_arrays`, `from_buffers` does not scan the entries."""
        word_offsets, word_bytes, id_offsets = map(
            pa.py_buffer, (self._letter_bounds, self._letters, self._id_bounds)
        )
        words = pa.Array.from_buffers(
            pa.string(), self._size, [None, word_offsets, word_bytes]
        )
        return words, pa.Array.from_buffers(
            ID_LIST_TYPE, self._size, [None, id_offsets], children=[pa.array(self._ids)]
        )

    def _room_for(self, words: pa.StringArray, ids: pa.ListArray) -> int:
        word_ends = self._letter_bounds[self._size] + np.cumsum(
            pc.binary_length(words).to_numpy()
        )
        id_ends = self._id_bounds[self._size] + np.cumsum(
            ids.value_lengths().to_numpy()
        )
        n_fitting = np.count_nonzero(
            (word_ends <= len(self._letters)) & (id_ends <= len(self._ids))
        )
        return min(n_fitting, self._capacity - self._size)

    def _forget_unused(self) -> None:
        retained_entries = np.flatnonzero(self._reused)[: self._size // 2]
        words, ids = (column.take(retained_entries) for column in self._contents())
        self._size, self._slots[:], self._reused[:] = 0, 0, False
        self._append(words, ids, self._hashes[retained_entries])

    def _append(
        self, words: pa.StringArray, ids: pa.ListArray, hashes: np.ndarray
    ) -> None:
        """Append and index entries. The arrays must fit and start at buffer offset 0, as they do after `take`."""
        entries = self._size + np.arange(len(words))
        for buffer, offsets, values, lengths in (
            (
                self._letters,
                self._letter_bounds,
                np.frombuffer(words.buffers()[2], np.uint8),
                pc.binary_length(words),
            ),
            (self._ids, self._id_bounds, ids.values.to_numpy(), ids.value_lengths()),
        ):
            start = offsets[self._size]
            offsets[entries + 1] = start + np.cumsum(lengths.to_numpy())
            end = offsets[self._size + len(words)]
            buffer[start:end] = values[: end - start]
        self._hashes[entries] = hashes
        self._size += len(words)

        slots = hashes % len(self._slots)
        while len(entries):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free] + 1
            is_collision = self._slots[slots] != entries + 1
            entries = entries[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)


def _hashes(words: pa.StringArray) -> np.ndarray:
    return np.fromiter(map(hash, words_to_bytes(words)), np.int64, len(words))
