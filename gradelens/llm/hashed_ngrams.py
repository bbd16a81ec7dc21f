"""CRC-32 hashing of all word n-grams in a batch of texts, without building the n-gram strings.

CRC-32 is linear: the checksum of a concatenation is the first part's checksum, shifted by the second part's length,
XORed with the second part's checksum. Words are therefore hashed only at the vocabulary level, and extending all
n-grams by one word takes four table lookups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow.compute as pc

from gradelens.llm.words import Words, words_to_bytes

_CRC_TYPE = np.dtype("<u4")


def ngram_buckets(words: Words, max_n: int, n_buckets: int) -> Iterator[np.ndarray]:
    """For each n from 1 to `max_n`, yield the hash bucket of the space-joined n-gram ending at each word.

    An n-gram that would start before the beginning of its text gets the sentinel bucket `n_buckets`.
    """
    vocab, codes, offsets = words
    if not len(codes):
        return
    vocab_bytes = words_to_bytes(vocab)
    word_crcs = np.fromiter(map(zlib.crc32, vocab_bytes), _CRC_TYPE)
    space_prefixed_crcs = np.fromiter(
        map(zlib.crc32, vocab_bytes, repeat(zlib.crc32(b" "))), _CRC_TYPE
    )
    lengths, length_codes = np.unique(
        pc.binary_length(vocab).to_numpy() + 1, return_inverse=True
    )
    shift_tables = np.hstack([_build_crc_shift_table(length) for length in lengths])

    positions = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
    checksums = word_crcs[codes]
    suffix_crcs = space_prefixed_crcs[codes[1:]]
    table_offsets = (256 * length_codes)[codes[1:]]
    for n in range(1, max_n + 1):
        if n > 1:
            extended_crcs = suffix_crcs.copy()
            for table, crc_byte in zip(
                shift_tables, checksums[:-1].view(np.uint8).reshape(-1, 4).T
            ):
                extended_crcs ^= table[table_offsets + crc_byte]
            checksums[1:] = extended_crcs
        yield np.where(positions >= n - 1, checksums % n_buckets, n_buckets)


def _build_crc_shift_table(length: int) -> np.ndarray:
    """Build a 4 x 256 lookup table of each checksum byte's contribution to the CRC after `length` more bytes."""
    zeros = bytes(length)
    bit_crcs = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)], _CRC_TYPE
    ) ^ zlib.crc32(zeros)
    has_bit = (
        np.arange(256, dtype=_CRC_TYPE)[:, None] >> np.arange(8, dtype=_CRC_TYPE) & 1
    )
    return np.bitwise_xor.reduce(bit_crcs.reshape(4, 1, 8) * has_bit, axis=2)
