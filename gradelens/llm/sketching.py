"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

from gradelens.llm.hashing import GOLDEN_GAMMA, mix64

SKETCH_SIZE = 256

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = (2 * SKETCH_SIZE).bit_length()
_DRAWS_TO_FILL = SKETCH_SIZE * (math.log(SKETCH_SIZE) + 1)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `width`-word shingles of the ASCII-lowercased text.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not word_hashes.size:
        return word_hashes
    shingle_size = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - shingle_size + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, shingle_size):
        hashes = mix64(hashes) + word_hashes[offset : offset + n_shingles]
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def compute_sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes.

    Two sketches match at a given coordinate with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a random bin and value, and a bin keeps the minimum value from the earliest
    round that hit it. After SKETCH_SIZE such rounds, another SKETCH_SIZE rounds each assign all elements to one bin,
    which guarantees that every bin is filled. Later rounds cannot change a full sketch, so a large set needs only
    one round rather than one per bin.
    """
    sketch = np.full(SKETCH_SIZE, _EMPTY_BIN)
    rounds_per_batch = math.ceil(_DRAWS_TO_FILL / len(hashes))
    for start in range(0, 2 * SKETCH_SIZE, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * SKETCH_SIZE), dtype=np.uint64
        )[:, None]
        draws = mix64(hashes + (rounds + 1) * GOLDEN_GAMMA)
        bins = np.where(
            rounds < SKETCH_SIZE, draws % SKETCH_SIZE, rounds % SKETCH_SIZE
        ).astype(np.intp)
        np.minimum.at(
            sketch,
            bins.ravel(),
            (rounds << (64 - _ROUND_BITS) | draws >> _ROUND_BITS).ravel(),
        )
        if sketch.max() < _EMPTY_BIN:
            break
    return sketch


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that misses a pair at the threshold with probability at most `miss_rate`."""
    widths = range(1, SKETCH_SIZE + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (SKETCH_SIZE // width) <= miss_rate
        ),
        default=1,
    )


def compute_min_agreement(threshold: float, miss_rate: float) -> int:
    """Return the minimum number of matching sketch coordinates to require of a candidate pair.

    This is the strictest cutoff that rejects a pair at the threshold with probability at most `miss_rate`. It relies
    on the number of matching coordinates satisfying the Chernoff bound for independent trials.
    """
    if threshold == 1:
        return SKETCH_SIZE

    def log_chernoff_bound(matches: int) -> float:
        match_rate = matches / SKETCH_SIZE
        mismatches = SKETCH_SIZE - matches
        return matches * math.log(threshold / match_rate) + mismatches * math.log(
            (1 - threshold) / (1 - match_rate)
        )

    rejected_counts = (
        n
        for n in range(1, int(threshold * SKETCH_SIZE))
        if log_chernoff_bound(n) <= math.log(miss_rate)
    )
    return max(rejected_counts, default=0) + 1
