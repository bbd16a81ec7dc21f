"""A keyed permutation of 0..n-1 that any task can evaluate at any index without a lookup table or a sort."""

from __future__ import annotations

import numpy as np

from gradelens.llm.hashing import GOLDEN_GAMMA, mix64

_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map each index through the permutation of 0..size-1 determined by `key`.

    A balanced Feistel network permutes a domain whose size is the smallest power of four >= `size`. Out-of-range
    values are re-encrypted (cycle-walking; Black and Rogaway, 2002), taking at most four passes on average.
    """
    values = np.array(indices, np.uint64)
    if (values >= size).any():
        raise ValueError(f"indices must lie below {size}")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = mix64(
        mix64(np.array([key % 2**64], np.uint64))
        + np.arange(_ROUNDS, dtype=np.uint64) * GOLDEN_GAMMA
    )
    pending = np.arange(len(values))
    while pending.size:
        values[pending] = _feistel_encrypt(values[pending], half_bits, round_keys)
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _feistel_encrypt(
    values: np.ndarray, half_bits: int, round_keys: np.ndarray
) -> np.ndarray:
    mask = np.uint64(2**half_bits - 1)
    left, right = values >> half_bits, values & mask
    for round_key in round_keys:
        left, right = right, left ^ (mix64(right + round_key) & mask)
    return left << half_bits | right
