"""Minimum bin slack bin packing over a histogram of item lengths.

Based on Gupta and Ho (1999). Each bin is seeded with the longest remaining item, as in Fleszar and Hindi (2002):
that item needs a bin anyway, and short items are then used to fill gaps instead of being packed together.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout shared by `bins` bins, each holding `copies[length]` items of each length."""

    copies: Counter[int]
    bins: int


def pack_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover every item. Lengths must be between 1 and `capacity`.

    A minimum-slack pattern stays optimal until too few items of one of its lengths remain, so it is applied as many
    times as possible. Runtime therefore scales with the number of distinct lengths rather than the number of items.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        item_counts = solve_subset_sum(
            lengths, remaining, capacity - longest
        ) + Counter([longest])
        remaining[longest] += 1
        n_bins = min(
            remaining[length] // count for length, count in item_counts.items()
        )
        for length, count in item_counts.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield PackingPattern(item_counts, n_bins)


def solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the items with the largest sum not exceeding `capacity`, preferring longer items.

    `lengths` must be sorted in ascending order.
    """
    # Bitset DP: bit s of `reachable` is set if a subset of the items processed so far sums to s.
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(available[length], capacity // length)):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break

    selected: Counter[int] = Counter()
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> target_sum & 1:
            selected[length] += 1
            target_sum -= length
    return selected
