"""Mergeable histograms of a binary label over one feature, with selective bin refinement."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAGNITUDE_MASK = np.int64(2**63 - 1)


class BinGrid(NamedTuple):
    """Ascending bins. A value falls in the last bin that starts at or below it, unless it exceeds that bin's end."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def within(
        cls, low: np.ndarray, high: np.ndarray, n_bins: np.ndarray | int
    ) -> BinGrid:
        """Split each interval into bins that cover equal numbers of representable doubles.

        Regardless of skew, repeated splitting isolates any value in 64 / log2(n_bins) steps.
        """
        n_bins = np.broadcast_to(n_bins, low.shape)
        interval_idx = np.repeat(np.arange(len(low)), n_bins)
        bin_idx = (
            np.arange(len(interval_idx)) - (n_bins.cumsum() - n_bins)[interval_idx]
        ).astype(np.uint64)
        low_bits, high_bits = (
            _to_sortable_bits(bounds.view(np.int64))[interval_idx]
            for bounds in (low, high)
        )
        width = (high_bits - low_bits).view(np.uint64)
        offset = bin_idx * (
            width // n_bins[interval_idx].astype(np.uint64) + np.uint64(1)
        )
        starts = _to_sortable_bits(low_bits + offset.view(np.int64)).view(np.float64)
        return cls(starts[offset <= width], high[interval_idx[offset <= width]])

    @classmethod
    def over_all_doubles(cls, n_bins: int) -> BinGrid:
        max_double = np.array([np.finfo(float).max])
        return cls.within(-max_double, max_double, n_bins)


class Histogram(NamedTuple):
    """The non-empty bins of a grid in ascending order, with their grid index (`place`), min, max and counts."""

    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def count(
        cls, grid: BinGrid, values: np.ndarray, rows: np.ndarray, positives: np.ndarray
    ) -> Histogram:
        bin_idx = np.searchsorted(grid.starts, values, side="right") - 1
        in_range = (bin_idx >= 0) & (values <= grid.ends[bin_idx])
        return cls(bin_idx, values, values, rows, positives).take(in_range)._by_place()

    def take(self, indexer: np.ndarray | slice) -> Histogram:
        return Histogram(*(column[indexer] for column in self))

    def plus(self, other: Histogram) -> Histogram:
        """Merge with another histogram, which must use the same grid."""
        return Histogram(*map(np.concatenate, zip(self, other)))._by_place()

    def refined(self, coarse_mask: np.ndarray, finer_bins: Histogram) -> Histogram:
        """Return a histogram with the bins in `coarse_mask` replaced by `finer_bins`, which cover the same rows."""
        combined = Histogram(
            *map(np.concatenate, zip(self.take(~coarse_mask), finer_bins))
        )
        return combined.take(combined.low.argsort())

    def even_grid(self, n_bins: int) -> BinGrid:
        """Return an approximately equal-frequency grid of about `n_bins` bins that covers this histogram."""
        subdivisions = np.diff(
            np.ceil(self.rows.cumsum() / self.rows.sum() * n_bins), prepend=0
        ).astype(np.int64)
        starts = BinGrid.within(self.low, self.high, subdivisions).starts
        return BinGrid(starts, np.full(len(starts), np.inf))

    def _by_place(self) -> Histogram:
        n_bins = self.place.max(initial=0) + 1
        merged = Histogram(
            np.arange(n_bins),
            np.full(n_bins, np.inf),
            np.full(n_bins, -np.inf),
            *np.zeros((2, n_bins), np.int64),
        )
        for ufunc, acc, column in zip(
            (np.minimum, np.maximum, np.add, np.add), merged[1:], self[1:]
        ):
            ufunc.at(acc, self.place, column)
        return merged.take(merged.rows > 0)


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 63) & _MAGNITUDE_MASK
