"""Exact quantiles, linearly interpolated at the zero-based sorted position (n - 1) * fraction.

Spark's `percentile` collects all of a group's distinct values in one unbounded buffer. This module instead uses
separate strategies for whole tables, hot groups and ordinary groups, each suited to the data size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import finite_or_null
from gradelens.operators.preparation import stack_columns
from gradelens.plans.groups import apply_by_group_size
from gradelens.plans.lineage import keep, create_local_df
from gradelens.plans.ordering import compute_value_runs

_BUCKETS_PER_OCTAVE = 512
_BUCKETS_PER_SPAN = 2**15


class _ValueRange(NamedTuple):
    """A column's values from `low` to `high`, occupying the sorted positions `first` to `last`."""

    column: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, position: int) -> float | None:
        """Return the value at a position in this range, or None if a finer histogram is needed to resolve it."""
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.last else None


@dataclass(frozen=True)
class _Histogram:
    """The min and max of each non-empty bucket, in sorted order. Bucket i starts at position `starts[i]`."""

    column: str
    lows: np.ndarray
    highs: np.ndarray
    starts: np.ndarray

    def span_at(self, position: int) -> _ValueRange:
        i = np.searchsorted(self.starts, position, side="right") - 1
        start, next_start = self.starts[i : i + 2].tolist()
        return _ValueRange(
            self.column,
            self.lows[i].item(),
            self.highs[i].item(),
            start,
            next_start - 1,
        )


def fit_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a quantile column for each named fraction."""
    return compute_column_quantiles(df, [column], fractions, by).drop("column_name")


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `fit_quantiles` for several columns in shared passes, keyed by `column_name`."""
    if not by:
        table_quantiles = compute_table_quantiles(df, columns, list(fractions.values()))
        rows = [
            {
                "column_name": column,
                **dict(zip(fractions, table_quantiles.get(column, []))),
            }
            for column in columns
        ]
        schema = ", ".join(
            ["column_name STRING", *(f"{name} DOUBLE" for name in fractions)]
        )
        return create_local_df(df.sparkSession, rows, schema)
    keys = [*by, "column_name"]
    aggregates = quantile_aggregates("value", fractions)
    quantiles = apply_by_group_size(
        df.select(*by, *columns),
        by,
        ordinary=lambda ordinary_df: stack_columns(ordinary_df, columns, by)
        .groupBy(*keys)
        .agg(*aggregates),
        hot=lambda hot_df: compute_distributed_quantiles(
            stack_columns(hot_df, columns, by), "value", fractions, keys
        ),
    )
    return keep(quantiles, by)


def compute_table_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float]]:
    """Compute quantiles of whole columns without sorting or shuffling rows. Empty columns are omitted.

    A histogram locates the bucket containing each target position. The next scan splits only those buckets into
    32,768 finer ones, so two scans are usually enough for millions of values, and three or four for a trillion.
    """
    histograms = _compute_histograms(
        df, [(column, _logarithmic_bucket(column), 0) for column in columns]
    )
    counts = {
        histogram.column: int(histogram.starts[-1])
        for histogram in histograms
        if histogram.starts[-1]
    }
    spans = {
        (histogram.column, position): histogram.span_at(position)
        for histogram in histograms
        for position in _get_bracketing_positions(
            counts.get(histogram.column, 0), fractions
        )
    }
    while unresolved_spans := sorted(
        {
            span
            for (_, position), span in spans.items()
            if span.value_at(position) is None
        }
    ):
        bucket_specs = [
            (span.column, _linear_bucket(span), span.first) for span in unresolved_spans
        ]
        in_range_df = df.filter(
            F.coalesce(*(bucket for _, bucket, _ in bucket_specs)).isNotNull()
        )
        refined_histograms = dict(
            zip(unresolved_spans, _compute_histograms(in_range_df, bucket_specs))
        )
        spans |= {
            key: refined_histograms[span].span_at(key[1])
            for key, span in spans.items()
            if span in refined_histograms
        }

    def interpolate(column: str, position: float) -> float:
        lower, upper = (
            spans[column, i].value_at(i)
            for i in (math.floor(position), math.ceil(position))
        )
        weight = position % 1
        return (
            lower + (upper - lower) * weight
            if weight < 0.5
            else upper - (upper - lower) * (1 - weight)
        )

    return {
        column: [interpolate(column, (n - 1) * p) for p in fractions]
        for column, n in counts.items()
    }


def compute_distributed_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute one column per named fraction for groups of any size, using a distributed sort of distinct values."""

    def value_at(position: Column) -> Column:
        return F.max(
            F.when((position + 1).between(F.col("first"), F.col("last")), F.col(column))
        )

    return (
        compute_value_runs(df, column, by)
        .groupBy(*by, "n")
        .agg(*_interpolate_quantiles(value_at, F.col("n"), fractions))
        .drop("n")
    )


def quantile_aggregates(column: str, fractions: Mapping[str, float]) -> list[Column]:
    """Return one aggregate expression per named fraction, for groups known to fit in a single task."""
    sorted_values = F.sort_array(F.collect_list(column))
    return _interpolate_quantiles(
        lambda position: F.get(sorted_values, position.cast("int")),
        F.count(column),
        fractions,
    )


def _interpolate_quantiles(
    value_at: Callable[[Column], Column], n: Column, fractions: Mapping[str, float]
) -> list[Column]:
    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        weight = position % 1
        return F.when(weight < 0.5, lower + (upper - lower) * weight).otherwise(
            upper - (upper - lower) * (1 - weight)
        )

    return [
        interpolate((n - 1) * fraction).alias(name)
        for name, fraction in fractions.items()
    ]


def _get_bracketing_positions(n: int, fractions: Sequence[float]) -> set[int]:
    return (
        {
            round_fn((n - 1) * p)
            for p in fractions
            for round_fn in (math.floor, math.ceil)
        }
        if n
        else set()
    )


def _logarithmic_bucket(column: str) -> Column:
    """Return a log-scale bucket index covering all finite doubles, so the first scan needs no known range."""
    value = finite_or_null(column)
    biased_log2 = F.coalesce(F.log2(F.abs(value)) + 1075, F.lit(0.0))
    return F.signum(value) * F.floor(biased_log2 * _BUCKETS_PER_OCTAVE)


def _linear_bucket(span: _ValueRange) -> Column:
    value = F.col(span.column).cast("double")
    bucket = F.floor((value - span.low) / (span.high - span.low) * _BUCKETS_PER_SPAN)
    return F.when(value.between(span.low, span.high), bucket)


def _compute_histograms(
    df: DataFrame, bucket_specs: Sequence[tuple[str, Column, int]]
) -> list[_Histogram]:
    """Compute one histogram per (column, nullable bucket expression, start position) spec in a single scan."""
    structs = [
        F.struct(
            F.lit(spec_id).alias("cut"),
            bucket.alias("bucket"),
            F.col(column).cast("double").alias("value"),
        )
        for spec_id, (column, bucket, _) in enumerate(bucket_specs)
    ]
    bucketed_df = df.select(F.inline(F.array(*structs))).filter(
        F.col("bucket").isNotNull()
    )
    min_max = F.min("value").alias("low"), F.max("value").alias("high")
    table = (
        bucketed_df.groupBy("cut", "bucket")
        .agg(*min_max, F.count("*").alias("count"))
        .toArrow()
        .sort_by("low")
    )
    spec_ids, lows, highs, counts = (
        table[name].to_numpy() for name in ("cut", "low", "high", "count")
    )
    return [
        _Histogram(
            column,
            lows[spec_ids == spec_id],
            highs[spec_ids == spec_id],
            np.cumsum([start, *counts[spec_ids == spec_id]]),
        )
        for spec_id, (column, _, start) in enumerate(bucket_specs)
    ]
