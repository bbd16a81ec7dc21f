"""Column helpers for finite-value checks, rounding, aggregation, binning and natural sorting."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for treating a value as equal to an outlier fence or a bin edge.
EPSILON = 1e-9


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above every number."""
    return as_column(column).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return F.when(is_finite(column), as_column(column).cast("double"))


def as_non_nullable(expr: Column) -> Column:
    """Mark a numeric expression that is never null as non-nullable.

    Otherwise a join on it adds a null filter that re-evaluates the whole expression, and arithmetic on it adds
    a null check at every step. Either can make a generated method too large for the JVM to JIT-compile, so that
    it runs thirty times slower.
    """
    return F.coalesce(expr, F.lit(0))


def round_half_even(column: Column | str, decimals: int) -> Column:
    """Round half-even on the double `value * 10**decimals`, as NumPy does, and normalize -0.0 to 0.0.

    Spark's `round` and `bround` use the decimal representation of a double and break ties differently.
    A column passed by name keeps that name.
    """
    scale = 10.0**decimals
    result = F.rint(as_column(column) * scale) / scale + 0.0
    return result.alias(column) if isinstance(column, str) else result


def clip(column: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp values to [`low`, `high`]. Unlike `greatest` and `least`, this preserves nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def stable_mean(column: Column | str) -> Column:
    """Return a mean aggregate that has no floating-point summation error when all values are equal."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
        F.avg(column)
    )


def weighted_mean(column: Column | str, weight: Column) -> Column:
    """Return a mean aggregate with `weight` as the frequency weight of each row."""
    return F.sum(weight * as_column(column)) / F.sum(weight)


def weighted_variance(column: Column | str, weight: Column) -> Column:
    """Return a weighted population variance aggregate. Covariances are more numerically stable than sums of squares."""
    value = as_column(column)
    unnormalized_variance = F.covar_pop(weight * value, value) - weighted_mean(
        value, weight
    ) * F.covar_pop(weight, value)
    return unnormalized_variance / F.avg(weight)


def evaluate_polynomial(column: str, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial in the named column using Horner's method. `coefficients` starts with the constant term.

    The expression is built as a SQL string, which takes one JVM call instead of two per term.
    """
    literals = [f"{float(coefficient)!r}D" for coefficient in reversed(coefficients)]
    return F.expr(
        reduce(lambda acc, literal: f"({acc} * `{column}` + {literal})", literals)
    )


def linspace_point(
    low: Column, high: Column, index: Column | int, num_points: int
) -> Column:
    """Return the value at `index` among `num_points` evenly spaced from `low` to `high`, with exact endpoints."""
    return F.when(F.lit(index) == num_points - 1, high).otherwise(
        low + (high - low) / (num_points - 1) * index
    )


def bin_number(
    value: Column, low: Column | float, high: Column | float, num_bins: int
) -> Column:
    """Return the 1-based bin of `value` among `num_bins` equal-width bins from `low` to `high`, inclusive."""
    bin_index = F.floor(
        F.try_divide(value - low + EPSILON, F.lit(high / num_bins - low / num_bins))
    )
    return (F.least(bin_index, F.lit(num_bins - 1)) + 1).cast("int")


def natural_sort_keys(key_col: str) -> list[Column]:
    """Return sort keys that order by length, then by code point, so that E999 sorts before E1000."""
    return [F.length(key_col), F.col(key_col)]
