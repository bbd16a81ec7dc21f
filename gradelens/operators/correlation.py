"""Pearson and Spearman correlation, automatic method selection, and strength labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.distributions import correlation_p_value
from gradelens.functions.numeric import round_half_even
from gradelens.operators.binning import with_quantile_bins
from gradelens.operators.comoments import comoments, correlation_coefficient
from gradelens.operators.normality import shapiro_wilk_by_window, shapiro_wilk_from_runs
from gradelens.operators.preparation import (
    compute_column_runs,
    filter_complete_rows,
    stack_columns,
)
from gradelens.plans.concurrency import run_concurrently
from gradelens.plans.groups import apply_by_group_size
from gradelens.plans.lineage import keep, stage
from gradelens.plans.lookup import join_model, join_on_group_keys

PEARSON = "Pearson"
SPEARMAN = "Spearman"

# Exclusive upper bounds on the absolute coefficient. The first matching label applies.
STRENGTH_BANDS = {
    "weak": 0.30,
    "moderate": 0.50,
    "moderate to strong": 0.70,
    "strong": float("inf"),
}

_AXES = ("_x", "_y")


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `pearson_r` and the two-sided p-value `pearson_p`."""
    return _correlation_from_sums(comoments(df, x, y, by), by, "pearson_r", "pearson_p")


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `spearman_rho` and the two-sided p-value `spearman_p` from exact ranks, averaging ties."""
    return apply_by_group_size(
        _select_complete_pairs(df, x, y, by),
        by,
        ordinary=lambda pairs: _spearman_by_window(pairs, by),
        hot=lambda pairs: _spearman_from_runs(
            pairs, stage(compute_column_runs(pairs, _AXES, by)), by
        ),
    )


def estimate_spearman(
    df: DataFrame, x: str, y: str, key: str, by: Sequence[str] = (), bins: int = 256
) -> DataFrame:
    """Approximate `spearman` by ranking quantile bins instead of individual values.

    Every row is counted, but only the counts per bin pair are shuffled. The error is about 1 / bins**2 for
    smooth relationships and about 1 / bins in the worst case.
    """
    binned = with_quantile_bins(
        filter_complete_rows(df, [x, y]).select(*by, key, x, y), [x, y], key, by, bins
    )
    bin_pairs = binned.groupBy(
        *by, F.col(f"{x}_bin").alias("_x"), F.col(f"{y}_bin").alias("_y")
    )
    return _spearman_by_window(bin_pairs.agg(F.count("*").alias("_copies")), by)


def auto_correlation(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), sums: DataFrame | None = None
) -> DataFrame:
    """Use Pearson if both variables pass the Shapiro-Wilk test, and Spearman otherwise.

    Returns both correlations, the test results as `x_normality` and `y_normality`, and the selected method's
    `method_used`, `coefficient`, `p_value`, `strength` and `direction`. In hot groups the tests and the ranking
    share one sort. Pass precomputed `comoments` (a fitted line includes them) as `sums` to save a scan.
    """

    def compute_and_join(
        pairs: DataFrame, compute_spearman: Callable[[], DataFrame], tests: DataFrame
    ) -> DataFrame:
        spearman_df, normality_df = run_concurrently(
            df.sparkSession,
            lambda: keep(compute_spearman().drop("n"), by),
            lambda: keep(_pivot_normality_tests(tests, by), by),
        )
        return join_on_group_keys(spearman_df, normality_df, by)

    def process_ordinary_groups(pairs: DataFrame) -> DataFrame:
        tests = shapiro_wilk_by_window(stack_columns(pairs, _AXES, by), by)
        return compute_and_join(pairs, lambda: _spearman_by_window(pairs, by), tests)

    def process_hot_groups(pairs: DataFrame) -> DataFrame:
        runs = stage(compute_column_runs(pairs, _AXES, by))
        return compute_and_join(
            pairs,
            lambda: _spearman_from_runs(pairs, runs, by),
            shapiro_wilk_from_runs(runs, by),
        )

    both_normal = F.col("x_normality.is_normal") & F.col("y_normality.is_normal")

    def select_by_normality(if_normal: Column, otherwise: Column) -> Column:
        return F.when(both_normal, if_normal).when(
            F.col("spearman_rho").isNotNull(), otherwise
        )

    pearson_df = _correlation_from_sums(
        comoments(df, x, y, by) if sums is None else sums, by, "pearson_r", "pearson_p"
    )
    correlations = join_on_group_keys(
        keep(pearson_df, by),
        apply_by_group_size(
            _select_complete_pairs(df, x, y, by),
            by,
            process_ordinary_groups,
            process_hot_groups,
        ),
        by,
    ).withColumns(
        {
            "method_used": select_by_normality(F.lit(PEARSON), F.lit(SPEARMAN)),
            "coefficient": select_by_normality(
                F.col("pearson_r"), F.col("spearman_rho")
            ),
            "p_value": select_by_normality(F.col("pearson_p"), F.col("spearman_p")),
        }
    )
    return with_strength(correlations, "coefficient")


def with_strength(df: DataFrame, coefficient: str) -> DataFrame:
    """Add `strength` and `direction`, based on the coefficient rounded to the four decimals used in reports."""
    rounded = round_half_even(F.col(coefficient), 4)
    strength = F.coalesce(
        *(
            F.when(F.abs(rounded) < limit, label)
            for label, limit in STRENGTH_BANDS.items()
        )
    )
    direction = F.when(rounded > 0, "positive").when(rounded <= 0, "negative")
    return df.withColumns({"strength": strength, "direction": direction})


def interpretation(x: str, y: str, method: Column, coefficient: Column) -> Column:
    """Build a sentence describing the correlation. Requires the `strength` and `direction` columns."""
    sentence = F.format_string(
        "%s and %s show a %s %s relationship (%s coefficient %.3f).",
        *(F.lit(x), F.lit(y), "strength", "direction", method, coefficient),
    )
    return F.when(coefficient.isNotNull(), sentence)


def _correlation_from_sums(
    sums: DataFrame, by: Sequence[str], coefficient_col: str, p_value_col: str
) -> DataFrame:
    coefficients = sums.select(
        *by, "n", correlation_coefficient().alias(coefficient_col)
    )
    return coefficients.withColumn(
        p_value_col, correlation_p_value(F.col(coefficient_col), F.col("n"))
    )


def _select_complete_pairs(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    values = (
        F.col(name).cast("double").alias(axis) for name, axis in zip((x, y), _AXES)
    )
    return filter_complete_rows(df, [x, y]).select(
        *by, *values, F.lit(1).alias("_copies")
    )


def _spearman_by_window(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute Spearman correlation with one shuffle and two sorts. Each group must fit in a single task."""
    weight_sum = F.sum("_copies")
    group_window = Window.partitionBy(*by)

    def centred_rank(axis: str) -> Column:
        ordered_window = group_window.orderBy(axis)
        tie_count = weight_sum.over(
            ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        total = weight_sum.over(
            ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return weight_sum.over(ordered_window) - (tie_count + total) / 2

    return _correlate_ranks(
        pairs.withColumns({f"{axis}_rank": centred_rank(axis) for axis in _AXES}), by
    )


def _spearman_from_runs(
    pairs: DataFrame, runs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute Spearman correlation for groups of any size by joining each row to the ranks of its two values."""
    first, last = F.col("first"), F.col("last")
    centred_rank = (first + last - F.col("n") - 1) / 2
    for axis in _AXES:
        axis_runs = runs.filter(F.col("column_name") == axis).withColumnRenamed(
            "value", axis
        )
        ranks = axis_runs.select(*by, axis, centred_rank.alias(f"{axis}_rank"))
        pairs = join_model(
            pairs,
            ranks,
            [*by, axis],
            sizes=axis_runs.withColumn("count", last - first + 1),
        )
    return _correlate_ranks(pairs, by)


def _correlate_ranks(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    weight = F.col("_copies")
    x_rank = F.col("_x_rank")
    y_rank = F.col("_y_rank")
    sums = ranked.groupBy(*by).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("n"),
        F.sum(weight * x_rank * x_rank).alias("ss_x"),
        F.sum(weight * y_rank * y_rank).alias("ss_y"),
        F.sum(weight * x_rank * y_rank).alias("ss_xy"),
    )
    return _correlation_from_sums(sums, by, "spearman_rho", "spearman_p")


def _pivot_normality_tests(tests: DataFrame, by: Sequence[str]) -> DataFrame:
    def result_for_axis(axis: str) -> Column:
        result = F.struct("statistic", "p_value", "is_normal", "p_reliable")
        return F.any_value(F.when(F.col("column_name") == axis, result), True)

    return tests.groupBy(*by).agg(
        result_for_axis("_x").alias("x_normality"),
        result_for_axis("_y").alias("y_normality"),
    )
