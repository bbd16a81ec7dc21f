"""The Shapiro-Wilk normality test, following Royston (1995, Applied Statistics 44, remark AS R94)."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.distributions import normal_survival, with_normal_quantile
from gradelens.functions.numeric import clip, evaluate_polynomial
from gradelens.operators.preparation import compute_column_runs, stack_columns
from gradelens.operators.sampling import sample_fixed_size
from gradelens.plans.groups import apply_by_group_size
from gradelens.plans.lineage import create_local_df, materialize
from gradelens.plans.lookup import join_on_group_keys
from gradelens.plans.ordering import positions_by_window, positions_from_runs
from gradelens.settings import SEED

SIGNIFICANCE_LEVEL = 0.05
# The p-value approximation was fitted for samples up to this size.
MAX_RELIABLE_SAMPLE_SIZE = 5000

# Royston's polynomials, constant term first: corrections to the two outermost weights in 1/sqrt(n), then
# the normalizing transforms for 4 to 11 values (in n) and for 12 or more (in ln n).
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_INNER_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run the Shapiro-Wilk test on all finite values of each group and column.

    Returns `column_name`, `n`, `statistic`, `p_value`, `is_normal`, and `p_reliable`, which indicates whether
    the p-value is valid for the sample size. Results are null for fewer than three values or a constant sample.
    """
    results = apply_by_group_size(
        df.select(*by, *columns),
        by,
        ordinary=lambda ordinary_df: shapiro_wilk_by_window(
            stack_columns(ordinary_df, columns, by), by
        ),
        hot=lambda hot_df: shapiro_wilk_from_runs(
            compute_column_runs(hot_df, columns, by), by
        ),
    )
    return results if by else _add_missing_column_rows(results, columns, counts=["n"])


def shapiro_wilk_sampled(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    sample_size: int = MAX_RELIABLE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Test a reproducible random sample of each column, small enough for the p-value to be valid.

    `n` counts the column's finite values, `n_sampled` counts those tested, and `sample_ids` lists their keys.
    """
    by = ["column_name"]
    sample_df = materialize(
        sample_fixed_size(stack_columns(df, columns, [key]), key, sample_size, by, seed)
    )
    sample_summary = sample_df.groupBy(*by).agg(
        F.max("population").alias("n"),
        F.sort_array(F.collect_list(key)).alias("sample_ids"),
    )
    results = shapiro_wilk_by_window(sample_df, []).withColumnRenamed("n", "n_sampled")
    all_results = _add_missing_column_rows(
        join_on_group_keys(results, sample_summary, by),
        columns,
        counts=["n", "n_sampled"],
    )
    return all_results.withColumn("sample_ids", F.coalesce("sample_ids", F.array()))


def shapiro_wilk_by_window(stacked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `shapiro_wilk` from stacked columns, for groups that each fit in a single task."""
    keys = [*by, "column_name"]
    return _shapiro_wilk_from_positions(
        positions_by_window(stacked_df, "value", keys), keys
    )


def shapiro_wilk_from_runs(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `shapiro_wilk` from the output of `compute_column_runs`, for groups of any size."""
    return _shapiro_wilk_from_positions(positions_from_runs(runs), [*by, "column_name"])


def _shapiro_wilk_from_positions(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the test on values that already have their sorted `position` within the group."""
    position = F.col("position")
    n = F.col("n")
    value = F.col("value")
    score = F.col("score")

    def value_at(target_position: Column | int, column: Column) -> Column:
        return F.max(F.when(position == target_position, column))

    scored_df = with_normal_quantile(
        ranked_df, "score", (position - 0.375) / (n + 0.25)
    )
    group_stats = scored_df.groupBy(*by, "n").agg(
        (F.var_pop(value) * n).alias("value_squares"),
        F.sum(score * score).alias("score_squares"),
        (F.covar_pop(score, value) * n).alias("products"),
        value_at(n, score).alias("outer_score"),
        F.when(n > 5, value_at(n - 1, score)).otherwise(0.0).alias("inner_score"),
        (F.max(value) - F.min(value)).alias("outer_gap"),
        (value_at(n - 1, value) - value_at(2, value)).alias("inner_gap"),
    )
    results = _with_p_value(_with_statistic(group_stats)).select(
        *by, "n", "statistic", "p_value"
    )
    return results.withColumns(
        {
            "is_normal": F.col("p_value") > SIGNIFICANCE_LEVEL,
            "p_reliable": n.between(3, MAX_RELIABLE_SAMPLE_SIZE),
        }
    )


def _with_statistic(group_stats: DataFrame) -> DataFrame:
    """Add the W statistic, computed from per-group aggregates.

    The weights are antisymmetric and proportional to the normal scores, except for the outermost pair and,
    when n > 5, the next pair. W therefore needs only the sum of score * value and the gaps within those pairs.
    """
    n = F.col("n")
    score_squares = F.col("score_squares")
    outer_weight = F.col("outer_weight")
    outer_score = F.col("outer_score")
    outer_gap = F.col("outer_gap")
    inner_weight = F.col("inner_weight")
    inner_score = F.col("inner_score")
    inner_gap = F.col("inner_gap")

    def corrected_weight(score: Column, correction_coeffs: Sequence[float]) -> Column:
        return F.try_divide(score, F.sqrt(score_squares)) + evaluate_polynomial(
            "inverse_root_n", correction_coeffs
        )

    weighted_df = group_stats.withColumn("inverse_root_n", 1 / F.sqrt(n)).withColumns(
        {
            "outer_weight": corrected_weight(outer_score, _OUTER_WEIGHT_COEFFS),
            "inner_weight": F.when(
                n > 5, corrected_weight(inner_score, _INNER_WEIGHT_COEFFS)
            ).otherwise(0.0),
        }
    )
    middle_products = (
        F.col("products") - outer_score * outer_gap - inner_score * inner_gap
    )
    middle_squares = score_squares - 2 * (outer_score**2 + inner_score**2)
    middle_sum = middle_products * F.sqrt(
        F.try_divide(1 - 2 * (outer_weight**2 + inner_weight**2), middle_squares)
    )
    weighted_sum = F.when(n == 3, outer_gap * math.sqrt(0.5)).otherwise(
        outer_weight * outer_gap + inner_weight * inner_gap + middle_sum
    )
    statistic = F.least(
        F.try_divide(weighted_sum**2, F.col("value_squares")), F.lit(1.0)
    )
    return weighted_df.withColumn(
        "statistic", F.when((n >= 3) & (outer_gap > 0), statistic)
    )


def _with_p_value(results: DataFrame) -> DataFrame:
    n = F.col("n")
    w = F.col("statistic")
    log_one_minus_w = F.col("log_misfit")
    transformed_w = -F.log(
        evaluate_polynomial("n", _SMALL_N_GAMMA_COEFFS) - log_one_minus_w
    )
    z_small = (transformed_w - evaluate_polynomial("n", _SMALL_N_MEAN_COEFFS)) / F.exp(
        evaluate_polynomial("n", _SMALL_N_LOG_STD_COEFFS)
    )
    z_large = (
        log_one_minus_w - evaluate_polynomial("log_n", _LARGE_N_MEAN_COEFFS)
    ) / F.exp(evaluate_polynomial("log_n", _LARGE_N_LOG_STD_COEFFS))
    exact_p_value = clip(6 / math.pi * (F.asin(F.sqrt(w)) - math.pi / 3), 0.0, 1.0)
    return (
        results.withColumns(
            {"log_misfit": F.log(1 - w + sys.float_info.min), "log_n": F.log(n)}
        )
        .withColumn("z", F.when(n <= 11, z_small).otherwise(z_large))
        .withColumn(
            "p_value",
            F.when(n == 3, exact_p_value).otherwise(normal_survival(F.col("z"))),
        )
    )


def _add_missing_column_rows(
    results: DataFrame, columns: Sequence[str], counts: list[str]
) -> DataFrame:
    """Add a row with zero counts for each column that had no values."""
    column_names_df = create_local_df(
        results.sparkSession,
        [{"column_name": name} for name in columns],
        "column_name STRING",
    )
    return column_names_df.join(results, "column_name", "left").fillna(
        dict.fromkeys(counts, 0) | {"p_reliable": False}
    )
