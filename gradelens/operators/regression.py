"""Simple linear regression by least squares, with residuals and counterexamples to the trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.distributions import correlation_p_value, t_critical_value
from gradelens.functions.numeric import EPSILON, natural_sort_keys, round_half_even
from gradelens.operators.comoments import comoments, correlation_coefficient
from gradelens.operators.descriptive import top_n_per_group
from gradelens.operators.preparation import filter_complete_rows
from gradelens.plans.keys import extend_group_keys
from gradelens.plans.lineage import keep, materialize
from gradelens.plans.lookup import join_model
from gradelens.plans.ordering import with_row_number
from gradelens.settings import StudySettings

# Decimal places used when reporting a fitted line.
LINE_DECIMALS = {"slope": 4, "intercept": 4, "rmse": 3, "x_mean": 2}
RESIDUAL_DECIMALS = 2

# Unexplained variance below this fraction of the total is rounding error, so the fit is treated as perfect.
_PERFECT_FIT_TOLERANCE = 1e-13


def fit_line(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Regress y on x in a single pass; see `line_from_comoments` for the output columns."""
    return keep(line_from_comoments(comoments(df, x, y, by)), by)


def line_from_comoments(comoments_df: DataFrame) -> DataFrame:
    """Add `slope`, `intercept`, `pearson_r`, `r_squared` and `rmse` (with n - 2 degrees of freedom).

    All are null for fewer than three pairs or a constant x. For a constant y, only the correlation is null.
    """
    n = F.col("n")
    ss_y = F.col("ss_y")
    ss_xy = F.col("ss_xy")
    slope, r = F.col("slope"), F.col("pearson_r")
    fitted_df = comoments_df.withColumns(
        {
            "slope": F.when(n >= 3, F.try_divide(ss_xy, F.col("ss_x"))),
            "pearson_r": correlation_coefficient(),
        }
    )
    raw_ss_residual = ss_y - slope * ss_xy
    ss_residual = F.when(
        raw_ss_residual <= _PERFECT_FIT_TOLERANCE * ss_y, 0.0
    ).otherwise(raw_ss_residual)
    return fitted_df.withColumns(
        {
            "intercept": F.col("y_mean") - slope * F.col("x_mean"),
            "r_squared": r * r,
            "rmse": F.sqrt(F.try_divide(ss_residual, n - 2)),
        }
    )


def filter_fitted_lines(line: DataFrame) -> DataFrame:
    """Return the groups that have a fitted line."""
    return line.filter(F.col("slope").isNotNull())


def round_line(line: DataFrame) -> DataFrame:
    """Round the line to its reported precision, so that derived values can be checked against a report."""
    return line.withColumns(
        {
            name: round_half_even(name, decimals)
            for name, decimals in LINE_DECIMALS.items()
        }
    )


def build_line_report(
    line: DataFrame, x_label: str, y_label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rounded statistics needed to evaluate and reuse a fitted line, along with its `equation`."""
    n = F.col("n")
    is_fitted = F.col("slope").isNotNull()
    equation = F.format_string(
        "%s = %.4f × %s + %.4f", F.lit(y_label), "slope", F.lit(x_label), "intercept"
    )
    return round_line(line).select(
        *by,
        "n",
        F.when(is_fitted, n - 2).alias("df"),
        "slope",
        "intercept",
        round_half_even("r_squared", 4),
        round_half_even(F.col("r_squared") * 100, 1).alias("r_squared_pct"),
        round_half_even("pearson_r", 4),
        round_half_even(correlation_p_value(F.col("pearson_r"), n), 6).alias(
            "p_value_slope"
        ),
        "rmse",
        F.when(is_fitted, round_half_even(t_critical_value(n - 2), 3)).alias(
            "t_critical"
        ),
        F.when(is_fitted, F.col("x_mean")).alias("x_mean"),
        F.when(is_fitted, F.col("ss_x")).alias("ss_x"),
        F.when(is_fitted, equation).alias("equation"),
    )


def residual_threshold(sigma: Column | float) -> Column:
    """Return the absolute residual above which a row is off trend: `sigma` times the line's reported RMSE."""
    return round_half_even(F.col("rmse"), LINE_DECIMALS["rmse"]) * sigma


def with_residuals(
    df: DataFrame,
    x: str,
    y: str,
    line: DataFrame,
    by: Sequence[str] = (),
    sigma: Column | float = StudySettings.residual_threshold_sigma,
    margin: float = 0.0,
) -> DataFrame:
    """Return the complete rows of fitted groups, adding `predicted`, `residual`, `threshold` and `off_trend`.

    `sigma` may be a column of `line`. No rows are flagged as off trend when the fit is perfect.
    """
    model = filter_fitted_lines(line).select(
        *by, "slope", "intercept", residual_threshold(sigma).alias("threshold")
    )
    predicted = F.col("intercept") + F.col("slope") * F.col(x)
    residual = F.col(y) - predicted
    is_off_trend = F.abs(residual) > F.greatest(
        F.col("threshold") + margin, F.lit(EPSILON)
    )
    joined_df = join_model(
        filter_complete_rows(df, [x, y]),
        model,
        by,
        sizes=line.withColumnRenamed("n", "count"),
    )
    scored_df = joined_df.withColumns(
        {"predicted": predicted, "residual": residual, "off_trend": is_off_trend}
    )
    return scored_df.drop("slope", "intercept")


def round_residuals(residuals: DataFrame) -> DataFrame:
    """Round predictions and residuals to the precision used for reporting and comparison."""
    return residuals.withColumns(
        {
            name: round_half_even(name, RESIDUAL_DECIMALS)
            for name in ("predicted", "residual")
        }
    )


def counter_examples(
    residuals: DataFrame,
    x: str,
    key: str,
    medians: DataFrame,
    by: Sequence[str] = (),
    kinds: tuple[str, str] = ("high_x_low_y", "low_x_high_y"),
    margin: float = 0.0,
) -> DataFrame:
    """Return the rows from `with_residuals` that contradict the trend, based on their rounded residual.

    `medians` holds each group's `median` of x. The first `kind` has x at or above the median and y far below the
    line; the second has x below the median and y far above the line. `list_rank` ranks the rows of each kind by
    descending absolute residual.
    """
    residual = F.col("residual")
    threshold = F.col("threshold") + margin
    is_high_x = F.col(x) >= F.col("median")
    kind = F.when(is_high_x & (residual < -threshold), kinds[0]).when(
        ~is_high_x & (residual > threshold), kinds[1]
    )
    off_trend_df = join_model(
        round_residuals(residuals).filter(F.abs(residual) > threshold), medians, by
    )
    examples_df = materialize(
        off_trend_df.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .drop("median")
    )
    return with_row_number(
        examples_df,
        "list_rank",
        _abs_residual_desc_order(key),
        extend_group_keys(by, "kind", len(kinds)),
    )


def top_surprises(
    residuals: DataFrame, key: str, by: Sequence[str] = (), top_n: int = 3
) -> DataFrame:
    """Return the rows from `with_residuals` with the largest absolute rounded residuals, ranked in `list_rank`."""
    return top_n_per_group(
        round_residuals(residuals),
        "list_rank",
        _abs_residual_desc_order(key),
        top_n,
        by,
    )


def _abs_residual_desc_order(key: str) -> list[Column]:
    return [-F.abs("residual"), *natural_sort_keys(key)]
