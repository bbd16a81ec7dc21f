"""Prediction intervals for a fitted line: per-row intervals, chart bands, and reliability and coverage checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.distributions import t_critical_value
from gradelens.functions.numeric import (
    EPSILON,
    finite_or_null,
    linspace_point,
    round_half_even,
)
from gradelens.operators.comoments import comoments, merge_comoments
from gradelens.operators.outliers import side
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.regression import filter_fitted_lines, line_from_comoments
from gradelens.operators.sampling import build_expanding_folds
from gradelens.plans.expansion import explode_range
from gradelens.plans.lineage import materialize
from gradelens.plans.lookup import join_model, join_on_group_keys
from gradelens.settings import StudySettings

CONFIDENCE = 0.95
GRID_POINTS = 200
# How far the prediction band extends beyond the observed range of x.
BAND_PADDING = 2.0
# The fit is considered well supported within this many standard deviations of the mean of x.
SUPPORT_DEVIATIONS = 1.5

HALF_WIDTH_COLUMNS = (
    "min_half_width",
    "left_half_width",
    "center_half_width",
    "right_half_width",
)
X_LIMIT_COLUMNS = ("zone_low", "zone_high", "supported_low", "supported_high")

_INTERVAL_INPUT_COLUMNS = ("n", "slope", "intercept", "x_mean", "ss_x", "_reach")


def with_intervals(
    df: DataFrame,
    x: str,
    line: DataFrame,
    by: Sequence[str] = (),
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Add `predicted`, `half_width`, `lower` and `upper`; null where x is missing or the group has no fitted line."""
    model = _with_base_margin(line, confidence).select(*by, *_INTERVAL_INPUT_COLUMNS)
    return (
        join_model(df, model, by, "left")
        .withColumns(_interval_columns(finite_or_null(x)))
        .drop(*_INTERVAL_INPUT_COLUMNS)
    )


def prediction_band(
    line: DataFrame, by: Sequence[str] = (), confidence: float = CONFIDENCE
) -> DataFrame:
    """Evaluate the prediction interval at evenly spaced `x` values over the padded range, numbered in `point_no`."""
    x = linspace_point(
        F.col("x_min") - BAND_PADDING,
        F.col("x_max") + BAND_PADDING,
        F.col("point_no"),
        GRID_POINTS,
    )
    points = explode_range(
        _with_base_margin(line, confidence), "point_no", 0, GRID_POINTS - 1
    ).withColumn("x", x)
    interval_cols = _interval_columns(F.col("x"))
    return points.withColumns(interval_cols).select(
        *by, "point_no", "x", *interval_cols
    )


def with_reliability(
    line: DataFrame,
    max_half_width: Column | float = StudySettings.pi_half_width_alert,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Find where each fitted line's interval half-width is at most `max_half_width`, which may be a column of `line`.

    Adds the half-widths at the mean of x and at the endpoints and midpoint of its range; `globally_unreliable`
    if even the smallest exceeds the threshold; the bounds of the grid points within the threshold (null if there
    are none); and the range of x in which the fit is well supported by the data.
    """
    low = F.col("x_min")
    high = F.col("x_max")
    mean = F.col("x_mean")
    indices = F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))
    grid = F.transform(
        indices, lambda index: linspace_point(low, high, index, GRID_POINTS)
    )
    with_reliable_zone = _with_base_margin(line, confidence).withColumn(
        "_zone", F.filter(grid, lambda x: _half_width(x) <= max_half_width)
    )
    support_radius = SUPPORT_DEVIATIONS * F.sqrt(F.col("ss_x") / (F.col("n") - 1))
    return with_reliable_zone.withColumns(
        {
            "min_half_width": _half_width(mean),
            "left_half_width": _half_width(low),
            "center_half_width": _half_width(
                linspace_point(low, high, GRID_POINTS // 2, GRID_POINTS)
            ),
            "right_half_width": _half_width(high),
            "globally_unreliable": _half_width(mean) > max_half_width,
            "zone_low": F.array_min("_zone"),
            "zone_high": F.array_max("_zone"),
            "supported_low": F.greatest(low, mean - support_radius),
            "supported_high": F.least(high, mean + support_radius),
        }
    ).drop("_reach", "_zone")


def round_reliability(reliability: DataFrame) -> DataFrame:
    """Round half-widths to two decimals and x limits to one, as shown in reports."""
    half_widths = {name: round_half_even(name, 2) for name in HALF_WIDTH_COLUMNS}
    return reliability.withColumns(
        half_widths | {name: round_half_even(name, 1) for name in X_LIMIT_COLUMNS}
    )


def compute_interval_coverage(
    df: DataFrame, x: str, y: str, period: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Backtest interval coverage for each period, using a line fitted on all earlier periods.

    Takes two scans regardless of the number of periods, because each line is fitted from merged per-period sums.
    """
    by = [period]
    pairs = filter_complete_rows(df, [x, y]).select(period, x, y)
    training_folds = build_expanding_folds(
        materialize(comoments(pairs, x, y, by)), period
    )
    lines = materialize(
        filter_fitted_lines(line_from_comoments(merge_comoments(training_folds, by)))
    )

    violation_side = side(F.col(y), F.col("lower"), F.col("upper"), EPSILON)
    coverage_stats = (
        with_intervals(pairs, x, lines, by, confidence)
        .groupBy(period)
        .agg(
            F.count("*").alias("n_test"),
            F.count_if(violation_side == "low").alias("n_below"),
            F.count_if(violation_side == "high").alias("n_above"),
            F.avg(violation_side.isNull().cast("int")).alias("coverage"),
            F.avg(F.col(y) - F.col("predicted")).alias("mean_residual"),
        )
    )
    return join_on_group_keys(
        lines.select(period, F.col("n").alias("n_train")), coverage_stats, by
    )


def _with_base_margin(line: DataFrame, confidence: float) -> DataFrame:
    return filter_fitted_lines(line).withColumn(
        "_reach", t_critical_value(F.col("n") - 2, confidence) * F.col("rmse")
    )


def _half_width(x: Column) -> Column:
    offset = x - F.col("x_mean")
    return F.col("_reach") * F.sqrt(
        1 + 1 / F.col("n") + offset * offset / F.col("ss_x")
    )


def _interval_columns(x: Column) -> dict[str, Column]:
    predicted = F.col("intercept") + F.col("slope") * x
    half_width = _half_width(x)
    return {
        "predicted": predicted,
        "half_width": half_width,
        "lower": predicted - half_width,
        "upper": predicted + half_width,
    }
