"""Model-agnostic evaluation of binary predictions, and decision boundary grids."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.operators.logistic import (
    fitted_columns,
    predict_log_odds,
    predict_probability,
)
from gradelens.operators.scaling import scaler_columns
from gradelens.operators.tree import get_leaf_bounds
from gradelens.plans.expansion import explode_large_range, explode_range
from gradelens.plans.lookup import join_model, join_on_group_keys, with_group_aggregates
from gradelens.settings import StudySettings

# The (label, prediction) of each cell of the confusion matrix.
CONFUSION_OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
# How far a decision grid extends beyond the data range, in standardized units.
GRID_PADDING = 0.5

_RUN_COLUMNS = ("first_index", "last_index", "prediction")


def confusion_matrix(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the `tn`, `fp`, `fn` and `tp` counts, weighting each row by `weight`."""

    def count_outcome(actual: int, predicted: int) -> Column:
        matched_weight = F.when(
            (F.col(label) == actual) & (F.col(prediction) == predicted), weight
        )
        return F.coalesce(F.sum(matched_weight), F.lit(0))

    return df.groupBy(*by).agg(
        *(
            count_outcome(*outcome).alias(name)
            for name, outcome in CONFUSION_OUTCOMES.items()
        )
    )


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add `n`, `accuracy` and positive-class `precision`, `recall` and `f1`, rounded to 4 decimals (0 if undefined)."""
    tn, fp, fn, tp = map(F.col, CONFUSION_OUTCOMES)
    n = tn + fp + fn + tp
    return confusion.withColumns(
        {
            "n": n,
            "accuracy": round_half_even(_safe_divide(tp + tn, n), 4),
            "precision": round_half_even(_safe_divide(tp, tp + fp), 4),
            "recall": round_half_even(_safe_divide(tp, tp + fn), 4),
            "f1": round_half_even(_safe_divide(2 * tp, 2 * tp + fp + fn), 4),
        }
    )


def with_error_analysis(
    confusion: DataFrame, positive: str = "positive", negative: str = "negative"
) -> DataFrame:
    """Add `total_test`, `total_errors`, `error_rate_pct` and `bias`, the class that is over-predicted."""
    tn, fp, fn, tp = map(F.col, CONFUSION_OUTCOMES)
    n = tn + fp + fn + tp
    return confusion.withColumns(
        {
            "total_test": n,
            "total_errors": fp + fn,
            "error_rate_pct": round_half_even(_safe_divide(fp + fn, n) * 100, 1),
            "bias": F.when(fp > fn, positive)
            .when(fn > fp, negative)
            .otherwise("balanced"),
        }
    )


def filter_misclassified(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return the misclassified rows, with `error_kind` set to 'false_positive' or 'false_negative'."""
    error_kind = F.when(F.col(prediction) == 1, "false_positive").otherwise(
        "false_negative"
    )
    return df.filter(F.col(label) != F.col(prediction)).withColumn(
        "error_kind", error_kind
    )


def select_model(
    metrics: DataFrame, preference: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Mark the `model_name` with the highest accuracy as `selected`, breaking ties by order in `preference`."""
    priority = F.array_position(F.lit(list(preference)), F.col("model_name"))
    with_best_model = with_group_aggregates(
        metrics, by, _winner=F.max_by("model_name", F.struct("accuracy", -priority))
    )
    return with_best_model.withColumn(
        "selected", F.col("model_name") == F.col("_winner")
    ).drop("_winner")


def feature_range_aggregates(
    features: Sequence[str], where: Column | bool = True
) -> list[Column]:
    """Return a `<feature>_range` aggregate per feature: the [min, max] over the rows matching `where`."""
    values = {name: F.when(F.lit(where), F.col(name)) for name in features}
    return [
        F.array(F.min(value), F.max(value)).alias(f"{name}_range")
        for name, value in values.items()
    ]


def grid_axes(
    ranges: DataFrame,
    features: Sequence[str],
    scaler: DataFrame,
    by: Sequence[str] = (),
    points: int = StudySettings.grid_points,
) -> DataFrame:
    """Compute the start and step of a uniform grid with `points` per axis, for each group that has a scaler.

    The grid covers `ranges`, as produced by `feature_range_aggregates`.
    """
    axes = []
    for name in features:
        low, high = (
            (F.col(f"{name}_range")[end] - F.col(f"{name}_mean"))
            / F.col(f"{name}_scale")
            for end in (0, 1)
        )
        step = (high - low + 2 * GRID_PADDING) / (points - 1)
        axes += [
            (low - GRID_PADDING).alias(f"{name}_start"),
            step.alias(f"{name}_step"),
        ]
    scaler_cols = scaler_columns(features)
    return join_on_group_keys(ranges, scaler.select(*by, *scaler_cols), by).select(
        *by, *scaler_cols, *axes
    )


def grid_points(
    axes: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    points: int = StudySettings.grid_points,
) -> DataFrame:
    """Generate one row per grid point, with each feature's `<feature>_index`, `<feature>_z` and unscaled value."""
    lines = explode_large_range(axes, "_line", 0, points ** (len(features) - 1) - 1)
    line_indices = {
        f"{name}_index": F.expr(f"int(_line div {points**i} % {points})")
        for i, name in enumerate(features[1:])
    }
    return _with_grid_coordinates(
        explode_range(
            lines.withColumns(line_indices), f"{features[0]}_index", 0, points - 1
        ),
        features,
        by,
    )


def logistic_runs(
    axes: DataFrame,
    features: Sequence[str],
    model: DataFrame,
    by: Sequence[str] = (),
    points: int = StudySettings.grid_points,
) -> DataFrame:
    """Run-length encode a logistic model's `prediction` on a two-feature grid, along the first feature.

    Each run lies on the grid line `<second feature>_index` and spans `first_index` to `last_index`. The prediction
    changes at most once per line, where the log odds cross zero. The two points around the crossing are scored to
    verify it, with a fallback to binary search if floating-point error has shifted it.
    """
    x_feature, y_feature = features
    lines = explode_range(
        join_model(axes, model.select(*by, *fitted_columns(features)), by),
        f"{y_feature}_index",
        0,
        points - 1,
    )

    def features_at(index: Column) -> dict[str, Column]:
        return {
            x_feature: _unscaled_grid_value(x_feature, index),
            y_feature: F.col("_across"),
        }

    def predict_at(index: Column) -> Column:
        return (predict_probability(features_at(index)) > 0.5).cast("int")

    def matches_first_prediction(index: Column) -> Column:
        return predict_at(index) == F.col("_opening")

    first_log_odds, last_log_odds = (
        predict_log_odds(features_at(F.lit(index))) for index in (0, points - 1)
    )
    crossing = F.col("_crossing")
    estimate = F.col("_guess")
    is_boundary = matches_first_prediction(estimate - 1) & (
        (estimate == points) | ~matches_first_prediction(estimate)
    )
    boundaries = (
        lines.withColumn(
            "_across", _unscaled_grid_value(y_feature, F.col(f"{y_feature}_index"))
        )
        .withColumns(
            {
                "_opening": predict_at(F.lit(0)),
                "_crossing": F.try_divide(
                    first_log_odds, first_log_odds - last_log_odds
                )
                * (points - 1),
            }
        )
        .withColumn(
            "_guess",
            F.when((crossing > 0) & (crossing < points), F.ceil(crossing)).otherwise(
                points
            ),
        )
        .withColumn(
            "_turn",
            F.when(is_boundary, estimate.cast("int")).otherwise(
                _bisect_prefix_length(matches_first_prediction, points)
            ),
        )
    )
    first_prediction = F.col("_opening")
    boundary = F.col("_turn")
    runs = F.stack(
        F.lit(2),
        F.lit(0),
        boundary - 1,
        first_prediction,
        boundary,
        F.lit(points - 1),
        1 - first_prediction,
    )
    return boundaries.select(
        *by, f"{y_feature}_index", runs.alias(*_RUN_COLUMNS)
    ).filter("first_index <= last_index")


def tree_runs(
    axes: DataFrame,
    features: Sequence[str],
    tree: DataFrame,
    by: Sequence[str] = (),
    points: int = StudySettings.grid_points,
) -> DataFrame:
    """Like `logistic_runs`, for a decision tree: each leaf yields one run per grid line crossing its bounding box."""
    x_feature, y_feature = features

    def index_bounds(name: str) -> tuple[Column, Column]:
        first_index = _bisect_prefix_length(
            lambda index: _unscaled_grid_value(name, index) <= F.col(f"{name}_above"),
            points,
        )
        upper_bound = F.coalesce(f"{name}_up_to", F.lit(math.inf))
        return (
            first_index,
            _bisect_prefix_length(
                lambda index: _unscaled_grid_value(name, index) <= upper_bound, points
            )
            - 1,
        )

    bound_cols = dict(
        zip(
            ("first_index", "last_index", "_first_line", "_last_line"),
            (*index_bounds(x_feature), *index_bounds(y_feature)),
        )
    )
    leaf_boxes = join_model(get_leaf_bounds(tree, features, by), axes, by).withColumns(
        bound_cols
    )
    non_empty_boxes = leaf_boxes.filter(
        "first_index <= last_index AND _first_line <= _last_line"
    )
    runs = explode_range(
        non_empty_boxes, f"{y_feature}_index", F.col("_first_line"), F.col("_last_line")
    )
    return runs.select(*by, f"{y_feature}_index", *_RUN_COLUMNS)


def expand_runs(
    runs: DataFrame, axes: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Expand the output of `logistic_runs` or `tree_runs` into `grid_points`, each with its `prediction`."""
    points = explode_range(
        join_model(runs, axes, by),
        f"{features[0]}_index",
        F.col("first_index"),
        F.col("last_index"),
    )
    return _with_grid_coordinates(points, features, [*by, "prediction"])


def _with_grid_coordinates(
    indexed: DataFrame, features: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    indices = {name: F.col(f"{name}_index") for name in features}
    scaled_values = (
        _scaled_grid_value(name, index).alias(f"{name}_z")
        for name, index in indices.items()
    )
    unscaled_values = (
        _unscaled_grid_value(name, index).alias(name) for name, index in indices.items()
    )
    return indexed.select(
        *passthrough_cols, *indices.values(), *scaled_values, *unscaled_values
    )


def _scaled_grid_value(name: str, index: Column) -> Column:
    return F.col(f"{name}_start") + F.col(f"{name}_step") * index


def _unscaled_grid_value(name: str, index: Column) -> Column:
    return _scaled_grid_value(name, index) * F.col(f"{name}_scale") + F.col(
        f"{name}_mean"
    )


def _bisect_prefix_length(predicate: Callable[[Column], Column], points: int) -> Column:
    """Count the leading indices that satisfy `predicate` by binary search. Once false, it must stay false."""
    steps = F.lit([2**power for power in reversed(range(points.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            (count + step <= points) & predicate(count + step - 1), count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
