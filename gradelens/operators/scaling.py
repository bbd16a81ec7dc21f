"""Feature standardization using the mean and population standard deviation.

MLlib's `StandardScaler` divides by the sample standard deviation and cannot fit one scaler per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import finite_or_null, weighted_mean, weighted_variance
from gradelens.operators.preparation import filter_complete_rows
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import join_model


def scaled_names(features: Sequence[str]) -> list[str]:
    """Return the column names of the standardized features."""
    return [f"{name}_z" for name in features]


def scaler_columns(features: Sequence[str]) -> list[str]:
    return [f"{name}_{suffix}" for name in features for suffix in ("mean", "scale")]


def scaler_aggregates(
    features: Sequence[str], weight: Column | None = None
) -> list[Column]:
    """Build the `<feature>_mean` and `<feature>_scale` aggregates, optionally weighting rows by `weight`.

    A constant feature gets scale 1, so it scales to 0. If the standard deviation is not representable as a double,
    half the range is used instead. This keeps scaled values finite, so one extreme value cannot fail the models of
    other groups.
    """
    aggregates = []
    for name in features:
        average = F.avg(name) if weight is None else weighted_mean(name, weight)
        stddev = (
            F.stddev_pop(name)
            if weight is None
            else F.sqrt(weighted_variance(name, weight))
        )
        half_range = F.max(name) / 2 - F.min(name) / 2
        has_valid_stddev = (half_range > 0) & (finite_or_null(stddev) > 0)
        mean = F.when(has_valid_stddev, average).otherwise(F.min(name) + half_range)
        scale = (
            F.when(has_valid_stddev, stddev)
            .when(half_range > 0, half_range)
            .otherwise(1.0)
        )
        aggregates += [mean.alias(f"{name}_mean"), scale.alias(f"{name}_scale")]
    return aggregates


def fit_scaler(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit one scaler per group on the rows where all features are finite; `n` is the count of those rows."""
    grouped = filter_complete_rows(df, features).groupBy(*by)
    return keep(grouped.agg(F.count("*").alias("n"), *scaler_aggregates(features)), by)


def scale_feature(name: str, value: Column | None = None) -> Column:
    """Standardize a feature, or `value` using that feature's scaler. Requires the scaler columns."""
    return F.try_divide(
        finite_or_null(name if value is None else value) - F.col(f"{name}_mean"),
        F.col(f"{name}_scale"),
    )


def unscale_feature(name: str) -> Column:
    """Convert `<feature>_z` back to its original units. Requires the scaler columns."""
    return F.col(f"{name}_z") * F.col(f"{name}_scale") + F.col(f"{name}_mean")


def standardize(
    df: DataFrame, features: Sequence[str], scaler: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `<feature>_z`, which is null where the value is missing or the group has no scaler."""
    return _apply_scaler(
        df,
        features,
        scaler,
        by,
        {f"{name}_z": scale_feature(name) for name in features},
    )


def inverse_standardize(
    df: DataFrame, features: Sequence[str], scaler: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Restore each feature to its original units from `<feature>_z` using the given scaler."""
    return _apply_scaler(
        df, features, scaler, by, {name: unscale_feature(name) for name in features}
    )


def standardize_complete_rows(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit a scaler on the complete rows and return those rows standardized."""
    return standardize(
        filter_complete_rows(df, features), features, fit_scaler(df, features, by), by
    )


def _apply_scaler(
    df: DataFrame,
    features: Sequence[str],
    scaler: DataFrame,
    by: Sequence[str],
    columns: dict[str, Column],
) -> DataFrame:
    scaler_cols = scaler_columns(features)
    return (
        join_model(df, scaler.select(*by, *scaler_cols), by, "left")
        .withColumns(columns)
        .drop(*scaler_cols)
    )
