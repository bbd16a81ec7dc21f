"""Binary logistic regression with L2 regularization, on standardized features.

The fit minimizes the summed log loss plus half the sum of squared weights; the intercept is not penalized.
With few features, Newton's method converges in about five passes and fits one model per group in those
same passes, which MLlib's estimator cannot do.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelens.kernels.newton import (
    DerivativesFn,
    make_derivatives_fn,
    minimize_log_loss,
)
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.sampling import class_count_aggregates
from gradelens.operators.scaling import (
    scale_feature,
    scaled_names,
    scaler_aggregates,
    scaler_columns,
)
from gradelens.plans.groups import solve_groups, union_all
from gradelens.plans.limits import get_hot_group_threshold
from gradelens.plans.lineage import cached, keep, create_local_df
from gradelens.plans.lookup import join_model, join_on_group_keys

# Maximum number of hot groups fitted per batch; limits the size of the coefficient array sent to each task.
_GROUPS_PER_PASS = 5000


def weight_columns(features: Sequence[str]) -> list[str]:
    return [f"{name}_weight" for name in features]


def fitted_columns(features: Sequence[str]) -> list[str]:
    return ["intercept", *weight_columns(features), "objective"]


def fitted_schema_ddl(features: Sequence[str]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in fitted_columns(features))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    by: Sequence[str] = (),
    cache: bool = True,
) -> DataFrame:
    """Fit one model per group on the complete rows that have a 0/1 label.

    Each model has `n`, `n_positive`, the scaler columns, `intercept`, each `<feature>_weight` in standardized
    units, and the minimized `objective`. The fitted columns are null unless both classes are present. Disable
    `cache` when recomputing `df` on each pass is cheaper than persisting it.
    """
    train_df = filter_complete_rows(df, features).filter(F.col(label).isNotNull())
    train_df = train_df.select(*by, *features, F.col(label).cast("int").alias("label"))
    n, n_positive = F.col("n"), F.col("n_positive")
    group_stats = keep(
        train_df.groupBy(*by).agg(
            *class_count_aggregates(), *scaler_aggregates(features)
        ),
        by,
    )

    trainable_groups = group_stats.filter((n_positive > 0) & (n_positive < n))
    is_hot = n > get_hot_group_threshold(df.sparkSession) if by else F.lit(True)
    hot_groups = trainable_groups.filter(is_hot)
    ordinary_groups = trainable_groups.filter(~is_hot)
    fits = [
        create_local_df(
            df.sparkSession, [], _build_fit_schema(group_stats, features, by)
        )
    ]
    fits += [
        _fit_distributed(train_df, features, batch, group_stats, by, cache)
        for batch in _iter_group_batches(hot_groups, by)
    ]
    if not ordinary_groups.isEmpty():
        fits.append(_fit_in_tasks(train_df, features, ordinary_groups, by))
    return keep(join_on_group_keys(group_stats, union_all(fits), by, "left"), by)


def predict_logistic(
    df: DataFrame, features: Sequence[str], model: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the `probability` of label 1 and the 0/1 `prediction`; null if a feature or fitted model is missing."""
    model_columns = [*scaler_columns(features), "intercept", *weight_columns(features)]
    probability = predict_probability({name: F.col(name) for name in features})
    scored_df = join_model(
        df, model.select(*by, *model_columns), by, "left"
    ).withColumn("probability", probability)
    return scored_df.withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    ).drop(*model_columns)


def predict_probability(feature_values: Mapping[str, Column]) -> Column:
    """Return the probability of label 1 for the given feature values. Requires the model columns on the row."""
    return _sigmoid(predict_log_odds(feature_values))


def predict_log_odds(feature_values: Mapping[str, Column]) -> Column:
    """Return the log odds used by `predict_probability`, which are linear in each feature value."""
    terms = (
        F.col(f"{name}_weight") * scale_feature(name, value)
        for name, value in feature_values.items()
    )
    return sum(terms, F.col("intercept"))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _build_fit_schema(
    group_stats: DataFrame, features: Sequence[str], by: Sequence[str]
) -> StructType:
    return StructType(
        [
            *(group_stats.schema[key] for key in by),
            *StructType.fromDDL(fitted_schema_ddl(features)),
        ]
    )


def _iter_group_batches(
    group_stats: DataFrame, by: Sequence[str]
) -> Iterator[list[Row]]:
    sorted_groups = group_stats.orderBy(*by) if by else group_stats
    for offset in count(step=_GROUPS_PER_PASS):
        batch = sorted_groups.offset(offset).take(_GROUPS_PER_PASS)
        if batch:
            yield batch
        if len(batch) < _GROUPS_PER_PASS:
            return


def _standardize_groups(
    df: DataFrame, features: Sequence[str], group_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the rows of the given groups, with features standardized by each group's scaler."""
    return join_model(df, group_stats, by).withColumns(
        {f"{name}_z": scale_feature(name) for name in features}
    )


def _fit_in_tasks(
    df: DataFrame, features: Sequence[str], group_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Fit groups that are each small enough for a single task, using one shuffle."""
    input_columns = scaled_names(features)
    output_columns = fitted_columns(features)

    def fit_group(group: dict[str, np.ndarray]) -> list[dict]:
        derivatives_fn = make_derivatives_fn(
            np.column_stack([group[name] for name in input_columns]), group["label"]
        )
        coefficients, objective = minimize_log_loss(
            derivatives_fn, 1, len(input_columns) + 1
        )
        return [dict(zip(output_columns, [*coefficients[0], objective[0]]))]

    scaled_df = _standardize_groups(df, features, group_stats, by).select(
        *by, *input_columns, "label"
    )
    return solve_groups(scaled_df, by, fit_group, fitted_schema_ddl(features))


def _fit_distributed(
    df: DataFrame,
    features: Sequence[str],
    batch: Sequence[Row],
    group_stats: DataFrame,
    by: Sequence[str],
    cache: bool,
) -> DataFrame:
    """Fit groups of any size without shuffling their rows. Each Newton step is one aggregation."""
    spark = df.sparkSession
    input_columns = scaled_names(features)
    indexed_groups = [
        group.asDict() | {"slot": slot} for slot, group in enumerate(batch)
    ]
    batch_df = create_local_df(
        spark,
        indexed_groups,
        StructType(list(group_stats.schema)).add("slot", "integer"),
    )
    scaled_df = _standardize_groups(df, features, batch_df, by).select(
        "slot", *input_columns, "label"
    )
    with cached(scaled_df) if cache else nullcontext():
        coefficients, objectives = minimize_log_loss(
            _make_derivatives_fn(scaled_df, input_columns),
            len(batch),
            len(input_columns) + 1,
        )
    results = np.column_stack([coefficients, objectives])
    fits = [
        group | dict(zip(fitted_columns(features), result))
        for group, result in zip(indexed_groups, results)
    ]
    return create_local_df(spark, fits, _build_fit_schema(group_stats, features, by))


def _make_derivatives_fn(
    scaled_df: DataFrame, input_columns: Sequence[str]
) -> DerivativesFn:
    design = [F.lit(1.0), *map(F.col, input_columns)]
    n_params = len(design)
    margin = F.col("margin")
    p = F.col("p")
    label = F.col("label")
    linear_predictor = sum(
        F.col("coefficients")[F.col("slot") * n_params + index] * term
        for index, term in enumerate(design)
    )
    loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    gradient = [(p - label) * term for term in design]
    upper_rows, upper_columns = np.triu_indices(n_params)
    hessian_terms = [
        p * (1 - p) * design[row] * design[column]
        for row, column in zip(upper_rows, upper_columns)
    ]
    aggregates = [F.sum(term) for term in (loss, *gradient, *hessian_terms)]

    def compute_derivatives(
        coefficients: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scored_df = scaled_df.withColumn(
            "coefficients", F.lit(coefficients.ravel())
        ).withColumn("margin", linear_predictor)
        totals_df = (
            scored_df.withColumn("p", _sigmoid(margin)).groupBy("slot").agg(*aggregates)
        )
        totals = np.array(sorted(totals_df.collect()))[:, 1:]
        hessian = np.empty((len(totals), n_params, n_params))
        hessian[:, upper_rows, upper_columns] = hessian[
            :, upper_columns, upper_rows
        ] = totals[:, 1 + n_params :]
        return totals[:, 0], totals[:, 1 : 1 + n_params], hessian

    return compute_derivatives
