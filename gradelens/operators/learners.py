"""Joint training of the logistic regression and the decision tree from one table of weighted points.

Low-precision measurements have bounded cardinality regardless of row count, so a large group has far fewer
distinct points than rows. Both learners share each pass over those points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.kernels.fitting import FitCoroutine, run_fit, combine_fits
from gradelens.kernels.newton import fit_from_aggregates
from gradelens.operators.logistic import fitted_columns, fitted_schema_ddl
from gradelens.operators.scaling import scaled_names, scaler_aggregates, standardize
from gradelens.operators.tree import NODE_SCHEMA, TreeLearner, describe_nodes
from gradelens.plans.groups import apply_by_group_size, solve_groups
from gradelens.plans.limits import get_hot_group_threshold
from gradelens.plans.lineage import keep, stage
from gradelens.plans.lookup import join_on_group_keys
from gradelens.plans.passes import ColumnArrays, GroupFit, fit_iteratively
from gradelens.settings import StudySettings


def build_weighted_points(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Stage the given columns with a `weight`, the number of rows that each point represents.

    Only hot groups are deduplicated. Ordinary groups have too few duplicates to justify a shuffle.
    """
    points = apply_by_group_size(
        df.select(*by, *columns),
        by,
        ordinary=lambda ordinary_df: ordinary_df.withColumn(
            "weight", F.lit(1).cast("bigint")
        ),
        hot=lambda hot_df: hot_df.groupBy(*by, *columns).agg(
            F.count("*").alias("weight")
        ),
    )
    return stage(points)


def fit_logistic_and_tree(
    points: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_depth: int = StudySettings.tree_depth,
) -> tuple[DataFrame, DataFrame]:
    """Fit both models on the output of `build_weighted_points`, which must have finite features and a `label`.

    The results match `fit_logistic` and `fit_decision_tree` on the original rows. An ordinary group fits both
    models in a single task. For a hot group, each pass computes one Newton step and one tree level.
    """
    tree_learner = TreeLearner(
        tuple(features), max_depth, get_hot_group_threshold(points.sparkSession)
    )
    input_cols = scaled_names(features)
    output_cols = fitted_columns(features)

    def to_training_arrays(
        rows: ColumnArrays,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.column_stack([rows[name] for name in input_cols]),
            rows["label"],
            rows["weight"],
        )

    def train_logistic() -> FitCoroutine:
        return dict(
            zip(
                output_cols,
                (yield from fit_from_aggregates(to_training_arrays, len(input_cols))),
            )
        )

    def fit_in_memory(group: ColumnArrays) -> list[dict]:
        return [
            run_fit(train_logistic(), lambda request: request.ask(group))
            | {"nodes": tree_learner.in_memory(group)}
        ]

    def fit_distributed(n_groups: int) -> GroupFit:
        results = yield from combine_fits(
            {"logistic": train_logistic(), "tree": tree_learner.by_passes(n_groups)}
        )
        return [results["logistic"] | {"nodes": results["tree"]}]

    weight = F.col("weight")
    count_aggregates = F.sum(weight).alias("n"), F.sum(weight * F.col("label")).alias(
        "n_positive"
    )
    group_stats = points.groupBy(*by).agg(
        *count_aggregates, *scaler_aggregates(features, weight)
    )
    group_stats = keep(group_stats.fillna(0, ["n", "n_positive"]), by)
    schema = f"{fitted_schema_ddl(features)}, nodes ARRAY<STRUCT<{NODE_SCHEMA}>>"
    fits = apply_by_group_size(
        standardize(
            points.select(*by, *features, "label", "weight"), features, group_stats, by
        ),
        by,
        ordinary=lambda ordinary_df: keep(
            solve_groups(ordinary_df, by, fit_in_memory, schema), by
        ),
        hot=lambda hot_df: fit_iteratively(hot_df, by, fit_distributed, schema),
    )
    logistic_models = keep(
        join_on_group_keys(group_stats, fits.drop("nodes"), by, "left"), by
    )
    return logistic_models, keep(
        describe_nodes(fits.select(*by, F.inline("nodes")), by), by
    )
