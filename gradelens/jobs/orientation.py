"""Suggest majors, backtest the model by school year and flag students for class council review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import EPSILON, finite_or_null
from gradelens.operators.logistic import fit_logistic, predict_logistic
from gradelens.operators.outliers import fit_z_limits
from gradelens.operators.preparation import all_finite
from gradelens.operators.regression import fit_line, residual_threshold
from gradelens.operators.sampling import build_expanding_folds
from gradelens.operators.tree import get_leaf_bounds
from gradelens.plans.lineage import cached
from gradelens.plans.lookup import join_model, join_on_group_keys
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MAJOR,
    MEASURES,
    SCHOOL_YEAR,
    SCIENTIFIC,
    labelled,
    major_name,
    rule_prediction,
)
from gradelens.settings import OrientationRule, StudySettings
from gradelens.sources.json_files import export_json, read_json

WEIGHT_COLUMN_ALIASES = {f"{GRADE}_weight": "grade_weight"}


def train_model(students: DataFrame, folder: str) -> None:
    """Fit a logistic regression on all labelled students and save it with its scaler, overwriting any existing model."""
    export_json(fit_logistic(labelled(students), MEASURES), folder)


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model most recently saved to `folder` by `train_model`."""
    return read_json(spark, folder)


def suggest_majors(students: DataFrame, model: DataFrame) -> DataFrame:
    """Add the scientific major's `probability` and the `suggested_major`; both are null if either feature is missing.

    `students` may be a streaming DataFrame.
    """
    scored_df = predict_logistic(students, MEASURES, model)
    return scored_df.withColumn(
        "suggested_major", major_name(F.col("prediction") == 1)
    ).drop("prediction")


def extract_leaf_rules(tree: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one human-readable `rule` per leaf, such as 'average_grade > 9.5 and attendance <= 90.0'.

    Repeated splits on a feature are merged into a lower and an upper bound, which are also returned as columns.
    A tree with no splits yields the single rule 'everyone'.
    """
    operators = {"above": ">", "up_to": "<="}
    bound_prefixes = {
        f"{name}_{suffix}": f"{name} {operator} "
        for name in MEASURES
        for suffix, operator in operators.items()
    }
    rule_text = F.concat_ws(
        " and ",
        *(
            F.concat(F.lit(prefix), F.col(bound_col))
            for bound_col, prefix in bound_prefixes.items()
        ),
    )
    return get_leaf_bounds(tree, MEASURES, by).select(
        *by,
        F.col("node_id").alias("leaf_id"),
        F.when(rule_text == "", "everyone").otherwise(rule_text).alias("rule"),
        *bound_prefixes,
        F.col("n_samples").alias("n_students"),
        (F.col("n_positive") / F.col("n_samples")).alias("scientific_share"),
        major_name(F.col("prediction") == 1).alias("suggested_major"),
    )


def backtest_by_year(students: DataFrame) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year with a model trained on all earlier years.

    All folds share each training pass: rows are cached once and expanded to all later years during aggregation.
    """
    by = [SCHOOL_YEAR]
    labelled_df = labelled(students).select(*by, *MEASURES, "label")
    with cached(labelled_df):
        fold_models = fit_logistic(
            build_expanding_folds(labelled_df, SCHOOL_YEAR),
            MEASURES,
            by=by,
            cache=False,
        )
    valid_models = fold_models.filter(F.col("intercept").isNotNull())
    metrics = (
        predict_logistic(labelled_df, MEASURES, valid_models, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_test"),
            F.avg("probability").alias("mean_probability"),
            F.avg("label").alias("positive_share"),
            F.avg((F.col("prediction") == F.col("label")).cast("int")).alias(
                "accuracy"
            ),
        )
    )
    return join_on_group_keys(
        valid_models.withColumnsRenamed({"n": "n_train", **WEIGHT_COLUMN_ALIASES}),
        metrics,
        by,
    )


def flag_pupils_for_review(
    students: DataFrame,
    settings: StudySettings = StudySettings(),
    rule: OrientationRule = OrientationRule(),
) -> DataFrame:
    """Return students flagged as `grade_outlier`, `off_trend` or `major_mismatch`, with the flag count in `n_signals`.

    A flag defaults to false when it cannot be computed.
    """
    grade_stats = fit_z_limits(students, GRADE).select("mean", "std_dev")
    linear_model = fit_line(students, ATTENDANCE, GRADE).select(
        "slope", "intercept", "rmse"
    )
    z_score = F.try_divide(finite_or_null(GRADE) - F.col("mean"), F.col("std_dev"))
    residual = finite_or_null(GRADE) - (
        F.col("intercept") + F.col("slope") * finite_or_null(ATTENDANCE)
    )
    conditions = {
        "grade_outlier": F.abs(z_score) > settings.zscore_threshold,
        "off_trend": F.abs(residual)
        > residual_threshold(settings.residual_threshold_sigma) + EPSILON,
        "major_mismatch": all_finite(MEASURES)
        & ((F.col(MAJOR) == SCIENTIFIC) != (rule_prediction(rule) == 1)),
    }
    flag_columns = (
        condition.eqNullSafe(True).alias(name) for name, condition in conditions.items()
    )
    flagged_df = join_model(
        students, join_on_group_keys(grade_stats, linear_model, []), []
    ).select(*students.columns, *flag_columns)
    flag_counts_df = flagged_df.withColumn(
        "n_signals", sum(F.col(name).cast("int") for name in conditions)
    )
    return flag_counts_df.filter(F.col("n_signals") > 0)
