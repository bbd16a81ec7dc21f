"""Queries that predict each student's major and evaluate the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.jobs import orientation
from gradelens.jobs.classification import (
    METRICS,
    ModelComparison,
    error_analysis_columns,
    list_misclassified_pupils,
    with_classification_metrics,
)
from gradelens.operators import evaluation
from gradelens.operators.logistic import fit_logistic, predict_logistic
from gradelens.operators.sampling import (
    filter_test_rows,
    split_by_latest_period,
    filter_train_rows,
)
from gradelens.operators.tree import fit_decision_tree, predict_tree
from gradelens.plans.lineage import new_staging_path
from gradelens.pupils import (
    GRADE,
    MEASURES,
    NEWCOMER_ID,
    SCHOOL_ID,
    SCHOOL_YEAR,
    STUDENT_ID,
    deduplicate_newcomers,
    labelled,
    with_rule_prediction,
)
from gradelens.sources.tables import read_table


def logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the latest year's students with a logistic regression trained on earlier years."""
    students = _split_by_year(spark, sf_dir)
    predictions = predict_logistic(
        filter_test_rows(students),
        MEASURES,
        fit_logistic(filter_train_rows(students), MEASURES),
    )
    return predictions.filter(F.col("probability").isNotNull()).select(
        STUDENT_ID, "label", "probability", "prediction"
    )


def decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's leaf and prediction from a decision tree trained with the latest year held out."""
    students = _split_by_year(spark, sf_dir)
    predictions = predict_tree(
        students, MEASURES, fit_decision_tree(filter_train_rows(students), MEASURES)
    )
    return predictions.select(STUDENT_ID, "split", "label", "leaf_id", "prediction")


def tree_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nodes of a decision tree trained on all labelled students, with thresholds in original units."""
    return fit_decision_tree(labelled(read_table(spark, sf_dir, "students")), MEASURES)


def tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each leaf from `tree_nodes` as a readable rule with its feature bounds and predicted major."""
    return orientation.extract_leaf_rules(tree_nodes(spark, sf_dir))


def decision_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logistic regression predictions over a 300 x 300 grid of grade and attendance values."""
    students = labelled(read_table(spark, sf_dir, "students"))
    model = fit_logistic(students, MEASURES).filter(F.col("intercept").isNotNull())
    axes = evaluation.grid_axes(
        students.agg(*evaluation.feature_range_aggregates(MEASURES)), MEASURES, model
    )
    predictions = predict_logistic(
        evaluation.grid_points(axes, MEASURES), MEASURES, model
    ).drop(*MEASURES)
    return predictions.withColumnsRenamed(
        {f"{GRADE}_index": "grade_index", f"{GRADE}_z": "grade_z"}
    )


def select_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the test accuracy of the logistic regression and the decision tree, and flag the selected model."""
    scores = ModelComparison.fit(read_table(spark, sf_dir, "students")).scores()
    return scores.select(
        "model_name", F.col("n").alias("n_test"), "accuracy", "selected"
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix of the rule-based predictions against the majors assigned by the council."""
    return evaluation.confusion_matrix(
        with_rule_prediction(read_table(spark, sf_dir, "students"))
    )


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the accuracy, precision, recall and F1 of the rule-based predictions."""
    return with_classification_metrics(confusion_matrix(spark, sf_dir)).select(
        "n", *evaluation.CONFUSION_OUTCOMES, *METRICS
    )


def error_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error rate of the rule-based predictions and the major they are biased towards."""
    return with_classification_metrics(confusion_matrix(spark, sf_dir)).select(
        *error_analysis_columns()
    )


def misclassified_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students whose rule-based prediction differs from the major assigned by the council."""
    return list_misclassified_pupils(
        with_rule_prediction(read_table(spark, sf_dir, "students"))
    )


def newcomer_orientation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a major for each newcomer using a saved model trained on all existing students."""
    model_dir = new_staging_path(spark, "orientation-model")
    orientation.train_model(read_table(spark, sf_dir, "students"), model_dir)
    newcomers = deduplicate_newcomers(read_table(spark, sf_dir, "newcomers"), *MEASURES)
    suggestions = orientation.suggest_majors(
        newcomers, orientation.load_model(spark, model_dir)
    )
    return suggestions.select(NEWCOMER_ID, "probability", "suggested_major")


def yearly_model_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest logistic regression on each school year, training on all earlier years."""
    backtest_results = orientation.backtest_by_year(
        read_table(spark, sf_dir, "students")
    )
    weight_cols = ("grade_weight", "attendance_weight")
    return backtest_results.select(
        SCHOOL_YEAR,
        "n_train",
        "n_test",
        *weight_cols,
        "mean_probability",
        "positive_share",
        "accuracy",
    )


def student_review_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students with an outlier grade, a large regression residual, or a major the rule does not predict."""
    flagged_students = orientation.flag_pupils_for_review(
        read_table(spark, sf_dir, "students")
    )
    return flagged_students.select(
        STUDENT_ID,
        SCHOOL_ID,
        "grade_outlier",
        "off_trend",
        "major_mismatch",
        "n_signals",
    )


def _split_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return split_by_latest_period(
        labelled(read_table(spark, sf_dir, "students")), SCHOOL_YEAR
    )
