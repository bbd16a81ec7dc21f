"""Train and evaluate classifiers that predict a student's major from grade and attendance.

The best model is selected and evaluated on the same test set, so its accuracy is slightly optimistic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.census import CLASSES, GroupStatistics
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators.evaluation import (
    CONFUSION_OUTCOMES,
    confusion_matrix,
    expand_runs,
    grid_axes,
    logistic_runs,
    filter_misclassified,
    select_model,
    tree_runs,
    with_error_analysis,
    with_metrics,
)
from gradelens.operators.learners import fit_logistic_and_tree, build_weighted_points
from gradelens.operators.logistic import predict_logistic
from gradelens.operators.sampling import (
    filter_test_rows,
    compute_test_count,
    stratified_split,
    filter_train_rows,
)
from gradelens.operators.scaling import standardize
from gradelens.operators.tree import predict_tree
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import join_model, join_on_group_keys, colocate_groups
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    LITERARY,
    MEASURES,
    SCIENTIFIC,
    STUDENT_ID,
    labelled,
)
from gradelens.sources.reports import Report, new_report

# Candidate models, in tie-break order for equal accuracy.
LOGISTIC_MODEL_NAME = "Logistic Regression"
TREE_MODEL_NAME = "Decision Tree"

METRIC_ALIASES = {
    "precision": "precision_scientific",
    "recall": "recall_scientific",
    "f1": "f1_scientific",
}
METRICS = ("accuracy", *METRIC_ALIASES.values())

_MIN_CLASS_SIZE = 2


@dataclass(frozen=True)
class ModelComparison:
    """The fitted logistic regression and decision tree for each group, along with their input data.

    `pupils` holds the students with their train/test split, and `points` holds their `build_weighted_points` output.
    `sizes` holds the class counts and feature ranges, including for groups that are too small to fit.
    """

    sizes: DataFrame
    pupils: DataFrame
    points: DataFrame
    logistic: DataFrame
    tree: DataFrame
    by: Sequence[str]

    @classmethod
    def fit(
        cls,
        students: DataFrame,
        scope: AnalysisScope = AnalysisScope(),
        census: GroupStatistics | None = None,
    ) -> ModelComparison:
        """Fit both models on a stratified training split. Each group needs at least two students per class.

        After the split is determined, the students are scanned once. Training and evaluation use only the weighted points.
        """
        census = census or GroupStatistics(students, scope, [CLASSES])
        by, settings = census.scope.by, scope.settings
        labelled_df = labelled(census.pupils).select(
            *by, STUDENT_ID, *MEASURES, "label"
        )
        class_sizes = census.classes().withColumns(
            {
                "n_negative": F.col("n") - F.col("n_positive"),
                "n_test": compute_test_count(F.col("n"), settings.test_size),
            }
        )
        eligible_groups = class_sizes.filter(
            F.least("n_positive", "n_negative") >= _MIN_CLASS_SIZE
        ).select(*by, "n", "n_positive")
        eligible_df = join_model(
            labelled_df,
            eligible_groups,
            by,
            sizes=eligible_groups.withColumnRenamed("n", "count"),
        )
        split_df = stratified_split(
            eligible_df,
            STUDENT_ID,
            "label",
            by,
            settings.test_size,
            settings.seed,
            eligible_groups,
        )
        students_with_split = split_df.select(*labelled_df.columns, "split")

        points = build_weighted_points(
            students_with_split, [*MEASURES, "label", "split"], by
        )
        logistic, tree = fit_logistic_and_tree(
            filter_train_rows(points), MEASURES, by, settings.tree_depth
        )
        return cls(class_sizes, students_with_split, points, logistic, tree, by)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the logistic `probability`, the tree's `leaf_id`, and a prediction column named after each model."""
        scored_df = predict_logistic(
            df, MEASURES, self.logistic, self.by
        ).withColumnRenamed("prediction", LOGISTIC_MODEL_NAME)
        return predict_tree(scored_df, MEASURES, self.tree, self.by).withColumnRenamed(
            "prediction", TREE_MODEL_NAME
        )

    def scores(self) -> DataFrame:
        """Return each model's test confusion matrix, metrics and error analysis, flagging the best as `selected`."""
        predictions = self.predict(filter_test_rows(self.points))
        unpivoted_df = predictions.unpivot(
            [*self.by, "label", "weight"],
            [LOGISTIC_MODEL_NAME, TREE_MODEL_NAME],
            "model_name",
            "prediction",
        )
        confusion_df = colocate_groups(
            confusion_matrix(
                unpivoted_df, [*self.by, "model_name"], weight=F.col("weight")
            ),
            self.by,
        )
        return keep(
            select_model(
                with_classification_metrics(confusion_df),
                [LOGISTIC_MODEL_NAME, TREE_MODEL_NAME],
                self.by,
            ),
            self.by,
        )

    def winning_runs(self, axes: DataFrame, grid_points: int) -> DataFrame:
        """Return the grid predictions of each group's `selected_model`, run-length encoded along the grade axis."""
        logistic_axes, tree_axes = (
            axes.filter(F.col("selected_model") == name)
            for name in (LOGISTIC_MODEL_NAME, TREE_MODEL_NAME)
        )
        runs = logistic_runs(
            logistic_axes, MEASURES, self.logistic, self.by, grid_points
        )
        return runs.unionByName(
            tree_runs(tree_axes, MEASURES, self.tree, self.by, grid_points)
        )


def run_classification(
    students: DataFrame,
    folder: str,
    scope: AnalysisScope = AnalysisScope(),
    census: GroupStatistics | None = None,
) -> Report:
    """Write the classification report with tables `logistic_model`, `tree_nodes`, `pupils` and the selected model's `errors`.

    `pupils` holds all training and test rows, scored and standardized to the scale of the decision boundary plot.
    The plot's grid is stored in `grid_axes` and `decision_runs`; see `read_decision_grid`.
    """
    comparison = ModelComparison.fit(students, scope, census)
    by = comparison.by
    grid_points = scope.settings.grid_points
    scores = comparison.scores()
    predictions = comparison.predict(comparison.pupils)
    selected_models = scores.filter("selected").select(
        *by, F.col("model_name").alias("selected_model")
    )
    prediction = F.when(
        F.col("selected_model") == TREE_MODEL_NAME, F.col(TREE_MODEL_NAME)
    ).otherwise(F.col(LOGISTIC_MODEL_NAME))
    scored_df = (
        join_model(predictions, selected_models, by)
        .withColumn("prediction", prediction)
        .drop(LOGISTIC_MODEL_NAME, TREE_MODEL_NAME)
    )
    axes = keep(
        join_on_group_keys(
            grid_axes(comparison.sizes, MEASURES, comparison.logistic, by, grid_points),
            selected_models,
            by,
        ),
        by,
    )

    with new_report(students.sparkSession, folder) as report:
        report.write_tables(
            {
                "logistic_model": comparison.logistic,
                "tree_nodes": comparison.tree,
                "pupils": lambda: standardize(
                    scored_df, MEASURES, comparison.logistic, by
                ),
                "grid_axes": axes,
                "decision_runs": lambda: comparison.winning_runs(axes, grid_points),
            }
        )
        report.write_tables(
            {
                "errors": list_misclassified_pupils(
                    filter_test_rows(report.table("pupils")), *by
                )
            }
        )
        class_sizes = comparison.sizes.select(*by, "n_positive", "n_negative", "n_test")
        report.write_summary(
            join_on_group_keys(class_sizes, _build_summary(scores, by), by, "left")
        )
    return report


def read_decision_grid(report: Report, by: Sequence[str] = ()) -> DataFrame:
    """Expand a saved report's decision grids to one row per point, with the selected model's `prediction`."""
    return expand_runs(
        report.table("decision_runs"), report.table("grid_axes"), MEASURES, by
    )


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add the `METRICS` and error analysis columns to a confusion matrix of predicted majors."""
    return with_error_analysis(
        with_metrics(confusion_df), SCIENTIFIC, LITERARY
    ).withColumnsRenamed(METRIC_ALIASES)


def error_analysis_columns() -> list[Column | str]:
    """Return the error analysis columns from `with_classification_metrics`, aliased for reporting."""
    false_positives = F.col("fp").alias("n_false_positives")
    false_negatives = F.col("fn").alias("n_false_negatives")
    return [
        "total_test",
        "total_errors",
        "error_rate_pct",
        false_positives,
        false_negatives,
        "bias",
    ]


def list_misclassified_pupils(predictions: DataFrame, *by: str) -> DataFrame:
    """Return the misclassified students in report format, with features in their original units."""
    grade = round_half_even(F.col(GRADE), 2).alias("grade")
    return filter_misclassified(predictions).select(
        *by, STUDENT_ID, "error_kind", grade, round_half_even(ATTENDANCE, 1)
    )


def _build_summary(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    def get_selected_value(column: Column) -> Column:
        return F.any_value(F.when(F.col("selected"), column), True)

    performance = F.struct(
        "model_name", *METRICS, F.struct(*CONFUSION_OUTCOMES).alias("confusion_matrix")
    )
    summary_text = F.format_string(
        "%s is right for %.1f%% of the %d held-out pupils and wrong for %d. "
        "For the scientific major its precision is %.1f%% and its recall %.1f%%.",
        "model_name",
        F.col("accuracy") * 100,
        "total_test",
        "total_errors",
        F.col("precision_scientific") * 100,
        F.col("recall_scientific") * 100,
    )
    return (
        colocate_groups(scores, by)
        .groupBy(*by)
        .agg(
            get_selected_value(F.col("model_name")).alias("selected_model"),
            get_selected_value(F.col("accuracy")).alias("accuracy"),
            F.sort_array(F.collect_list(performance)).alias("performances"),
            get_selected_value(F.struct(*error_analysis_columns())).alias(
                "error_analysis"
            ),
            get_selected_value(summary_text).alias("synthesis"),
        )
    )
