"""Per-school queries, each analysing all schools independently in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.bivariate import (
    list_counter_examples,
    fit_grade_regression,
    compute_grade_residuals,
)
from gradelens.jobs.census import CLASSES, GRADES, TREND, GroupStatistics
from gradelens.jobs.classification import (
    error_analysis_columns,
    with_classification_metrics,
)
from gradelens.jobs.clustering import SCALED_MEASURES
from gradelens.jobs.orientation import WEIGHT_COLUMN_ALIASES, extract_leaf_rules
from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.univariate import flag_grade_outliers, compute_grade_thresholds
from gradelens.operators.correlation import auto_correlation
from gradelens.operators.evaluation import confusion_matrix
from gradelens.operators.intervals import with_intervals, with_reliability
from gradelens.operators.kmeans import sweep_k
from gradelens.operators.logistic import fit_logistic
from gradelens.operators.normality import shapiro_wilk
from gradelens.operators.outliers import box_plot
from gradelens.operators.regression import fit_line
from gradelens.operators.scaling import standardize_complete_rows
from gradelens.operators.silhouette import silhouette
from gradelens.operators.tree import fit_decision_tree
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MEASURES,
    NEWCOMER_ID,
    SCHOOL_ID,
    STUDENT_ID,
    deduplicate_newcomers,
    labelled,
    with_rule_prediction,
)
from gradelens.queries.profiles import CENTROID_LIST_ALIASES
from gradelens.sources.tables import read_table

BY_SCHOOL = (SCHOOL_ID,)


def school_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each school's usable row count per analysis and its summary statistics in a single pass."""
    stats = GroupStatistics(
        read_table(spark, sf_dir, "students"),
        AnalysisScope.per_school(),
        [GRADES, TREND, CLASSES],
    )
    return stats.table.select(
        SCHOOL_ID,
        F.col("count").alias("n_students"),
        F.col(f"{GRADES}.n").alias("n_grades"),
        F.col(f"{GRADES}.mean").alias("grade_mean"),
        F.col(f"{GRADES}.std_dev").alias("grade_std_dev"),
        F.col(f"{TREND}.n").alias("n_complete"),
        F.col(f"{TREND}.x_mean").alias("attendance_mean"),
        F.col(f"{CLASSES}.n").alias("n_labelled"),
        F.col(f"{CLASSES}.n_positive").alias("n_scientific"),
    )


def school_univariate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute grade statistics and outlier counts per school, using each school's settings."""
    students = _read_students_with_school(spark, sf_dir)
    scope = _load_school_scope(spark, sf_dir)
    thresholds = compute_grade_thresholds(students, scope)
    stat_columns = (
        "n",
        "mean",
        "std_dev",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        "lower_bound",
        "upper_bound",
    )
    box_stats = box_plot(
        flag_grade_outliers(students, thresholds, scope), GRADE, thresholds, BY_SCHOOL
    )
    return box_stats.select(SCHOOL_ID, *stat_columns, "n_iqr_outliers", "n_z_outliers")


def school_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students whose grade is an IQR or z-score outlier within their school."""
    students = _read_students_with_school(spark, sf_dir)
    scope = _load_school_scope(spark, sf_dir)
    flagged = flag_grade_outliers(
        students, compute_grade_thresholds(students, scope), scope
    )
    outliers = flagged.filter(F.coalesce("type_iqr", "type_z").isNotNull())
    return outliers.select(
        STUDENT_ID, SCHOOL_ID, GRADE, "z_score", "type_iqr", "type_z"
    )


def school_normality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk normality test on grade and attendance per school."""
    test_results = shapiro_wilk(
        _read_students_with_school(spark, sf_dir), MEASURES, BY_SCHOOL
    )
    return test_results.withColumn("p_value", round_half_even("p_value", 4))


def school_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate attendance and grade per school, auto-selecting the method and labelling strength and direction."""
    result = auto_correlation(
        _read_students_with_school(spark, sf_dir), ATTENDANCE, GRADE, BY_SCHOOL
    )
    rounded_columns = round_half_even("coefficient", 4), round_half_even("p_value", 4)
    return result.select(
        SCHOOL_ID, "n", "method_used", *rounded_columns, "strength", "direction"
    )


def school_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear regression per school and find its reliable range under the school's alert threshold."""
    models = with_reliability(
        fit_grade_regression(
            _read_students_with_school(spark, sf_dir), _load_school_scope(spark, sf_dir)
        ),
        F.col("pi_half_width_alert"),
    )
    reliability_columns = (
        "min_half_width",
        "globally_unreliable",
        "zone_low",
        "zone_high",
    )
    return models.select(
        SCHOOL_ID, "n", "slope", "intercept", "r_squared", "rmse", *reliability_columns
    )


def school_counter_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return students who contradict their school's trend, ranked by descending absolute residual."""
    students = _read_students_with_school(spark, sf_dir)
    scope = _load_school_scope(spark, sf_dir)
    counter_examples = list_counter_examples(
        students,
        compute_grade_residuals(students, fit_grade_regression(students, scope), scope),
        scope,
    )
    return counter_examples.select(
        STUDENT_ID, SCHOOL_ID, "kind", "residual", "list_rank"
    )


def school_prediction_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each newcomer's grade from their school's regression, with the prediction interval half-width."""
    models = fit_line(
        _read_students_with_school(spark, sf_dir), ATTENDANCE, GRADE, BY_SCHOOL
    )
    newcomers = deduplicate_newcomers(
        read_table(spark, sf_dir, "newcomers"), SCHOOL_ID, ATTENDANCE
    )
    predictions = with_intervals(newcomers, ATTENDANCE, models, BY_SCHOOL)
    return predictions.select(
        NEWCOMER_ID,
        SCHOOL_ID,
        F.col("predicted").alias("predicted_grade"),
        "half_width",
    )


def school_clustering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the k-means elbow and silhouette curves per school and flag the selected k."""
    curves = sweep_k(
        standardize_complete_rows(
            _read_students_with_school(spark, sf_dir), MEASURES, BY_SCHOOL
        ),
        SCALED_MEASURES,
        BY_SCHOOL,
    )
    result = curves.select(
        SCHOOL_ID, "k", "n", "inertia", "silhouette", "selected", *CENTROID_LIST_ALIASES
    )
    return result.withColumnsRenamed(CENTROID_LIST_ALIASES)


def school_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score of the two majors on grade and attendance per school."""
    scaled = standardize_complete_rows(
        labelled(_read_students_with_school(spark, sf_dir)), MEASURES
    )
    return silhouette(scaled, SCALED_MEASURES, "label", BY_SCHOOL).drop(
        "n_clusters", "error_bound"
    )


def school_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic regression of major on grade and attendance per school and return its coefficients."""
    models = fit_logistic(
        labelled(_read_students_with_school(spark, sf_dir)), MEASURES, by=BY_SCHOOL
    ).withColumnsRenamed(WEIGHT_COLUMN_ALIASES)
    return models.select(
        SCHOOL_ID,
        "n",
        "n_positive",
        "intercept",
        "grade_weight",
        "attendance_weight",
        "objective",
    )


def school_tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a decision tree that predicts the major for each school and return its leaf rules."""
    return extract_leaf_rules(
        fit_decision_tree(
            labelled(_read_students_with_school(spark, sf_dir)), MEASURES, by=BY_SCHOOL
        ),
        BY_SCHOOL,
    )


def school_error_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the orientation rule's error rate per school and the major it is biased towards."""
    confusion = confusion_matrix(
        with_rule_prediction(_read_students_with_school(spark, sf_dir)), BY_SCHOOL
    )
    return with_classification_metrics(confusion).select(
        SCHOOL_ID, *error_analysis_columns()
    )


def _read_students_with_school(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "students").filter(F.col(SCHOOL_ID).isNotNull())


def _load_school_scope(spark: SparkSession, sf_dir: str) -> AnalysisScope:
    return AnalysisScope.per_school(read_table(spark, sf_dir, "schools"))
