"""Queries that run a report job end to end and return the key metrics from the saved report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.jobs import generation
from gradelens.jobs.bivariate import (
    HIGH_ATTENDANCE_FAIL,
    LOW_ATTENDANCE_SUCCEED,
    run_bivariate,
)
from gradelens.jobs.classification import (
    METRICS,
    with_classification_metrics,
    run_classification,
)
from gradelens.jobs.clustering import PROFILE_COLUMNS, run_clustering
from gradelens.jobs.corrections import apply_updates
from gradelens.jobs.follow_up import compare_outliers_with_archive
from gradelens.jobs.publication import export_path, publish_study, summary_path
from gradelens.jobs.rosters import LOADED, REJECTED, combine_into_cohort, load_rosters
from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.study import ANALYSES, run_study
from gradelens.jobs.univariate import run_univariate
from gradelens.operators.evaluation import CONFUSION_OUTCOMES
from gradelens.plans.lineage import keep, new_staging_path
from gradelens.plans.lookup import join_on_group_keys
from gradelens.pupils import ATTENDANCE, GRADE, BASE_STUDENT_SCHEMA, STUDENT_ID
from gradelens.settings import CohortSpec, Config
from gradelens.sources.tables import read_table

EXAMPLE_LEADER = "Example Study Group"

_PUBLISHED_REPORT_SCHEMA = """
    descriptive_statistics STRUCT<n: BIGINT, mean: DOUBLE>, zscore_detection STRUCT<n_outliers: BIGINT>,
    regression STRUCT<slope: DOUBLE>, n_students BIGINT, n_z_outliers BIGINT, n_test BIGINT
"""


def univariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return descriptive statistics of grades and the IQR and z-score outlier counts."""
    report = run_univariate(
        read_table(spark, sf_dir, "students"), new_staging_path(spark, "univariate")
    )
    statistics = F.col("descriptive_statistics")
    iqr_params = F.col("iqr_detection.parameters")
    stat_names = ("n", "mean", "median", "std_dev", "variance", "minimum", "maximum")
    return report.summary().select(
        *(statistics[name].alias(name) for name in stat_names),
        statistics["range"].alias("value_range"),
        *(
            iqr_params[name].alias(name)
            for name in ("q1", "q3", "iqr", "lower_bound", "upper_bound")
        ),
        F.col("iqr_detection.n_outliers").alias("n_iqr_outliers"),
        F.col("zscore_detection.n_outliers").alias("n_z_outliers"),
    )


def bivariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return correlation, regression and counter-example metrics, which are null if the correlation is undefined."""
    report = run_bivariate(
        read_table(spark, sf_dir, "students"), new_staging_path(spark, "bivariate")
    )
    metric_fields = {
        "pearson_r": "correlation.pearson.r",
        "spearman_rho": "correlation.spearman.rho",
        "method_used": "correlation.method_used",
        "strength": "correlation.strength",
        "slope": "regression.slope",
        "intercept": "regression.intercept",
        "r_squared": "regression.r_squared",
        "rmse": "regression.rmse",
        "globally_unreliable": "reliability.globally_unreliable",
        "n_high_fail": f"counter_examples.n_{HIGH_ATTENDANCE_FAIL}",
        "n_low_succeed": f"counter_examples.n_{LOW_ATTENDANCE_SUCCEED}",
    }
    has_correlation = F.col("correlation.method_used").isNotNull()
    return report.summary().select(
        "regression.n",
        *(
            F.when(has_correlation, F.col(field)).alias(name)
            for name, field in metric_fields.items()
        ),
    )


def clustering_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's profile and its count of grade outliers from a univariate report."""
    students = read_table(spark, sf_dir, "students")
    output_dir = new_staging_path(spark, "profiles")
    run_univariate(students, f"{output_dir}/univariate")
    report = run_clustering(
        students, f"{output_dir}/clustering", outlier_source=f"{output_dir}/univariate"
    )
    profiles = report.summary().select(
        "k_selection.k_selected", "k_selection.inertia", F.inline("profiles")
    )
    return profiles.select(
        "cluster_id", "k_selected", "inertia", *PROFILE_COLUMNS, "n_z_outliers"
    )


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test-set metrics for both models and flag the selected one."""
    report = run_classification(
        read_table(spark, sf_dir, "students"), new_staging_path(spark, "classification")
    )
    model_results = report.summary().select("selected_model", F.inline("performances"))
    return with_classification_metrics(
        model_results.select("selected_model", "model_name", "confusion_matrix.*")
    ).select(
        "model_name",
        F.col("n").alias("n_test"),
        (F.col("fn") + F.col("tp")).alias("test_positives"),
        *CONFUSION_OUTCOMES,
        *METRICS,
        "error_rate_pct",
        "bias",
        (F.col("model_name") == F.col("selected_model")).alias("selected"),
    )


def decision_chart_pupils(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the train and test rows saved by the classification report, from which its chart can be redrawn."""
    report = run_classification(
        read_table(spark, sf_dir, "students"), new_staging_path(spark, "classification")
    )
    feature_cols = F.col(f"{GRADE}_z").alias("grade_z"), f"{ATTENDANCE}_z"
    prediction_cols = "probability", "leaf_id", "selected_model", "prediction"
    return report.table("pupils").select(
        STUDENT_ID, "label", "split", *feature_cols, *prediction_cols
    )


def outlier_follow_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each school's current grade outliers with those in its latest archived report."""
    students = read_table(spark, sf_dir, "students")
    archived_reports = read_table(spark, sf_dir, "saved_reports")
    return compare_outliers_with_archive(
        students, archived_reports, new_staging_path(spark, "school-univariate")
    )


def full_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four analyses on the full students table."""
    overview = run_study(
        read_table(spark, sf_dir, "students"), new_staging_path(spark, "study")
    ).overview()
    return overview.withColumnRenamed("n_complete", "n_clustered").drop(
        "method_used", "globally_unreliable"
    )


def school_full_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four analyses with per-school settings and models, returning one row per school."""
    scope = AnalysisScope.per_school(read_table(spark, sf_dir, "schools"))
    return run_study(
        read_table(spark, sf_dir, "students"),
        new_staging_path(spark, "school-study"),
        scope,
    ).overview()


def generate_and_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four analyses on the CSV export of a synthetic cohort the same size as the students table."""
    config = Config(
        cohort=CohortSpec(n_students=read_table(spark, sf_dir, "students").count())
    )
    study = generation.generate_and_study(
        spark, EXAMPLE_LEADER, new_staging_path(spark, "synthetic-study"), config
    )
    metric_cols = (
        "n_test",
        "k_selected",
        "method_used",
        "grade_mean",
        "spearman_rho",
        "slope",
        "accuracy",
    )
    return study.overview().select(F.col("n_grades").alias("n_rows"), *metric_cols)


def roster_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all four analyses on the uploaded CSV files as a single cohort, after rejecting malformed lines."""
    output_dir = new_staging_path(spark, "roster-study")
    lines = load_rosters(
        read_table(spark, sf_dir, "roster_lines"), f"{output_dir}/lines"
    )
    overview = run_study(combine_into_cohort(lines), f"{output_dir}/study").overview()
    outcomes = {"n_rows": LOADED, "n_rejected": REJECTED}
    counts = lines.agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in outcomes.items()
        )
    )
    metric_cols = (
        "n_grades",
        "grade_mean",
        "n_z_outliers",
        "n_complete",
        "spearman_rho",
        "n_test",
        "selected_model",
    )
    return join_on_group_keys(counts, overview.select(*metric_cols, "accuracy"), [])


def study_republish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published metrics that downstream consumers see before and after student updates are applied."""
    students = read_table(spark, sf_dir, "students")
    output_dir = new_staging_path(spark, "publication")
    updated_students = apply_updates(
        students, read_table(spark, sf_dir, "student_updates")
    )

    def publish_and_read_stats(stage: str, df: DataFrame) -> DataFrame:
        publish_study(df, output_dir)
        return keep(
            _read_published_stats(spark, output_dir).select(
                F.lit(stage).alias("stage"), "*"
            ),
            [],
        )

    return publish_and_read_stats("before", students).unionByName(
        publish_and_read_stats("after", updated_students)
    )


def _read_published_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the study with Spark's built-in readers, as a consumer that knows only the five output paths would."""
    students = spark.read.csv(
        export_path(output_dir),
        BASE_STUDENT_SCHEMA,
        header=True,
        multiLine=True,
        escape='"',
    )
    summaries = spark.read.json(
        [summary_path(output_dir, analysis) for analysis in ANALYSES],
        _PUBLISHED_REPORT_SCHEMA,
    )
    metrics = summaries.agg(
        F.count("*").alias("n_reports"),
        F.sum("descriptive_statistics.n").alias("n_grades"),
        F.max("descriptive_statistics.mean").alias("grade_mean"),
        F.sum("zscore_detection.n_outliers").alias("n_z_outliers"),
        F.sum("n_students").alias("n_clustered"),
        F.max("regression.slope").alias("slope"),
        F.sum("n_z_outliers").alias("n_outliers_in_clusters"),
        F.sum("n_test").alias("n_test"),
    )
    return join_on_group_keys(students.agg(F.count("*").alias("n_rows")), metrics, [])
