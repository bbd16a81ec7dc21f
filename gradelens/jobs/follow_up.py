"""Compare each school's current grade outliers with those in its latest archived report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.univariate import run_univariate
from gradelens.operators.preparation import filter_complete_rows
from gradelens.plans.lineage import materialize
from gradelens.plans.lookup import join_model
from gradelens.pupils import GRADE, SCHOOL_ID, STUDENT_ID
from gradelens.sources.archived_reports import read_outliers, with_outlier_ids
from gradelens.sources.keyed_table import get_latest_records


def compare_outliers_with_archive(
    students: DataFrame, archive: DataFrame, folder: str
) -> DataFrame:
    """Write each school's univariate report to `folder` and compare its z-score outliers with the archived ones.

    The baseline is the school's latest parseable report; `old_report_id` is null if there is none. Each outlier in
    either report gets a `status` of 'remains', 'new', 'cleared', or 'ungraded' if the school no longer has their grade.
    """
    spark = students.sparkSession
    scope = AnalysisScope.per_school()
    join_keys = [SCHOOL_ID, STUDENT_ID]
    run_univariate(students, folder, scope)
    current_outliers = read_outliers(spark, folder, scope.by).withColumn(
        "is_new", F.lit(True)
    )

    parsed_reports = materialize(
        with_outlier_ids(scope.rows(archive)).drop("report_json")
    )
    latest_reports = materialize(
        get_latest_records(
            parsed_reports.filter(F.col("status") == "ok"),
            scope.by,
            ["saved_at", "report_id"],
        )
    )
    previous_outliers = latest_reports.select(
        SCHOOL_ID,
        F.explode("outlier_ids").alias(STUDENT_ID),
        F.lit(True).alias("is_old"),
    )
    graded_students = filter_complete_rows(students, [GRADE]).select(
        *join_keys, F.lit(True).alias("is_graded")
    )

    status = (
        F.when(F.col("is_new") & F.col("is_old"), "remains")
        .when(F.col("is_new"), "new")
        .when(F.col("is_graded"), "cleared")
        .otherwise("ungraded")
    )
    comparison_df = (
        previous_outliers.join(graded_students, join_keys, "left")
        .join(current_outliers, join_keys, "full")
        .select(*join_keys, status.alias("status"))
    )
    return join_model(
        comparison_df,
        latest_reports.select(SCHOOL_ID, F.col("report_id").alias("old_report_id")),
        scope.by,
        "left",
    )
