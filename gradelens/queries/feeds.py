"""Queries that run a streaming job over a table directory and return its stored output once it terminates.

By default a job starts from a new checkpoint and processes all available data. Pass an existing `StreamContext` as
`home` to resume from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelens.plans.lineage import new_staging_path
from gradelens.pupils import SCHOOL_ID
from gradelens.sources.tables import read_table, stream_table
from gradelens.streaming import corrections, newcomers, rosters
from gradelens.streaming.home import StreamContext, await_queries


def stream_roster_ingest(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Count the loaded and rejected lines in each uploaded file."""
    home = home or _create_stream_context(spark, "roster-ingest")
    await_queries(
        rosters.start_roster_ingest(stream_table(spark, sf_dir, "roster_lines"), home)
    )
    return rosters.read_ingest_counts(home)


def stream_descriptive_stats(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Compute descriptive statistics of newcomer grades and attendance per school."""
    home = home or _create_stream_context(spark, "school-statistics")
    await_queries(
        newcomers.start_school_statistics(
            stream_table(spark, sf_dir, "newcomers"), home
        )
    )
    return newcomers.read_school_statistics(home).drop("variance")


def stream_weekly_histogram(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Compute a grade histogram per enrolment week, counting late-arriving rows separately."""
    home = home or _create_stream_context(spark, "weekly-histogram")
    await_queries(
        newcomers.start_weekly_histogram(stream_table(spark, sf_dir, "newcomers"), home)
    )
    return newcomers.read_weekly_histogram(home)


def stream_outlier_alerts(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Return newcomers whose grade is a z-score outlier relative to their school's existing students."""
    home = home or _create_stream_context(spark, "outlier-alerts")
    students = read_table(spark, sf_dir, "students")
    await_queries(
        newcomers.start_outlier_alerts(
            stream_table(spark, sf_dir, "newcomers"), students, home
        )
    )
    return newcomers.read_outlier_alerts(home)


def stream_ols_fit(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Fit an OLS regression of grade on attendance for each school's newcomers."""
    home = home or _create_stream_context(spark, "school-lines")
    await_queries(
        newcomers.start_school_regressions(
            stream_table(spark, sf_dir, "newcomers"), home
        )
    )
    return newcomers.read_school_regressions(home).select(
        SCHOOL_ID, "n", "slope", "intercept", "pearson_r", "rmse"
    )


def stream_profile_counts(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Return the count and share of newcomers in each profile per enrolment month."""
    home = home or _create_stream_context(spark, "profile-counts")
    students = read_table(spark, sf_dir, "students")
    anchors = read_table(spark, sf_dir, "profile_anchors")
    await_queries(
        newcomers.start_profile_counts(
            stream_table(spark, sf_dir, "newcomers"), students, anchors, home
        )
    )
    return newcomers.read_profile_counts(home)


def stream_advice_disagreements(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Compare each newcomer's predicted major with the teacher's advice and flag disagreements."""
    home = home or _create_stream_context(spark, "advice-check")
    students = read_table(spark, sf_dir, "students")
    await_queries(
        newcomers.start_advice_check(
            stream_table(spark, sf_dir, "newcomers"), students, home
        )
    )
    return newcomers.read_advice_check(home)


def stream_student_upsert(
    spark: SparkSession, sf_dir: str, home: StreamContext | None = None
) -> DataFrame:
    """Upsert all student updates and return grade statistics per school."""
    home = home or _create_stream_context(spark, "corrections")
    students = read_table(spark, sf_dir, "students")
    await_queries(
        corrections.start_student_upserts(
            stream_table(spark, sf_dir, "student_updates"), students, home
        )
    )
    return corrections.read_school_grade_stats(home)


def _create_stream_context(spark: SparkSession, label: str) -> StreamContext:
    return StreamContext(spark, new_staging_path(spark, label))
