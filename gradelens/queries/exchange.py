"""Import and export queries: CSV files, JSON reports, data quality checks and update merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.jobs.corrections import merge_updates
from gradelens.jobs.quality import validate_students
from gradelens.jobs.rosters import import_rosters, load_rosters, write_file_summaries
from gradelens.jobs.school_documents import (
    read_school_documents,
    read_school_pages,
    write_school_documents,
    write_school_pages,
)
from gradelens.plans.lineage import new_staging_path
from gradelens.pupils import BASE_STUDENT_COLUMNS, BASE_STUDENT_SCHEMA, SCHOOL_ID
from gradelens.sources.archived_reports import with_outlier_ids
from gradelens.sources.csv_files import export_csv, read_csv
from gradelens.sources.csv_folder import restore_files
from gradelens.sources.csv_lines import SKIPPED, infer_column_types
from gradelens.sources.tables import read_table, table_path


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each data line of the uploaded files, returning its typed values or its rejection reason."""
    rosters_df = load_rosters(
        read_table(spark, sf_dir, "roster_lines"),
        new_staging_path(spark, "rosters"),
        all_returns=False,
    )
    return rosters_df.filter(F.col("outcome") != SKIPPED).select(
        "file_id", "line_no", *BASE_STUDENT_COLUMNS, "status"
    )


def csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the data type of each column in each uploaded file."""
    return infer_column_types(
        read_table(spark, sf_dir, "roster_lines"), BASE_STUDENT_COLUMNS
    )


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the students to CSV and read them back."""
    output_dir = new_staging_path(spark, "pupil-export")
    export_csv(
        read_table(spark, sf_dir, "students").select(*BASE_STUDENT_COLUMNS), output_dir
    )
    return read_csv(spark, output_dir, BASE_STUDENT_SCHEMA)


def json_report_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each school's grade report to JSON, then read it back and flatten it."""
    output_dir = new_staging_path(spark, "school-documents")
    write_school_documents(
        read_table(spark, sf_dir, "students"),
        read_table(spark, sf_dir, "schools"),
        output_dir,
    )
    return _flatten_reports(read_school_documents(spark, output_dir))


def json_report_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each school's grade report as JSON pages of up to 1,000 outliers, then read them back and flatten them."""
    output_dir = new_staging_path(spark, "school-pages")
    write_school_pages(
        read_table(spark, sf_dir, "students"),
        read_table(spark, sf_dir, "schools"),
        output_dir,
    )
    return _flatten_reports(read_school_pages(spark, output_dir), "page", "n_pages")


def json_report_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status and z-score outlier IDs of each archived report."""
    reports_df = with_outlier_ids(read_table(spark, sf_dir, "saved_reports"))
    n_outliers = F.array_size("outlier_ids").cast("bigint").alias("n_outliers")
    return reports_df.select("report_id", "status", n_outliers, "outlier_ids")


def roster_file_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the grades in each uploaded file, treating each file as a separate cohort."""
    rosters_df = load_rosters(
        read_table(spark, sf_dir, "roster_lines"), new_staging_path(spark, "rosters")
    )
    return write_file_summaries(rosters_df, new_staging_path(spark, "file-reports"))


def roster_folder_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore and import the uploaded CSV files, returning one row per student with any unparseable measures."""
    staging_dir = new_staging_path(spark, "roster-import")
    restore_files(read_table(spark, sf_dir, "roster_lines"), f"{staging_dir}/uploads")
    return import_rosters(
        spark, f"{staging_dir}/uploads", f"{staging_dir}/imported"
    ).pupils


def student_quality_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the student rows that violate each data quality rule."""
    students = spark.read.parquet(table_path(sf_dir, "students"))
    return validate_students(
        students,
        read_table(spark, sf_dir, "schools"),
        new_staging_path(spark, "quality"),
    ).summary()


def student_updates_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored student table after merging all updates, inserts and deletes (withdrawals)."""
    students = read_table(spark, sf_dir, "students")
    updates = read_table(spark, sf_dir, "student_updates")
    return merge_updates(
        students, updates, new_staging_path(spark, "pupil-store")
    ).pupils()


def _flatten_reports(reports_df: DataFrame, *extra_cols: str) -> DataFrame:
    outlier_cols = "zscore_detection.n_outliers", F.col(
        "zscore_detection.students.student_id"
    ).alias("outlier_ids")
    return reports_df.select(
        SCHOOL_ID, "school_name", *extra_cols, "descriptive_statistics.*", *outlier_cols
    )
