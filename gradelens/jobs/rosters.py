"""Ingest the CSV student rosters uploaded by schools and compute per-file summaries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import EPSILON
from gradelens.operators.descriptive import fit_summary
from gradelens.operators.outliers import flag_outliers, with_z_threshold
from gradelens.plans.concurrency import run_concurrently
from gradelens.plans.lineage import stage
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MAJOR,
    MEASURES,
    BASE_STUDENT_COLUMNS,
    BASE_STUDENT_SCHEMA,
    STUDENT_ID,
)
from gradelens.sources.csv_folder import read_lines
from gradelens.sources.csv_lines import (
    BAD_NUMBER,
    OK,
    SKIPPED,
    parse_lines,
    parse_lines_permissive,
)
from gradelens.sources.editions import publish_parquet
from gradelens.sources.exports import export_parquet
from gradelens.sources.json_files import export_json, read_json

FILE = "file"
FILE_ID = "file_id"

LOADED = "loaded"
REJECTED = "rejected"

_PARSE_ERROR_REASONS = {
    f"{GRADE}_unreadable": "bad_grade",
    f"{ATTENDANCE}_unreadable": "bad_attendance",
}


def parse_and_classify_lines(lines: DataFrame, all_returns: bool = True) -> DataFrame:
    """Parse batch or streaming lines and assign each an `outcome` of loaded, rejected or skipped.

    Rejected and skipped lines keep their raw text, with the reason in `status`. See `parse_lines` for `all_returns`.
    """
    status = F.col("status")
    return parse_lines(lines, BASE_STUDENT_SCHEMA, STUDENT_ID, all_returns).withColumns(
        {
            "line_text": F.when(status != OK, F.col("line_text")),
            "outcome": F.when(status == OK, LOADED)
            .when(status == SKIPPED, SKIPPED)
            .otherwise(REJECTED),
        }
    )


def load_rosters(lines: DataFrame, folder: str, all_returns: bool = True) -> DataFrame:
    """Write the parsed rows and quarantined lines, partitioned by `outcome`, and return all of them.

    `lines` is a table of uploaded lines or the output of `read_lines` for a directory of CSV files.
    """
    return publish_parquet(
        parse_and_classify_lines(lines, all_returns), folder, "outcome"
    )


class RosterImport(NamedTuple):
    pupils: DataFrame
    quarantine: DataFrame


def import_rosters(spark: SparkSession, source: str, folder: str) -> RosterImport:
    """Import the CSV files (with headers) under `source` into `<folder>/pupils`, deduplicated by student ID.

    Each student's last usable line is kept, ordering by `file_id` (nulls first), then path, then line number.
    `n_lines` counts the student's usable lines across all files. An unparseable measure is set to null and its raw
    text is stored in `bad_grade` or `bad_attendance`; the row's other values are preserved.

    Both partially parsed and unusable lines are written to `<folder>/quarantine` with their `file`, raw text and `reason`.
    """
    status = F.col("status")
    position_columns = [FILE_ID, FILE, "line_no"]
    parsed_df = parse_lines_permissive(
        read_lines(spark, source), BASE_STUDENT_SCHEMA, STUDENT_ID
    ).withColumnsRenamed(_PARSE_ERROR_REASONS)
    value_columns = [*MEASURES, MAJOR, *_PARSE_ERROR_REASONS.values()]
    raw_text = F.when(status != OK, F.col("line_text")).alias("line_text")
    lines = stage(
        parsed_df.select(
            *position_columns, STUDENT_ID, *value_columns, status, raw_text
        )
    )

    latest_record = F.max_by(
        F.struct(*value_columns, FILE_ID), F.struct(*position_columns)
    ).alias("latest")
    students = (
        lines.filter(status.isin(OK, BAD_NUMBER))
        .groupBy(STUDENT_ID)
        .agg(latest_record, F.count("*").alias("n_lines"))
    )
    quarantine_df = lines.filter(~status.isin(OK, SKIPPED)).select(
        *position_columns, "line_text", status.alias("reason")
    )
    exported_dfs = run_concurrently(
        spark,
        lambda: export_parquet(
            students.select(STUDENT_ID, "latest.*", "n_lines"), f"{folder}/pupils"
        ),
        lambda: export_parquet(quarantine_df, f"{folder}/quarantine"),
    )
    return RosterImport(*exported_dfs)


def combine_into_cohort(lines: DataFrame) -> DataFrame:
    """Convert `load_rosters` output to study input. IDs repeat across uploads, so each gets a suffix: `E7@file:line`."""
    unique_id = F.format_string(
        "%s@%s:%d", STUDENT_ID, _get_file_key_column(lines), "line_no"
    )
    return (
        lines.filter(F.col("outcome") == LOADED)
        .withColumn(STUDENT_ID, unique_id)
        .select(*BASE_STUDENT_COLUMNS)
    )


def write_file_summaries(lines: DataFrame, folder: str) -> DataFrame:
    """Write and return a grade summary for each file in the `load_rosters` output, including files with no valid grades."""
    by = [_get_file_key_column(lines)]
    grades = lines.select(*by, GRADE)
    summary = with_z_threshold(fit_summary(grades, GRADE, by))
    flagged_df = flag_outliers(grades, GRADE, summary, by, z_margin=EPSILON)
    grade_stats = summary.join(
        flagged_df.groupBy(*by).agg(F.count("type_z").alias("n_z_outliers")), by
    )
    file_summaries = (
        grades.select(*by)
        .distinct()
        .join(grade_stats, by, "left")
        .fillna(0, ["n", "n_z_outliers"])
    )
    export_json(
        file_summaries.select(
            *by, "n", "mean", "median", "std_dev", "minimum", "maximum", "n_z_outliers"
        ),
        folder,
    )
    return read_json(lines.sparkSession, folder)


def _get_file_key_column(lines: DataFrame) -> str:
    """Return the column that identifies the source file. Prefer the path, since not all file names have a numeric ID."""
    return FILE if FILE in lines.columns else FILE_ID
