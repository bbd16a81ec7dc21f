"""Self-contained JSON grade reports for each school, written as a single document or as bounded-size pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import EPSILON
from gradelens.operators.descriptive import fit_moments
from gradelens.operators.outliers import flag_outliers, with_z_threshold
from gradelens.plans.expansion import explode_range
from gradelens.plans.lineage import materialize
from gradelens.plans.lookup import CountedKeys
from gradelens.plans.ordering import with_row_number
from gradelens.pupils import GRADE, SCHOOL_ID, STUDENT_ID
from gradelens.sources.json_files import export_json, read_json

PAGE_SIZE = 1000

DOCUMENT_SCHEMA = """
    school_id BIGINT,
    school_name STRING,
    descriptive_statistics STRUCT<n: BIGINT, mean: DOUBLE, std_dev: DOUBLE>,
    zscore_detection STRUCT<
        n_outliers: BIGINT,
        students: ARRAY<STRUCT<student_id: STRING, average_grade: DOUBLE, z_score: DOUBLE, type_z: STRING>>
    >
"""
PAGE_SCHEMA = f"{DOCUMENT_SCHEMA}, page BIGINT, n_pages BIGINT"

_SCHOOL_KEYS = [SCHOOL_ID]
_OUTLIER_FIELDS = (STUDENT_ID, GRADE, "z_score", "type_z")


def write_school_documents(students: DataFrame, schools: DataFrame, folder: str) -> str:
    """Write exactly one `DOCUMENT_SCHEMA` document per school, including schools without grades.

    A document lists all of its school's outliers, so they must fit in a single task. For schools with many millions
    of students, use `write_school_pages`.
    """
    school_stats, outliers = _compute_school_stats_and_outliers(students, schools)
    documents = school_stats.join(
        outliers.groupBy(SCHOOL_ID).agg(_collect_outlier_entries()), SCHOOL_ID, "left"
    )
    return export_json(
        documents.select(*_document_columns(F.array_size("students"))), folder
    )


def write_school_pages(
    students: DataFrame, schools: DataFrame, folder: str, page_size: int = PAGE_SIZE
) -> str:
    """Write each school's report as `PAGE_SCHEMA` documents with at most `page_size` outliers each.

    Outliers are ordered by student ID across pages 1 to `n_pages`, and only the last page may be partial. A school
    without outliers gets one page. Each page repeats the school-level statistics, including `n_outliers`. No task or
    reader has to hold more than one page of a large school: row numbering and pages are both distributed across tasks.
    """
    if page_size < 1:
        raise ValueError("a page must list at least one pupil")
    school_stats, outliers = _compute_school_stats_and_outliers(students, schools)
    # Add a unique tiebreaker so that even duplicate rows can be split across ranges.
    outliers = materialize(
        outliers.withColumn("serial", F.monotonically_increasing_id())
    )
    outlier_counts = materialize(outliers.groupBy(SCHOOL_ID).count())
    numbered = with_row_number(
        outliers,
        "place",
        [*map(F.col, (*_OUTLIER_FIELDS, "serial"))],
        CountedKeys(_SCHOOL_KEYS, outlier_counts),
    )

    def page_number(row_number_col: str) -> Column:
        return F.expr(f"({row_number_col} - 1) div {page_size} + 1")

    page_entries = numbered.groupBy(SCHOOL_ID, page_number("place").alias("page")).agg(
        _collect_outlier_entries()
    )
    headers = school_stats.join(outlier_counts, SCHOOL_ID, "left").withColumn(
        "n_pages", F.coalesce(page_number("count"), F.lit(1))
    )
    # Force a sort-merge join: broadcasting the entries would leave all of a school's pages in its header's partition.
    pages = explode_range(headers, "page", 1, F.col("n_pages")).join(
        page_entries.hint("merge"), [SCHOOL_ID, "page"], "left"
    )
    return export_json(
        pages.select(*_document_columns(F.col("count")), "page", "n_pages"), folder
    )


def read_school_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the documents in `folder`, one row per document."""
    return read_json(spark, folder, DOCUMENT_SCHEMA)


def read_school_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the pages in `folder`, one row per page."""
    return read_json(spark, folder, PAGE_SCHEMA)


def _compute_school_stats_and_outliers(
    students: DataFrame, schools: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return every school with its grade moments, and the students who exceed their school's z-score threshold."""
    moments = fit_moments(students, GRADE, _SCHOOL_KEYS)
    flagged = flag_outliers(
        students, GRADE, with_z_threshold(moments), _SCHOOL_KEYS, z_margin=EPSILON
    )
    school_stats = schools.select(SCHOOL_ID, "school_name").join(
        moments, SCHOOL_ID, "left"
    )
    return school_stats, flagged.dropna(subset=[SCHOOL_ID, "type_z"]).select(
        SCHOOL_ID, *_OUTLIER_FIELDS
    )


def _collect_outlier_entries() -> Column:
    return F.sort_array(F.collect_list(F.struct(*_OUTLIER_FIELDS))).alias("students")


def _document_columns(n_outliers: Column) -> list[Column | str]:
    statistics = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "mean", "std_dev")
    detection = F.struct(
        F.coalesce(n_outliers, F.lit(0)).cast("bigint").alias("n_outliers"),
        F.coalesce("students", F.array()).alias("students"),
    )
    return [
        SCHOOL_ID,
        "school_name",
        statistics.alias("descriptive_statistics"),
        detection.alias("zscore_detection"),
    ]
