"""Read z-score outliers from saved grade reports, either native reports or possibly corrupt archived JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.plans.lineage import create_local_df
from gradelens.sources import files
from gradelens.sources.editions import resolve_current_version
from gradelens.sources.exports import read_committed_manifest
from gradelens.sources.reports import Report

# Name of the z-score outlier table in a univariate report.
Z_OUTLIERS = "z_outliers"

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def read_outliers(
    spark: SparkSession, source: str | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `student_id` of each z-score outlier in saved reports. Missing or corrupt reports yield no rows.

    `source` is the directory of a univariate report or of school documents, a path to archived JSON files, or a
    DataFrame of such documents. The `by` columns are supported only for DataFrames and univariate reports.
    """
    if isinstance(source, DataFrame):
        return explode_outlier_ids(source, by)
    report = Report(spark, resolve_current_version(spark, source))
    if files.exists(spark, f"{report.path}/{Z_OUTLIERS}"):
        return report.table(Z_OUTLIERS).select(*by, "student_id")
    return explode_outlier_ids(read_documents(spark, source), by)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one (`path`, `report_json`) row per file, or per line of an export. A missing path yields no rows."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], "path STRING, report_json STRING")
    manifest = read_committed_manifest(spark, path)
    raw_df = spark.read.text(
        path, wholetext=manifest is None, pathGlobFilter=manifest and manifest.pattern
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("report_json")
    )


def with_outlier_ids(reports: DataFrame, json_column: str = "report_json") -> DataFrame:
    """Add a `status` column and `outlier_ids`, the sorted distinct IDs in `zscore_detection.students`.

    The status is 'missing', 'corrupt' (not a single complete JSON object), 'no_section' or 'ok'. Only 'ok' reports
    have IDs.
    """
    # Spark stops parsing after the first JSON value, so append a sentinel to detect trailing text.
    wrapped_json = F.concat(
        F.lit("["), F.col(json_column), F.lit(',{"end_of_input":true}]')
    )
    report = F.get("_parsed", 0)
    sentinel = F.get("_parsed", 1)
    is_well_formed = (
        (F.array_size("_parsed") == 2) & report.isNotNull() & sentinel.end_of_input
    )
    parsed_df = reports.withColumn(
        "_parsed",
        F.from_json(
            wrapped_json, "ARRAY<STRUCT<end_of_input: BOOLEAN>>", _JSON_OPTIONS
        ),
    )
    entries_df = parsed_df.withColumn(
        "_students",
        F.when(is_well_formed, _extract_outlier_entries(F.col(json_column))),
    )

    status = (
        F.when(F.col(json_column).isNull(), "missing")
        .when(~is_well_formed.eqNullSafe(True), "corrupt")
        .when(F.col("_students").isNull(), "no_section")
        .otherwise("ok")
    )
    ids = F.sort_array(
        F.array_distinct(F.array_compact(F.transform("_students", _extract_student_id)))
    )
    result = entries_df.withColumns(
        {"status": status, "outlier_ids": F.coalesce(ids, F.array())}
    )
    return result.drop("_parsed", "_students")


def explode_outlier_ids(
    reports: DataFrame, by: Sequence[str] = (), json_column: str = "report_json"
) -> DataFrame:
    """Return one row per outlier `student_id` in each valid report, with the report's `by` columns."""
    # With a plain explode, Spark infers a filter on the array, which parses every document a second time.
    exploded_df = with_outlier_ids(reports, json_column).select(
        *by, F.explode_outer("outlier_ids").alias("student_id")
    )
    return exploded_df.filter(F.col("student_id").isNotNull())


def _extract_outlier_entries(report_json: Column) -> Column:
    """Return each element of `zscore_detection.students` as a JSON string, or null if it is not an array.

    VARIANT distinguishes an object from a string containing JSON, but rejects duplicate keys. Arrays with
    duplicate keys fall back to STRING parsing.
    """

    def parse_entries(element_type: str) -> Column:
        schema = f"zscore_detection STRUCT<students: ARRAY<{element_type}>>"
        return F.from_json(report_json, schema, _JSON_OPTIONS).zscore_detection.students

    return F.coalesce(
        F.transform(parse_entries("VARIANT"), lambda entry: F.to_json(entry)),
        parse_entries("STRING"),
    )


def _extract_student_id(entry: Column) -> Column:
    value = F.from_json(entry, "student_id VARIANT", _JSON_OPTIONS).student_id
    return F.when(
        entry.startswith("{") & (F.schema_of_variant(value) == "STRING"),
        value.try_cast("string"),
    )
