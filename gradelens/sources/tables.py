"""Read the input tables and validate their schemas."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelens import pupils
from gradelens.plans.lineage import stage
from gradelens.sources.csv_files import read_csv

# An explicit schema avoids one Spark job per read. Other tables use the schema in their Parquet files.
SCHEMAS = {
    "students": pupils.STUDENT_SCHEMA,
    "schools": pupils.SCHOOL_SCHEMA,
    "newcomers": pupils.NEWCOMER_SCHEMA,
    "student_updates": pupils.UPDATE_SCHEMA,
    "roster_lines": pupils.ROSTER_LINE_SCHEMA,
    "saved_reports": pupils.ARCHIVED_REPORT_SCHEMA,
    "cohort_specs": pupils.SPEC_SCHEMA,
    "profile_anchors": pupils.ANCHOR_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 64 * 2**30
) -> DataFrame:
    """Read `<name>.parquet` as a stream that also picks up files added to its directory later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # The file source requires a directory or a glob, so use a glob to also support single-file tables.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def read_students(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: str = pupils.BASE_STUDENT_SCHEMA,
) -> DataFrame:
    """Read a student table with at least the columns in `schema`, from Parquet or from CSV with a header.

    CSV is parsed once and staged as Parquet, because an analysis makes several passes over the data. Unparseable
    numbers become null and a warning reports their count; `import_rosters` lists them.
    """
    if file_format != "csv":
        return require_columns(spark.read.format(file_format).load(path), schema)
    students_df = stage(read_csv(spark, path, schema, lenient=True))
    if n_unreadable := students_df.agg(F.sum("n_unreadable")).first()[0]:
        warnings.warn(
            f"{path}: {n_unreadable} unreadable value(s) count as missing", stacklevel=2
        )
    return students_df.drop("n_unreadable")


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Return `df` unchanged, or raise ValueError listing every column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} must be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise ValueError("; ".join(errors))
    return df
