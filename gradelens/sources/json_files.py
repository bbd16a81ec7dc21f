"""Read and write nested results as UTF-8 JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradelens.sources import files
from gradelens.sources.exports import export, read_committed_manifest


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON to a new directory, keeping null fields and storing the schema alongside the data."""
    df.write.json(path, ignoreNullFields=False, compression="none")
    files.write_schema(df.sparkSession, path, df.schema)


def export_json(df: DataFrame, folder: str) -> str:
    """Export the DataFrame as JSON part files, overwriting any previous export, and return `folder`. See `exports`."""
    return export(df, folder, write_json, "json")


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON using the given schema, or the stored schema if none is given.

    The schema is never inferred, because inference cannot determine the type of a null or an empty array.
    """
    manifest = read_committed_manifest(spark, path)
    reader = spark.read.schema(schema or files.read_schema(spark, path))
    return reader.json(
        path, mode="FAILFAST", pathGlobFilter=manifest and manifest.pattern
    )
