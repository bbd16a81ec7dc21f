"""Read and write UTF-8 CSV files with a header row and lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gradelens.operators.preparation import nullify_non_finite
from gradelens.sources.csv_lines import MISSING_TOKENS
from gradelens.sources.exports import export, read_committed_manifest

# Use RFC 4180 quoting and preserve whitespace. By default, Spark escapes with a backslash and trims on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks, so files are not splittable. This limit keeps each file near 100 MB.
_ROWS_PER_FILE = 3_000_000


def export_csv(df: DataFrame, output_dir: str, keep_empty_text: bool = False) -> str:
    """Write CSV part files to `output_dir`, overwriting any previous export, and return its path. See `exports`.

    Null, NaN and infinite values are written as empty fields. So are empty strings, unless `keep_empty_text` is
    set, in which case they are written as `""`.
    """

    def write_parts(output_df: DataFrame, path: str) -> None:
        writer = output_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE, compression="none"
        )
        writer.csv(path, emptyValue='""' if keep_empty_text else "", lineSep="\n")

    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return export(nullify_non_finite(df, float_columns), output_dir, write_parts, "csv")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multi_line: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Read an export or any CSV files with a header row. Without a schema, types are inferred in an extra pass.

    Schema columns are matched by name and extra columns are ignored. Missing columns and mismatched headers raise
    an error. External files may encode nulls as any of MISSING_TOKENS, and are split across tasks unless their
    values may contain line breaks (`multi_line`). A failed cast also raises an error, unless `lenient` is set, in
    which case the value becomes null and is counted in an added `n_unreadable` column.
    """
    options = _CSV_OPTIONS | {
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    if manifest := read_committed_manifest(spark, path):
        # Exports have a known line separator. Auto-detection would also rewrite carriage returns inside values.
        options |= {
            "multiLine": True,
            "lineSep": "\n",
            "pathGlobFilter": manifest.pattern,
        }
        # Spark only distinguishes an empty field from a quoted empty string when nullValue is a distinct token.
        options["nullValue"] = uuid.uuid4().hex
    raw_df = spark.read.options(**options).csv(path, inferSchema=schema is None)
    if schema is None:
        return raw_df

    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    if missing_columns := column_types.keys() - set(raw_df.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    if manifest:
        read_schema = StructType(
            [
                StructField(name, column_types.get(name, StringType()))
                for name in raw_df.columns
            ]
        )
        raw_df = spark.read.options(**options).csv(path, read_schema)
    raw_columns = {
        name: raw_df[name] if manifest else _null_if_missing(raw_df[name])
        for name in column_types
    }
    if not lenient:
        return raw_df.select(
            *(
                column.cast(column_types[name]).alias(name)
                for name, column in raw_columns.items()
            )
        )
    cast_columns = {
        name: column.try_cast(column_types[name])
        for name, column in raw_columns.items()
    }
    n_failed_casts = sum(
        (raw_columns[name].isNotNull() & column.isNull()).cast("int")
        for name, column in cast_columns.items()
    )
    return raw_df.select(
        *(column.alias(name) for name, column in cast_columns.items()),
        n_failed_casts.alias("n_unreadable"),
    )


def _null_if_missing(column: Column) -> Column:
    return F.when(~column.isin(*MISSING_TOKENS), column)
