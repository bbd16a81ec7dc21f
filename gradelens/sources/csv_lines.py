"""Parse uploaded CSV, given as a table of `file_id`, `line_no` and `line_text`, into typed rows.

Lines are parsed independently, so files of any size are distributed across tasks and the same code works for streaming.
Spark's CSV reader is not used here because it repairs stray quotes instead of reporting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from gradelens.functions.numeric import finite_or_null

OK = "ok"
SKIPPED = "skipped"
BAD_NUMBER = "bad_number"
# Field values that are parsed as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,18} *+\z"


def parse_lines(
    lines_df: DataFrame, schema: str, key: str, all_returns: bool = False
) -> DataFrame:
    """Parse each line into the schema's STRING, DOUBLE and BIGINT columns and add a `status` column.

    The status is the first match among 'skipped' (header or empty line), 'bad_shape', 'bad_number',
    'no_id' (null key) and 'ok'. Parsed columns are null unless the status is 'ok'. One trailing carriage return is
    stripped from each line, or all of them if `all_returns` is set.
    """
    names = StructType.fromDDL(schema).names
    line = _line(all_returns)
    status = (
        _structural_status(line)
        .when(_has_parse_error(names), BAD_NUMBER)
        .when(F.isnull(key), "no_id")
        .otherwise(OK)
    )
    value_cols = (
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in names
    )
    return (
        _with_typed_columns(lines_df, line, schema)
        .withColumn("status", status)
        .select(*lines_df.columns, *value_cols, "status")
    )


def parse_lines_permissive(lines_df: DataFrame, schema: str, key: str) -> DataFrame:
    """Parse like `parse_lines` with `all_returns`, but keep a line's other values when one fails to parse.

    An unparseable value becomes null, with its raw text in `<column>_unreadable`. The status is the first match among
    'skipped', 'bad_shape', 'no_id', 'repeated_header' (the key equals its column name), 'bad_number' and 'ok'. Only
    lines with the last two statuses are usable.
    """
    names = StructType.fromDDL(schema).names
    line = _line(all_returns=True)
    reject_status = (
        _structural_status(line)
        .when(F.isnull(key), "no_id")
        .when(F.col(f"_{key}") == key, "repeated_header")
    )
    status = (
        reject_status.when(_has_parse_error(names), BAD_NUMBER)
        .otherwise(OK)
        .alias("status")
    )
    unreadable_cols = (
        F.when(F.isnull(name), F.col(f"_{name}")).alias(f"{name}_unreadable")
        for name in names
    )
    return _with_typed_columns(lines_df, line, schema).select(
        *lines_df.columns, *names, *unreadable_cols, status
    )


def infer_column_types(lines_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return `inferred_type`, `n_values` and `n_missing` per file and column, using all well-formed lines.

    A column is 'bigint' if it contains only integers and no nulls, otherwise 'double' if every non-null
    value is a finite number, otherwise 'string'.
    """
    text = F.col("text")
    fields = F.when(~_is_skipped(_line()), _split_fields(_line(), len(column_names)))
    cells_df = lines_df.select("file_id", F.posexplode(fields)).withColumn(
        "text", _unquote_field(F.col("col"))
    )
    inferred_type = (
        F.when(F.count_if(text.rlike(_INTEGER_PATTERN)) == F.count("*"), "bigint")
        .when(F.count(_try_cast(text, DoubleType())) == F.count(text), "double")
        .otherwise("string")
    )
    grouped = cells_df.groupBy(
        "file_id", F.get(F.lit(list(column_names)), F.col("pos")).alias("column_name")
    )
    return grouped.agg(
        inferred_type.alias("inferred_type"),
        F.count(text).alias("n_values"),
        F.count_if(text.isNull()).alias("n_missing"),
    )


def _line(all_returns: bool = False) -> Column:
    text = F.col("line_text")
    if all_returns:
        return F.rtrim(text, F.lit("\r"))
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _is_skipped(line: Column) -> Column:
    return (F.col("line_no") == 1) | (line == "")


def _structural_status(line: Column) -> Column:
    return F.when(_is_skipped(line), SKIPPED).when(F.isnull("_fields"), "bad_shape")


def _has_parse_error(column_names: Sequence[str]) -> Column:
    return reduce(
        or_, (F.isnotnull(f"_{name}") & F.isnull(name) for name in column_names)
    )


def _split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into raw fields. Return null unless there are exactly `num_fields`, each unquoted or fully quoted."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{num_fields - 1}}}\z"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        is_well_formed,
        F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ",")),
    )


def _unquote_field(field: Column) -> Column:
    """Unquote a raw field, returning null if it is one of `MISSING_TOKENS`."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(field.startswith('"'), unescaped).otherwise(field)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def _with_typed_columns(lines_df: DataFrame, line: Column, schema: str) -> DataFrame:
    """Add the `_fields` array and, for each schema column, its text as `_<column>` and its typed value."""
    struct_type = StructType.fromDDL(schema)
    text_cols = {
        f"_{name}": _unquote_field(F.get("_fields", index))
        for index, name in enumerate(struct_type.names)
    }
    split_df = lines_df.withColumn(
        "_fields", _split_fields(line, len(struct_type))
    ).withColumns(text_cols)
    return split_df.withColumns(
        {
            field.name: _try_cast(F.col(f"_{field.name}"), field.dataType)
            for field in struct_type
        }
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, returning null for invalid values."""
    if data_type == StringType():
        return text
    if data_type == DoubleType():
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    if data_type == LongType():
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    raise ValueError(
        f"uploaded columns may be STRING, DOUBLE or BIGINT, not {data_type.simpleString()}"
    )
