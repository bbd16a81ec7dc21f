"""Helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradelens.plans.limits import BROADCAST_BYTES_KEY, HOT_GROUP_ROWS_KEY
from gradelens.plans.lineage import create_local_df

# Force small tables to use the large-data query plans: groups are treated as hot keys, most models exceed
# the broadcast threshold, and sorts span several partitions.
LARGE_DATA_CONF = {
    HOT_GROUP_ROWS_KEY: "40",
    BROADCAST_BYTES_KEY: "150",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}

Rows = DataFrame | pd.DataFrame | pa.Table | Sequence[Mapping[str, Any]]


def create_df(
    spark: SparkSession, ddl: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def columns(spark: SparkSession, **values: Any) -> DataFrame:
    """Create a DataFrame from the given column arrays, adding a 1-based `id` column."""
    num_rows = len(next(iter(values.values())))
    return spark.createDataFrame(
        pa.table({"id": pa.array(range(1, num_rows + 1), pa.int64()), **values})
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator[int]]:
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def to_records(rows: Rows) -> list[dict[str, Any]]:
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        rows.to_pylist() if isinstance(rows, pa.Table) else [dict(row) for row in rows]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_single_row(rows: Rows) -> dict[str, Any]:
    [row] = to_records(rows)
    return row


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within a relative or absolute tolerance."""
    actual_rows = to_records(actual)
    expected_rows = to_records(expected)
    assert len(actual_rows) == len(expected_rows)
    float_cols = {
        name
        for row in actual_rows + expected_rows
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict[str, Any]) -> tuple:
        non_float_values = [
            str(row[name]) for name in sorted(row) if name not in float_cols
        ]
        return non_float_values, [
            round(row[name] or 0.0, 5) for name in sorted(float_cols)
        ]

    for left, right in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert left.keys() == right.keys()
        mismatched_cols = [
            name
            for name in left
            if not _values_match(left[name], right[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  found  {left}\n  wanted {right}"


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right
