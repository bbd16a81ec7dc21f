"""Access a directory of Parquet test tables through Spark, DuckDB and pandas."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from gradelens.queries import Query
from tests.support.awkward import TABLE_SCHEMAS

MEASURES = ["average_grade", "attendance"]

_QUERY_EXECUTOR = ThreadPoolExecutor()


@dataclass(eq=False)
class Tables:
    """A test dataset. Planning dominates query time at this size, so queries also run concurrently on `companions`."""

    spark: SparkSession
    folder: Path
    companions: Sequence[Tables] = ()

    def run(self, query: Query) -> pa.Table:
        for tables in self.companions:
            _submit_query(query, tables.spark, tables.folder)
        return _submit_query(query, self.spark, self.folder).result()

    def result(self, query: Query) -> pd.DataFrame:
        return self.run(query).to_pandas()

    def sql(self, sql_text: str) -> pa.Table:
        # A single thread fixes the summation order, which keeps floating-point results deterministic.
        with duckdb.connect(config={"threads": 1}) as connection:
            for table_name in TABLE_SCHEMAS:
                connection.from_arrow(
                    pq.read_table(self.folder / f"{table_name}.parquet")
                ).create(table_name)
            return connection.sql(sql_text).to_arrow_table()

    def read(self, table_name: str) -> pd.DataFrame:
        nullable_dtypes = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}
        return pq.read_table(self.folder / f"{table_name}.parquet").to_pandas(
            types_mapper=nullable_dtypes.get
        )

    @cached_property
    def students(self) -> pd.DataFrame:
        return self.read("students")

    @cached_property
    def complete(self) -> pd.DataFrame:
        return filter_finite_measures(self.students)

    @cached_property
    def labelled(self) -> pd.DataFrame:
        with_major = self.complete.dropna(subset="major")
        return with_major.assign(label=(with_major.major == "scientific").astype(int))

    @cached_property
    def newcomers(self) -> pd.DataFrame:
        """Newcomers deduplicated by ID, with non-finite measures replaced by NaN."""
        deduped = self.read("newcomers").drop_duplicates("newcomer_id")
        return deduped.assign(
            **{
                name: deduped[name].where(np.isfinite(deduped[name]))
                for name in MEASURES
            }
        )


@cache
def _submit_query(query: Query, spark: SparkSession, folder: Path) -> Future[pa.Table]:
    return _QUERY_EXECUTOR.submit(lambda: query(spark, str(folder)).toArrow())


def filter_finite_measures(students: pd.DataFrame) -> pd.DataFrame:
    return students[np.isfinite(points(students)).all(axis=1)]


def points(students: pd.DataFrame) -> np.ndarray:
    return students[MEASURES].to_numpy(float)


def xy(students: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return students.attendance.to_numpy(), students.average_grade.to_numpy()


def finite_values(df: pd.DataFrame, column: str) -> np.ndarray:
    return df[column].to_numpy()[np.isfinite(df[column])]
