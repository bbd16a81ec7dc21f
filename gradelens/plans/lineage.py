"""Checkpointing, staging and caching helpers that compute a result once and tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradelens.plans.keys import is_low_cardinality
from gradelens.sources import files

_STAGED_PATHS: ContextVar[list[str]] = ContextVar("staged paths")
# By default, Parquet buffers 100 rows before checking their size.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="gradelens-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the staging directory."""
    get_staging_dir(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame,
    compression: str = "snappy",
    partition_by: Sequence[str] = (),
    large_rows: bool = False,
) -> DataFrame:
    """Write `df` to Parquet and read it back. Prefer this to `materialize` when large tables need column pruning.

    Each table is written to a new directory, which is deleted when the application exits. Set `large_rows` for
    megabyte-sized rows, so that writers and readers buffer only a few rows at a time.
    """
    path = new_staging_path(df.sparkSession, "staged")
    writer = df.write.options(**_LARGE_ROW_OPTIONS) if large_rows else df.write
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    files.remove_at_exit(df.sparkSession, path)
    _STAGED_PATHS.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_result(
    compute: Callable[[], DataFrame],
    compression: str = "snappy",
    large_rows: bool = False,
) -> DataFrame:
    """Stage the result of `compute`, then delete any intermediate tables it staged."""
    intermediate_paths: list[str] = []
    token = _STAGED_PATHS.set(intermediate_paths)
    try:
        result_df = compute()
    finally:
        _STAGED_PATHS.reset(token)
    staged_df = stage(result_df, compression, large_rows=large_rows)
    for path in intermediate_paths:
        files.remove(result_df.sparkSession, path)
    return staged_df


def keep(model: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize a table with a few rows per `by` group, in driver memory if the keys are low-cardinality."""
    if not is_low_cardinality(by):
        return materialize(model)
    return (
        model
        if is_local_relation(model)
        else model.sparkSession.createDataFrame(model.toArrow(), model.schema)
    )


def is_local_relation(df: DataFrame) -> bool:
    """Return whether `df` is a `LocalRelation` (e.g. after an ungrouped `keep`), so reading it triggers no job."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def create_local_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from `rows`, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lost partitions are recomputed from the lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
