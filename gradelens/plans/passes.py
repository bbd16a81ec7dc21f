"""Iterative model fitting for groups too large for a single task, sharing each pass over the data across fits.

A fit is a generator that yields aggregation requests and receives their results over all rows of its group. Passes do
not shuffle the rows: each task computes partial aggregates for its partition, which are merged by tree aggregation.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import (
    Callable,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelens.kernels.fitting import AggregationRequest, run_fit, combine_fits
from gradelens.plans.groups import union_all
from gradelens.plans.lineage import create_local_df, materialize, stage
from gradelens.plans.lookup import CountedKeys

ColumnArrays = dict[str, np.ndarray]
QueriesBySlot = Mapping[int, Mapping[Hashable, AggregationRequest]]
GroupFit = Generator[
    Mapping[Hashable, AggregationRequest], Mapping[Hashable, Any], list[dict[str, Any]]
]

# Approximate number of groups fitted in the same passes, sharing the memory available for aggregates.
GROUPS_PER_PASS = 128
# Maximum number of task results merged by a single task or by the driver.
_FAN_IN = 8
_CHUNK_ROWS = 2**18
_TOTALS_SCHEMA = "task INT, totals BINARY"


def fit_iteratively(
    df: DataFrame, by: Sequence[str], create_fit: Callable[[int], GroupFit], schema: str
) -> DataFrame:
    """Run one fit per group and return the result rows. `create_fit` receives the number of groups in the batch.

    A fit yields aggregation requests keyed by name, and receives no results if its group is empty. `df` is read once
    per pass, so it should be materialized or cached. If the groups span several batches, `df` is first staged
    partitioned by batch, so that each pass reads only its own partition.
    """
    spark, slot = df.sparkSession, _slot(by)
    output_schema = StructType(
        [*(df.schema[key] for key in by), *StructType.fromDDL(schema)]
    )
    if not by:
        groups_df = create_local_df(spark, [{}], "whole INT")
    elif isinstance(by, CountedKeys) and by.hot is not None:
        groups_df = by.hot
    else:
        groups_df = materialize(df.select(*by).distinct())
    n_batches = math.ceil(groups_df.count() / GROUPS_PER_PASS) if by else 1
    batch_col = F.pmod("_slot", F.lit(n_batches)) if n_batches > 1 else F.lit(0)
    groups_df, input_df = groups_df.select(*by, slot), df.select(
        *df.drop(*by).columns, slot
    ).withColumn("batch", batch_col)
    input_df = stage(input_df, partition_by=["batch"]) if n_batches > 1 else input_df

    def fit_batch(batch_id: int) -> DataFrame:
        keys_by_slot = {
            group["_slot"]: group.asDict()
            for group in groups_df.filter(batch_col == batch_id).collect()
        }
        batch_df = input_df.filter(F.col("batch") == batch_id).drop("batch")
        fits = combine_fits(
            {slot_id: create_fit(len(keys_by_slot)) for slot_id in keys_by_slot}
        )
        results = run_fit(
            fits, partial(_run_pass, batch_df, batch_df.rdd.getNumPartitions())
        )
        result_df = create_local_df(
            spark,
            [
                keys_by_slot[slot_id] | row
                for slot_id in keys_by_slot
                for row in results[slot_id]
            ],
            output_schema,
        )
        return materialize(result_df) if n_batches > 1 else result_df

    return union_all(map(fit_batch, range(max(n_batches, 1))))


def _slot(by: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *by, *map(F.isnull, by)).alias("_slot")


def _run_pass(rows: DataFrame, tasks: int, questions: QueriesBySlot) -> dict[int, dict]:
    """Run one aggregation pass. Partial aggregates are merged in partition order, regardless of completion order."""
    partials_df = rows.mapInArrow(
        partial(_aggregate_partition, questions), _TOTALS_SCHEMA
    )
    while tasks > _FAN_IN:
        tasks = math.ceil(tasks / _FAN_IN)
        repartitioned_df = partials_df.repartitionById(
            tasks, F.expr(f"int(task div {_FAN_IN})")
        )
        partials_df = repartitioned_df.mapInArrow(
            lambda batches: _serialize_totals(_merge_task_totals(questions, batches)),
            _TOTALS_SCHEMA,
        )
    return _merge_task_totals(questions, partials_df.toArrow().to_batches())


def _aggregate_partition(
    questions: QueriesBySlot, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = (
        (slot, rows)
        for chunk in _iter_chunks(batches)
        for slot, rows in _split_by_slot(chunk)
        if slot in questions
    )
    partials = (
        {slot: {name: request.ask(rows) for name, request in questions[slot].items()}}
        for slot, rows in groups
    )
    return _serialize_totals(_sum_partials(questions, partials))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_slot(chunk: pa.Table) -> Iterator[tuple[int, ColumnArrays]]:
    columns = {name: chunk[name].to_numpy() for name in chunk.column_names}
    slots = columns.pop("_slot")
    sort_order = np.argsort(slots, kind="stable")
    for indices in np.split(sort_order, np.flatnonzero(np.diff(slots[sort_order])) + 1):
        yield int(slots[indices[0]]), {
            name: values[indices] for name, values in columns.items()
        }


def _sum_partials(
    questions: QueriesBySlot, partials: Iterable[dict[int, dict]]
) -> dict[int, dict]:
    totals = {slot: {} for slot in questions}
    for slot, aggregates in (
        item for partial_result in partials for item in partial_result.items()
    ):
        acc = totals[slot]
        for name, value in aggregates.items():
            acc[name] = (
                questions[slot][name].merge(acc[name], value) if name in acc else value
            )
    return totals


def _merge_task_totals(
    questions: QueriesBySlot, batches: Iterable[pa.RecordBatch]
) -> dict[int, dict]:
    partials = sorted(
        (row["task"], row["totals"]) for batch in batches for row in batch.to_pylist()
    )
    return _sum_partials(
        questions, (pickle.loads(serialized) for _, serialized in partials)
    )


def _serialize_totals(totals: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch({"task": partition_id, "totals": [pickle.dumps(totals)]})
