"""Per-group processing for skewed data, where most groups fit in one task and a few hot groups do not."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import batched, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradelens.plans.keys import has_no_hot_groups
from gradelens.plans.limits import get_hot_group_threshold, get_parallelism
from gradelens.plans.lineage import cached, keep
from gradelens.plans.lookup import CountedKeys, join_model

Transform = Callable[[DataFrame], DataFrame]
GroupSolver = Callable[[dict[str, np.ndarray]], list[dict[str, Any]]]

_RESULT_BATCH_ROWS = 5000


def apply_by_group_size(
    df: DataFrame, by: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply `ordinary` to groups that fit in one task and `hot` to the rest, then union the results.

    An ungrouped DataFrame is treated as a single hot group. `df` is scanned once by each branch, and once more to
    compute group sizes unless `by` is `CountedKeys`.
    """
    if not by:
        return hot(df)
    if has_no_hot_groups(by):
        return ordinary(df)
    hot_sizes = by.hot if isinstance(by, CountedKeys) else _find_hot_groups(df, by)
    if hot_sizes is None:
        return ordinary(df)
    hot_df, ordinary_df = split_by_groups(df, hot_sizes, by)
    return ordinary(ordinary_df).unionByName(hot(hot_df))


@contextmanager
def cached_by_size(df: DataFrame, by: Sequence[str]) -> Iterator[list[DataFrame]]:
    """Scan `df` once and cache its ordinary groups separately from its hot groups, if any.

    Ordinary groups are partitioned and sorted by their keys, so aggregations, windows and joins on those keys
    need no further shuffle. Hot groups stay distributed across all partitions.
    """
    with ExitStack() as stack:
        full_df = stack.enter_context(cached(df))
        if not by:
            yield [full_df]
            return
        hot_sizes = _find_hot_groups(full_df, by)
        *hot_dfs, ordinary_df = (
            [full_df] if hot_sizes is None else split_by_groups(full_df, hot_sizes, by)
        )
        partitioned = ordinary_df.repartition(
            get_parallelism(df.sparkSession), *by
        ).sortWithinPartitions(*by)
        parts = [stack.enter_context(cached(part)) for part in (partitioned, *hot_dfs)]
        non_empty_parts = [part for part in parts if part.count()]
        full_df.unpersist()
        yield non_empty_parts or parts[:1]


def split_by_groups(
    df: DataFrame, sizes: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that do and do not match a group in `sizes`, which holds the group keys and `count`."""
    flagged = join_model(
        df, sizes.select(*by, F.lit(True).alias("_listed")), by, "left", sizes
    )
    is_matched = F.col("_listed").isNotNull()
    return flagged.where(is_matched).drop("_listed"), flagged.where(~is_matched).drop(
        "_listed"
    )


def solve_groups(
    df: DataFrame, by: Sequence[str], solver: GroupSolver, schema: str
) -> DataFrame:
    """Apply `solver` to each group. It takes the group's columns as NumPy arrays and returns its result rows.

    Each group is processed by a single task, so the caller must bound group sizes. Many groups share an Arrow
    batch, because the per-group overhead of `applyInArrow` would exceed the cost of `solver` on small groups.
    """
    keys = list(by)
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            key | row
            for key, group in _iter_sorted_groups(batches, keys)
            for row in solver(group)
        )
        for chunk in batched(rows, _RESULT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned = df.repartition(get_parallelism(df.sparkSession) if keys else 1, *keys)
    return (
        partitioned.sortWithinPartitions(*keys) if keys else partitioned
    ).mapInArrow(solve_partition, output_schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _find_hot_groups(df: DataFrame, by: Sequence[str]) -> DataFrame | None:
    hot_sizes = keep(
        df.groupBy(*by)
        .count()
        .where(F.col("count") > get_hot_group_threshold(df.sparkSession)),
        by,
    )
    return None if hot_sizes.isEmpty() else hot_sizes


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[dict[str, Any], dict[str, np.ndarray]]]:
    """Yield each group's key and non-key columns from batches sorted by key. A group may span multiple batches."""

    def iter_slices() -> Iterator[tuple[dict[str, Any], dict[str, np.ndarray]]]:
        for batch in batches:
            value_cols = [name for name in batch.column_names if name not in keys]
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in value_cols
            }
            run_ends = (
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            )
            for start, end in pairwise(sorted({0, *run_ends, batch.num_rows})):
                key = {name: batch[name][start].as_py() for name in keys}
                yield key, {name: column[start:end] for name, column in arrays.items()}

    for key, group_slices in groupby(iter_slices(), lambda item: item[0]):
        parts = [columns for _, columns in group_slices]
        yield key, {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
