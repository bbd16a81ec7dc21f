"""Helpers for joining per-group statistics or models to the rows of each group."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from gradelens.plans.keys import BoundedKeys, is_low_cardinality, has_no_hot_groups
from gradelens.plans.limits import get_broadcast_threshold, get_hot_group_threshold
from gradelens.plans.lineage import is_local_relation, create_local_df, materialize

_WORD_BYTES = 8


class CountedKeys(BoundedKeys):
    """Group keys with precomputed group counts, so that downstream plans do not need to recount.

    Can be passed as `by` for any subset of the rows counted in `sizes`, which must not contain null keys.
    `hot` holds the keys and `count` of the hot groups, or None if there are none.
    """

    hot: DataFrame | None

    def __new__(cls, by: Sequence[str], sizes: DataFrame) -> CountedKeys:
        is_hot = F.col("count") > get_hot_group_threshold(sizes.sparkSession)
        n_groups, n_hot = sizes.agg(F.count("*"), F.count_if(is_hot)).first()
        keys = super().__new__(cls, by, n_groups, none_hot=not n_hot)
        keys.hot = sizes.filter(is_hot) if n_hot else None
        return keys


class _TableStats(NamedTuple):
    rows: int
    bytes: int
    has_null_key: bool


def join_model(
    df: DataFrame,
    model: DataFrame,
    by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `df` to `model`, which has one row per `by` key, handling key skew.

    A model within the broadcast threshold is broadcast. Otherwise only its rows for the hot keys are broadcast and
    the remaining keys use a sort-merge join, so no hot key is shuffled to a single task. Key frequencies are
    computed from `df` unless `sizes` (the keys and their `count`) is given; it is required for streaming input.
    If `has_no_hot_groups(by)`, the sort-merge join is enough, and rows already partitioned by key are not shuffled.

    The model is read more than once, so it should already be materialized; see `keep`.
    """
    if conflicting_columns := set(df.columns) & set(model.columns) - set(by):
        raise ValueError(
            f"rename the columns {sorted(conflicting_columns)}: the model that is applied uses these names"
        )
    if not by:
        return _join_as_literals(df, model, how)
    stats = _compute_table_stats(model, by)
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    # Null-safe equality makes a hash join three times slower, so use it only if the model has a null key.
    join = partial(_join, by=by, match_nulls=stats.has_null_key)
    if stats.bytes <= broadcast_threshold:
        return join(df, F.broadcast(model), how=how)
    if has_no_hot_groups(by):
        return join(df, model.hint("merge"), how=how)

    # At most `max_hot_keys` keys can each exceed 1 / max_hot_keys of the rows, and that many fit in a broadcast.
    max_hot_keys = stats.rows * broadcast_threshold // stats.bytes
    sizes = materialize(df.groupBy(*by).count()) if sizes is None else sizes
    total_rows = sizes.agg(F.sum("count")).first()[0]
    hot_keys = F.broadcast(
        materialize(
            sizes.filter(F.col("count") * float(max_hot_keys) > total_rows).select(*by)
        )
    )
    hot_models = F.broadcast(join(model, hot_keys, how="left_semi"))
    hot_df = join_on_group_keys(df, hot_keys, by, "left_semi") if how == "left" else df
    non_hot_df = (
        join_on_group_keys(df, hot_keys, by, "left_anti")
        if how == "left"
        else join(df, hot_keys, how="left_anti")
    )
    return join(hot_df, hot_models, how=how).unionByName(
        join(non_hot_df, model.hint("merge"), how=how)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized `df` if it fits the threshold. Intended for one-to-one joins, which have no skew."""
    return (
        F.broadcast(df)
        if _compute_table_stats(df, []).bytes
        <= get_broadcast_threshold(df.sparkSession)
        else df
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, listed: bool = True
) -> DataFrame:
    """Semi-join `df` to the materialized `keys_df` on `key`, or anti-join if `listed` is false.

    If string keys are too large to broadcast, a bitmap of their hashes that fits the threshold is broadcast instead.
    Only rows whose bit is set are shuffled and compared exactly. In that case the anti join reads `df` twice.
    """
    keys_df = keys_df.select(key)
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    how = "left_semi" if listed else "left_anti"
    if _compute_table_stats(keys_df, []).bytes <= broadcast_threshold:
        return df.join(F.broadcast(keys_df), key, how)
    if not df.schema[key].dataType == keys_df.schema[key].dataType == StringType():
        return df.join(keys_df, key, how)

    word_index = F.pmod(
        F.shiftright(F.xxhash64(key), 6),
        F.lit(max(broadcast_threshold // (3 * _WORD_BYTES), 1)),
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.xxhash64(key).bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_bit_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    # Use a left join because Spark would push a semi or anti join below the bitmap filter.
    candidates_df = probed_df.filter(is_bit_set).join(
        keys_df.distinct().withColumn("_listed", F.lit(True)), key, "left"
    )
    filtered_df = candidates_df.filter(F.isnotnull("_listed") == listed).select(
        *df.columns
    )
    return (
        filtered_df
        if listed
        else filtered_df.unionByName(probed_df.filter(~is_bit_set).select(*df.columns))
    )


def join_on_group_keys(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on group keys with null-safe equality, consistent with how `groupBy` treats nulls.

    If `by` is empty, `right` must have at most one row. Its values are added as literals, which avoids a join and
    allows predicate pushdown for filters that use them.
    """
    return (
        _join(left, right, by, how, match_nulls=True)
        if by
        else _join_as_literals(left, right, how)
    )


def colocate_groups(model: DataFrame, by: Sequence[str]) -> DataFrame:
    """Put each small group of a materialized table in a single partition for downstream windows and aggregations.

    This takes one shuffle, or none if the keys are low-cardinality.
    """
    return model.coalesce(1) if is_low_cardinality(by) else model.repartition(*by)


def with_group_aggregates(
    model: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level `aggregates` to every row, using one aggregation and no join. Groups must be small."""
    collected_rows = F.collect_list(F.struct(*model.columns)).alias("_rows")
    aggregated_df = model.groupBy(*by).agg(
        collected_rows, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(F.inline("_rows"), *aggregates)


def get_column_max(model: DataFrame, column: str) -> int | None:
    """Return the maximum of a materialized model's integer column without a shuffle, or None if it has no values."""
    values_df = model.select(column).dropna()
    candidates = (
        values_df.collect()
        if is_local_relation(values_df)
        else values_df.orderBy(F.desc(column)).take(1)
    )
    return max((value for (value,) in candidates), default=None)


def left_join_all(
    groups_df: DataFrame, right_dfs: Iterable[DataFrame], by: Sequence[str]
) -> DataFrame:
    """Left-join each of `right_dfs` to `groups_df`, leaving nulls for unmatched groups.

    All inputs have at most one row per group, so a union and aggregation (one shuffle) replace the separate joins.
    """
    unioned_df = groups_df.withColumn("_listed", F.lit(True))
    for right_df in right_dfs:
        unioned_df = unioned_df.unionByName(right_df, allowMissingColumns=True)
    agg_exprs = (
        F.any_value(name, True).alias(name) for name in unioned_df.drop(*by).columns
    )
    return (
        colocate_groups(unioned_df, by)
        .groupBy(*by)
        .agg(*agg_exprs)
        .filter("_listed")
        .drop("_listed")
    )


def _join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in by}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    conditions = [
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _compute_table_stats(df: DataFrame, by: Sequence[str]) -> _TableStats:
    has_fixed_width = all(
        isinstance(field.dataType, NumericType | BooleanType) for field in df.schema
    )
    if isinstance(by, BoundedKeys) and has_fixed_width:
        upper_bound = _TableStats(
            by.n_groups,
            by.n_groups * _WORD_BYTES * (len(df.columns) + 1),
            has_null_key=False,
        )
        if isinstance(by, CountedKeys) or upper_bound.bytes <= get_broadcast_threshold(
            df.sparkSession
        ):
            return upper_bound
    row_bytes = _estimate_value_bytes(F.struct(*df.columns), df.schema)
    has_null_key = reduce(or_, map(F.isnull, by), F.lit(False))
    if is_local_relation(df):
        rows = df.select(
            row_bytes.alias("width"), has_null_key.alias("null_key")
        ).collect()
        return _TableStats(
            len(rows), sum(row.width for row in rows), any(row.null_key for row in rows)
        )
    return _TableStats(
        *df.agg(
            F.count("*"),
            F.coalesce(F.sum(row_bytes), F.lit(0)),
            F.count_if(has_null_key) > 0,
        ).first()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes as one word per value, plus the contents of string, binary and nested values."""
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, word_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(word_bytes + F.octet_length(value), word_bytes)
    return word_bytes


def _join_as_literals(df: DataFrame, model: DataFrame, how: str) -> DataFrame:
    model_rows = [row.asDict(recursive=True) for row in model.take(2)]
    if len(model_rows) > 1:
        raise ValueError(
            "the model has several rows; pass the columns it is grouped by as `by`"
        )

    def to_literal(field: StructField) -> Column:
        value = model_rows[0][field.name] if model_rows else None
        if isinstance(value, list | dict):
            return create_local_df(
                df.sparkSession, model_rows, StructType([field])
            ).scalar()
        return F.lit(value).cast(field.dataType)

    joined_df = df.withColumns(
        {field.name: to_literal(field) for field in model.schema}
    )
    return joined_df if model_rows or how == "left" else joined_df.filter(F.lit(False))
