"""Row filtering, clipping and label encoding applied before analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import clip, finite_or_null, is_finite
from gradelens.plans.ordering import compute_value_runs


def all_finite(columns: Sequence[str]) -> Column:
    return reduce(and_, map(is_finite, columns))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all the given columns are finite."""
    return df.filter(all_finite(columns))


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null, without dropping rows."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def stack_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into one row of `id_columns`, `column_name` and `value` per finite value."""
    structs = [
        F.struct(F.lit(name).alias("column_name"), finite_or_null(name).alias("value"))
        for name in columns
    ]
    return df.select(*id_columns, F.inline(F.array(*structs))).filter(
        F.col("value").isNotNull()
    )


def compute_column_runs(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Apply `compute_value_runs` to several columns in a single sort, keyed by `column_name`."""
    return compute_value_runs(
        stack_columns(df, columns, by), "value", [*by, "column_name"]
    )


def clip_columns(df: DataFrame, limits: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clip each column to its (low, high) limits; `was_clipped` flags rows where any value was clipped."""
    is_out_of_range = reduce(
        or_, (~finite_or_null(name).between(*bounds) for name, bounds in limits.items())
    )
    clipped_columns = {
        name: clip(finite_or_null(name), *bounds) for name, bounds in limits.items()
    }
    return df.withColumns(
        {**clipped_columns, "was_clipped": F.coalesce(is_out_of_range, F.lit(False))}
    )


def encode_label(df: DataFrame, target: str, positive_class: str) -> DataFrame:
    """Add `label`: 1 where the target exactly matches the positive class, otherwise 0 (including nulls)."""
    return df.withColumn("label", F.col(target).eqNullSafe(positive_class).cast("int"))
