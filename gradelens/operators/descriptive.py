"""Descriptive statistics, frequencies and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.numeric import (
    bin_number,
    stable_mean,
    finite_or_null,
    linspace_point,
    natural_sort_keys,
)
from gradelens.operators.preparation import filter_complete_rows, stack_columns
from gradelens.operators.quantiles import (
    compute_distributed_quantiles,
    quantile_aggregates,
    compute_table_quantiles,
)
from gradelens.plans.expansion import explode_range
from gradelens.plans.groups import apply_by_group_size
from gradelens.plans.lineage import keep, materialize
from gradelens.plans.lookup import join_model, join_on_group_keys
from gradelens.plans.ordering import with_row_number

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
HISTOGRAM_BINS = 15
PREVIEW_ROWS = 5


def moment_aggregates(value: Column) -> list[Column]:
    """Return batch and streaming aggregates for `n`, `mean`, `std_dev`, `variance`, `minimum` and `maximum`.

    Uses the sample standard deviation (n - 1), which is null for a single value and exactly 0 for several equal values.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    variance = F.when(is_constant, 0.0).otherwise(F.var_samp(value))
    return [
        F.count(value).alias("n"),
        stable_mean(value).alias("mean"),
        F.sqrt(variance).alias("std_dev"),
        variance.alias("variance"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `moment_aggregates` and the exact `q1`, `median` and `q3`, with one row per group and `column_name`.

    Without grouping keys, every column gets a row. With them, a group omits columns for which it has no values.
    """
    if not by:
        return _describe_table(df, columns)
    keys = [*by, "column_name"]
    value = F.col("value")

    def describe_ordinary_groups(rows: DataFrame) -> DataFrame:
        values = stack_columns(rows, columns, by)
        return values.groupBy(*keys).agg(
            *moment_aggregates(value), *quantile_aggregates("value", QUARTILES)
        )

    def describe_hot_groups(rows: DataFrame) -> DataFrame:
        values = stack_columns(rows, columns, by)
        quartiles = compute_distributed_quantiles(values, "value", QUARTILES, keys)
        return join_on_group_keys(
            values.groupBy(*keys).agg(*moment_aggregates(value)), quartiles, keys
        )

    return apply_by_group_size(
        df.select(*by, *columns), by, describe_ordinary_groups, describe_hot_groups
    )


def estimate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `describe` in a single pass, with a quartile rank error of at most `rank_error` * n."""
    # Merging sketches across many tasks adds error, so request higher accuracy than the guaranteed bound.
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), accuracy=round(4 / rank_error)
    )
    values = stack_columns(df, columns, by).groupBy(*by, "column_name")
    return values.agg(*moment_aggregates(F.col("value")), *_quartile_columns(quartiles))


def fit_moments(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute `moment_aggregates` for one column in a single pass."""
    return keep(
        filter_complete_rows(df, [column])
        .groupBy(*by)
        .agg(*moment_aggregates(F.col(column))),
        by,
    )


def fit_summary(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Run `describe` on one column to build the summary used by the histogram and the outlier rules."""
    return keep(describe(df, [column], by).drop("column_name"), by)


def histogram(
    df: DataFrame,
    column: str,
    summary: DataFrame,
    by: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute `bin_no`, `lower_edge`, `upper_edge` and `count` for equal-width bins, including empty bins.

    The range of a constant column is padded by 0.5 on each side. The summary columns are repeated in each row.
    """
    padding = F.when(F.col("minimum") == F.col("maximum"), 0.5).otherwise(0.0)
    ranges = summary.filter(F.col("n") > 0).withColumns(
        {"_low": F.col("minimum") - padding, "_high": F.col("maximum") + padding}
    )
    low = F.col("_low")
    high = F.col("_high")
    bin_no = F.col("bin_no")
    values = join_model(
        filter_complete_rows(df, [column]).select(*by, column),
        ranges.select(*by, low, high),
        by,
    )
    counts = values.groupBy(
        *by, bin_number(F.col(column), low, high, bins).alias("bin_no")
    ).count()
    all_bins = join_on_group_keys(
        explode_range(ranges, "bin_no", 1, bins), counts, [*by, "bin_no"], "left"
    )
    return all_bins.withColumns(
        {
            "lower_edge": linspace_point(low, high, bin_no - 1, bins + 1),
            "upper_edge": linspace_point(low, high, bin_no, bins + 1),
            "count": F.coalesce("count", F.lit(0)),
        }
    ).drop("_low", "_high")


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each non-null value and assign `list_rank` by descending `count`, breaking ties by value."""
    counts = materialize(
        df.filter(F.col(column).isNotNull()).groupBy(*by, column).count()
    )
    return with_row_number(counts, "list_rank", [F.desc("count"), F.col(column)], by)


def top_n_per_group(
    df: DataFrame,
    rank_col: str,
    order: Sequence[Column],
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's first `n` rows in ascending `order`, numbered in `rank_col`. Tasks emit only their local top n."""
    if by:
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        return ranked.filter(F.col(rank_col) <= n)
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank_col)
    )


def preview(
    df: DataFrame, key: str, by: Sequence[str] = (), n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each group's first `n` rows in natural sort order of `key`, numbered in `row_no`."""
    return top_n_per_group(df, "row_no", natural_sort_keys(key), n, by)


def _quartile_columns(quartiles: Column) -> list[Column]:
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def _describe_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    quartiles = compute_table_quantiles(df, columns, list(QUARTILES.values()))
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *moment_aggregates(finite_or_null(name)),
            *_quartile_columns(F.lit(quartiles.get(name)).cast("array<double>")),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("rows")).select(F.inline("rows"))
