"""Queries that apply the same operators to order totals, where nearly all values are distinct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.operators.correlation import spearman
from gradelens.operators.outliers import iqr_outliers
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.regression import fit_line
from gradelens.plans.lineage import stage
from gradelens.plans.lookup import join_on_group_keys
from gradelens.sources.tables import read_table

ORDER = "l_orderkey"
PRICE = "l_extendedprice"
QUANTITY = "l_quantity"


def basket_value_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose total value, in thousands, is outside the exact IQR fences."""
    line_items_df = filter_complete_rows(read_table(spark, sf_dir, "lineitem"), [PRICE])
    return iqr_outliers(
        stage(line_items_df.groupBy(ORDER).agg(_basket_value())), "basket_value"
    )


def basket_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations and the least-squares fit of order value against quantity."""
    line_items_df = filter_complete_rows(
        read_table(spark, sf_dir, "lineitem"), [QUANTITY, PRICE]
    )
    baskets_df = stage(
        line_items_df.groupBy(ORDER)
        .agg(_exact_sum(QUANTITY).alias("quantity"), _basket_value())
        .drop(ORDER)
    )
    regression_df = fit_line(baskets_df, "quantity", "basket_value").drop("n")
    stats_df = join_on_group_keys(
        spearman(baskets_df, "quantity", "basket_value"), regression_df, []
    )
    is_correlation_defined = F.col("pearson_r").isNotNull()
    regression_cols = (
        F.when(is_correlation_defined, F.col(name)).alias(name)
        for name in ("slope", "intercept", "rmse")
    )
    return stats_df.select("n", "pearson_r", "spearman_rho", *regression_cols)


def _exact_sum(column: str) -> Column:
    """Sum amounts after rounding each one half up to cents.

    Whole cents sum exactly, so equal totals produce identical doubles regardless of row order. Spark's
    `round` is slow, so it is applied only to amounts with fractional cents.
    """
    amount = F.col(column)
    rounded_amount = F.when(round_half_even(amount, 2) == amount, amount).otherwise(
        F.round(amount, 2)
    )
    return F.sum(F.rint(rounded_amount * 100)) / 100


def _basket_value() -> Column:
    return (_exact_sum(PRICE) / 1000).alias("basket_value")
