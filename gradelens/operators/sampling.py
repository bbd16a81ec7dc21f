"""Exact-size random samples and train/test splits, plus time-based splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.draws import uniform
from gradelens.plans.keys import extend_group_keys
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import join_model
from gradelens.settings import SEED, StudySettings

TRAIN = "train"
TEST = "test"

# The q-th smallest of n uniform draws is within 5/sqrt(n) of q/n, except with probability below 1e-21.
_CUTOFF_SLACK = 5.0
_MAX_PERIODS = 10_000


def sample_fixed_size(
    df: DataFrame, key: str, sample_size: int, by: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Uniformly sample `sample_size` rows per group, or all rows if fewer; `population` is the group size."""
    quotas = (
        df.groupBy(*by)
        .count()
        .withColumn("quota", F.least("count", F.lit(sample_size)))
    )
    return _with_sample_flag(df, key, quotas, by, seed).filter("_drawn").drop("_drawn")


def stratified_split(
    df: DataFrame,
    key: str,
    label: str = "label",
    by: Sequence[str] = (),
    test_size: float = StudySettings.test_size,
    seed: int = SEED,
    class_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a random `split` column, 'train' or 'test', stratified by the 0/1 label.

    Each group gets exactly ceil(test_size * n) test rows, and the positive class gets a proportional share,
    rounded half up. The assignment depends only on the seed and the keys, which must be unique within a group.
    Pass the per-group result of `class_count_aggregates` as `class_counts` to avoid an extra pass.
    """
    n = F.col("n")
    n_positive = F.col("n_positive")
    n_test = F.col("n_test")
    class_counts = (
        df.groupBy(*by).agg(*class_count_aggregates(label))
        if class_counts is None
        else class_counts
    )
    class_counts = class_counts.filter(n > 0).withColumn(
        "n_test", compute_test_count(n, test_size)
    )
    n_test_positive = _integer_divide(
        _widen_count(2 * n_test) * _widen_count(n_positive) + n, 2 * n
    )

    def build_stratum(label_value: int, count: Column, quota: Column) -> Column:
        return F.struct(
            F.lit(label_value).alias(label), count.alias("count"), quota.alias("quota")
        )

    strata = F.array(
        build_stratum(1, n_positive, n_test_positive),
        build_stratum(0, n - n_positive, n_test - n_test_positive),
    )
    flagged_df = _with_sample_flag(
        df,
        key,
        class_counts.select(*by, F.inline(strata)),
        extend_group_keys(by, label, 2),
        seed,
    )
    return flagged_df.withColumn(
        "split", F.when(F.col("_drawn"), TEST).otherwise(TRAIN)
    ).drop("_drawn", "population")


def class_count_aggregates(label: str = "label") -> list[Column]:
    """Return the aggregate expressions for `n` and `n_positive`."""
    return [F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("n_positive")]


def compute_test_count(n: Column, test_size: float) -> Column:
    """Compute ceil(test_size * n) with integer arithmetic, since 0.07 * 100 exceeds 7 in floating point."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    test_fraction = Fraction(test_size).limit_denominator(10**6)
    return _integer_divide(
        _widen_count(n) * test_fraction.numerator + (test_fraction.denominator - 1),
        F.lit(test_fraction.denominator),
    )


def split_by_latest_period(df: DataFrame, period: str) -> DataFrame:
    """Add `split`: 'test' for the latest period and 'train' for earlier ones. Rows with a null period are dropped."""
    dated_df = df.filter(F.col(period).isNotNull())
    latest_period = dated_df.agg(F.max(period)).first()[0]
    return dated_df.withColumn(
        "split", F.when(F.col(period) == latest_period, TEST).otherwise(TRAIN)
    )


def build_expanding_folds(df: DataFrame, period: str) -> DataFrame:
    """Build expanding-window training folds by replicating each row into every period later than its own."""
    dated_df = df.filter(F.col(period).isNotNull())
    periods = [
        row[0] for row in dated_df.select(period).distinct().take(_MAX_PERIODS + 1)
    ]
    if len(periods) > _MAX_PERIODS:
        raise ValueError(
            f"{period} has over {_MAX_PERIODS} values; use a coarser period"
        )
    folds = F.lit(periods).cast(f"array<{df.schema[period].dataType.simpleString()}>")
    exploded_df = dated_df.withColumn("_fold", F.explode(folds)).filter(
        F.col("_fold") > F.col(period)
    )
    return exploded_df.withColumn(period, F.col("_fold")).drop("_fold")


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == TRAIN)


def filter_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == TEST)


def _with_sample_flag(
    df: DataFrame, key: str, quotas: DataFrame, by: Sequence[str], seed: int
) -> DataFrame:
    """Flag as `_drawn` the `quota` rows with the lowest random values among each group's `count` rows.

    The values are uniform, so the cutoff falls in a narrow, known band. Only that band, about
    10 * sqrt(count) rows, is shuffled and sorted; the rows below it are only counted.
    """
    random_value = uniform("ticket", F.lit(seed).cast("bigint"), key)
    sort_key = F.struct(random_value.alias("ticket"), F.col(key))
    quotas = keep(quotas, by)
    expected_cutoff = F.try_divide("quota", "count")
    slack = F.try_divide(F.lit(_CUTOFF_SLACK), F.sqrt("count"))

    candidates = join_model(df.select(*by, key), quotas, by, sizes=quotas).filter(
        random_value <= expected_cutoff + slack
    )
    candidate_cutoff = F.when(random_value >= expected_cutoff - slack, sort_key).alias(
        "_cutoff"
    )
    band_counts = candidates.groupBy(
        *by, "quota", F.col("count").alias("population"), candidate_cutoff
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by).orderBy(F.asc_nulls_first("_cutoff"))
    )
    reaches_quota = F.col("quota").between(
        F.col("taken") - F.col("count") + 1, F.col("taken")
    )
    cutoffs = band_counts.withColumn("taken", cumulative_count).filter(reaches_quota)

    joined_df = join_model(
        df, keep(cutoffs.select(*by, "population", "_cutoff"), by), by, "left", quotas
    )
    return joined_df.withColumn(
        "_drawn", F.coalesce(sort_key <= F.col("_cutoff"), F.lit(False))
    ).drop("_cutoff")


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow."""
    return count.cast("decimal(18,0)")


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)
