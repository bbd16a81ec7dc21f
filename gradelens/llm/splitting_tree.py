"""Allocate each source's blocks to shards as a global shuffle would, in Spark SQL and using only the block counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.draws import uniform
from gradelens.plans.limits import get_parallelism

# A hypergeometric distribution has less than 1e-15 of its mass further from the mean than this many standard
# deviations plus this margin.
_DEVIATIONS, _MARGIN = 9, 25
_LEVELS_PER_SHUFFLE = 6


def split_quotas(counts_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the per-source block counts in the `counts` array of the single-row `counts_df` across `n_shards` shards.

    Each node of a binary tree over the shards assigns a multivariate hypergeometric sample of its blocks to its left
    child and the rest to its right child. Per-source totals are preserved exactly, and shard sizes differ by at most
    one block. Each output row assigns `count` blocks of source `source_index`, starting at block `first`, to `shard`.
    """
    nodes_df = counts_df.select(
        F.lit(0).alias("low"),
        F.lit(n_shards).alias("high"),
        "counts",
        F.transform("counts", lambda count: count * 0).alias("firsts"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = _split_nodes(nodes_df, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes_df = nodes_df.repartition(
                min(2**level, get_parallelism(counts_df.sparkSession)), "low"
            )
    quotas_df = nodes_df.select(
        "low",
        F.posexplode(F.arrays_zip("firsts", "counts")).alias("source_index", "share"),
    )
    return quotas_df.selectExpr(
        "low AS shard", "source_index", "share.firsts AS first", "share.counts AS count"
    )


def hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from `total` items, seeded by `key`.

    `successes` is the number of successes in the population. Uses the Gumbel-max trick: each outcome's log-probability
    is derived from its ratio to the previous one, Gumbel noise is added, and the argmax is returned.
    """
    success_rate = successes / F.greatest(total, F.lit(1))
    half_width = (
        _DEVIATIONS * F.sqrt(draws * success_rate * (1 - success_rate)) + _MARGIN
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(draws * success_rate - half_width)
    )
    upper_bound = F.least(successes, draws, F.ceil(draws * success_rate + half_width))

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        candidate = make_candidate(
            acc["log_weight"] - F.ln(-F.ln(uniform("hypergeometric", key, k))), k
        )
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        return make_state(
            acc["log_weight"] + F.ln(pmf_ratio), F.greatest(acc["best"], candidate)
        )

    initial_state = make_state(
        F.lit(0.0), make_candidate(F.lit(float("-inf")), lower_bound)
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["best"]["outcome"]


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample each source's count sequentially, conditional on the counts sampled for the preceding sources."""

    def make_state(
        remaining_total: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_total.alias("total"),
            remaining_draws.alias("drawn"),
            samples.alias("shares"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        def append_sample(sample: Column) -> Column:
            return make_state(
                acc["total"] - count,
                acc["drawn"] - sample,
                F.array_append(acc["shares"], sample),
            )

        source_key = F.xxhash64(key, F.size(acc["shares"]))
        return _evaluate_once(
            hypergeometric(acc["total"], count, acc["drawn"], source_key), append_sample
        )

    return F.aggregate(
        counts, make_state(total, draws, F.array().cast("array<bigint>")), update_state
    )["shares"]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), func)[0]


def _split_nodes(nodes_df: DataFrame, seed: int) -> DataFrame:
    low = F.col("low")
    high = F.col("high")
    middle = F.col("middle")
    total = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    totals_df = nodes_df.withColumns(
        {"middle": F.expr("int((low + high) div 2)"), "total": total}
    )
    draws = F.expr("total * (middle - low) div (high - low)")
    key = F.xxhash64(F.lit(seed), low, high)
    split_df = totals_df.withColumn(
        "left",
        _sample_multivariate_hypergeometric(
            F.col("counts"), F.col("total"), draws, key
        ),
    )

    left_child = F.struct(
        low, middle.alias("high"), F.col("left").alias("counts"), F.col("firsts")
    )
    right_child = F.struct(
        middle.alias("low"),
        high,
        F.zip_with(
            "counts", "left", lambda count, left_count: count - left_count
        ).alias("counts"),
        F.zip_with(
            "firsts", "left", lambda first, left_count: first + left_count
        ).alias("firsts"),
    )
    return split_df.select(F.inline(F.array(left_child, right_child))).filter(
        low < high
    )
