"""Sample sources to target weights and write shards stratified by source. Implemented entirely in Spark SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.llm.documents import row_hash, unpack_row, pack_row
from gradelens.llm.plans import store, with_offsets
from gradelens.llm.splitting_tree import split_quotas
from gradelens.llm.words import WORD_PATTERN
from gradelens.plans.limits import get_parallelism
from gradelens.plans.lineage import materialize
from gradelens.plans.lookup import join_on_group_keys

SourceWeights = Mapping[str | None, float] | Sequence[float]

MAX_SOURCES = 10_000

# A prime larger than any block count, so multiplying by it modulo the block count is a permutation.
_PRIME = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix, without the text. (`source_index`, `before`) identifies a non-empty document.

    sources: `source`, `source_index`, and the word counts `source_size`, `target` and `source_taken`.
    documents: one row per input row, with `doc_id`, `size`, `before` and the columns of its source.
    draws: one row per sampled occurrence of a document, with its `epoch`, `shard` and in-shard `shuffle_key`.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame
    shards: int


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    blocks_per_shard: int = 2048,
    min_shards: int = 16,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents are sampled, how many times, and in which shard and order.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a list cycled over the sources in
    code point order, nulls last. The total target is `budget` times the corpus word count. Each source's target is
    capped at `max_epochs` times its size, and the excess is redistributed to the other sources by weight.

    Each source contributes as many full epochs as its target allows, then documents in seeded hash order while they
    fit, and finally the one document that best fills the remaining gap. Documents are never truncated, so the error is
    at most half a document. The result is split into blocks, which are permuted and assigned to shards by `split_quotas`.

    Null is a valid source, duplicate rows count as separate documents, and documents without words are never
    sampled. Ties in size are broken by hash order, so the plan depends only on the rows and `seed`.
    Raises ValueError if there are more than MAX_SOURCES sources.
    """
    size = F.coalesce(F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    sort_hash = F.xxhash64(F.lit(seed), "key")
    doc_sizes = _with_row_key(docs).select(
        "key", "row.source", size.alias("size"), sort_hash.alias("ticket")
    )
    doc_offsets = store(
        with_offsets(doc_sizes, F.col("size"), ties=["key"], by=["source"]).drop(
            "ticket"
        )
    )

    sizes = materialize(
        doc_offsets.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sizes.count() > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    targets = materialize(_allocate_source_targets(sizes, weights, budget, max_epochs))
    sources = materialize(_with_epoch_cutoffs(doc_offsets, targets, block_words))
    documents = join_on_group_keys(
        doc_offsets, F.broadcast(sources), ["source"]
    ).withColumn("doc_id", F.col("key.doc_id"))

    shards = max(
        min_shards,
        -(-(sources.agg(F.sum("blocks")).first()[0] or 0) // blocks_per_shard),
    )
    quotas = sources.agg(
        F.sort_array(F.collect_list(F.struct("source_index", "blocks")))[
            "blocks"
        ].alias("counts")
    )
    shard_quotas = split_quotas(quotas, shards, seed).filter("count > 0")
    blocks = shard_quotas.selectExpr(
        "source_index", "explode(sequence(first, first + count - 1)) AS block", "shard"
    )
    # Force a sort-merge join: the blocks are exploded from one row, so Spark would underestimate and broadcast them.
    draws = store(
        _expand_draws(documents, block_words, seed).join(
            blocks.hint("merge"), ["source_index", "block"]
        )
    )
    return MixPlan(sources, documents, draws, shards)


def apply_mix_plan(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return one row of `docs` per draw, with `shard` and `epoch`, ordered by shard and shuffled within each."""
    sampled = (
        _with_row_key(docs)
        .dropDuplicates(["key"])
        .join(mix.draws.select("key", "shard", "epoch", "shuffle_key"), "key")
    )
    num_partitions = min(mix.shards, get_parallelism(docs.sparkSession))
    by_shard = store(sampled).repartitionById(
        num_partitions, F.expr(f"int(shard * {num_partitions}L div {mix.shards})")
    )
    sorted_rows = by_shard.sortWithinPartitions("shard", "shuffle_key")
    return unpack_row(sorted_rows, {"shard": F.col("shard"), "epoch": F.col("epoch")})


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct and add a `key` that only identical rows share."""
    return pack_row(docs).withColumn(
        "key",
        F.struct(F.col("row.doc_id").alias("doc_id"), row_hash(docs).alias("digest")),
    )


def _allocate_source_targets(
    sizes: DataFrame, weights: SourceWeights, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: cap sources in order of cap / weight, then split the remainder by weight."""
    indexed = sizes.withColumn(
        "source_index",
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
    )
    weight = _weight(weights)
    cap = F.col("source_size") * float(max_epochs)
    cap_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_index"
    )
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum("source_size").over(all_rows) - F.coalesce(
        F.sum(cap).over(preceding_rows), F.lit(0.0)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding_rows), F.lit(0.0)
    )
    levels = indexed.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(all_rows), F.lit(0.0))
    )
    return levels.withColumn("target", target).drop("level")


def _weight(weights: SourceWeights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "give at least one weight, and none that is negative or not finite"
        )
    if not isinstance(weights, Mapping):
        return F.lit(values)[F.col("source_index") % len(values)]
    map_args = [
        F.lit(item)
        for pair in zip(weights, values)
        if pair[0] is not None
        for item in pair
    ]
    by_name = (
        F.coalesce(F.try_element_at(F.create_map(*map_args), "source"), F.lit(0.0))
        if map_args
        else F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(by_name)


def _with_epoch_cutoffs(
    doc_offsets: DataFrame, targets: DataFrame, block_words: int
) -> DataFrame:
    """Add each source's full `epochs`, partial-epoch cutoff (`cut`) and gap-filling document's offset (`closer`)."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.expr("target - epochs * source_size")
    )

    def with_aggregate(source_df: DataFrame, agg_expr: Column) -> DataFrame:
        aggregated = (
            join_on_group_keys(doc_offsets, F.broadcast(source_df), ["source"])
            .groupBy("source_index")
            .agg(agg_expr)
        )
        return source_df.join(F.broadcast(aggregated), "source_index")

    end = F.col("before") + F.col("size")
    with_cutoff = materialize(
        with_aggregate(
            sources, F.max(F.when(end <= F.col("rest"), end).otherwise(0)).alias("cut")
        )
    )
    gap = F.col("rest") - F.col("cut")
    gap_error = F.abs(F.col("size") - gap)
    filler = F.min(
        F.when(
            (end > F.col("cut")) & (gap_error < gap),
            F.struct(gap_error.alias("miss"), "before", "size"),
        )
    )
    with_filler = with_aggregate(with_cutoff, filler.alias("closer"))
    with_totals = with_filler.withColumn(
        "source_taken", F.expr("epochs * source_size + cut + coalesce(closer.size, 0)")
    )
    blocks = F.expr(f"(source_taken + {block_words - 1}) div {block_words}")
    return with_totals.withColumns(
        {"closer": F.col("closer.before"), "blocks": blocks}
    ).drop("rest")


def _expand_draws(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Explode documents into one row per draw, with the permuted index of the `block` in which the draw starts."""
    is_filler = F.col("before").eqNullSafe(F.col("closer"))
    num_draws = F.col("epochs") + (is_filler | (F.col("before") < F.col("cut"))).cast(
        "int"
    )
    sampled = documents.filter((F.col("size") > 0) & (num_draws > 0))
    draws = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_draws.cast("int") - 1))
    )
    epoch_offset = F.when(
        is_filler & (F.col("epoch") == F.col("epochs")), F.col("cut")
    ).otherwise(F.col("before"))
    positioned = draws.withColumn(
        "position", F.col("epoch") * F.col("source_size") + epoch_offset
    )
    block = F.expr(f"position div {block_words}").cast("decimal(18, 0)")
    permuted = F.pmod(
        block * F.pmod(F.lit(_PRIME), "blocks") + F.hash(F.lit(seed), "source"),
        "blocks",
    )
    shuffle_key = F.xxhash64(F.lit(seed), "source_index", "position").alias(
        "shuffle_key"
    )
    columns = ["key", "doc_id", "source_index", "before", "size", "epoch"]
    return positioned.select(
        *columns, permuted.cast("bigint").alias("block"), shuffle_key
    )
