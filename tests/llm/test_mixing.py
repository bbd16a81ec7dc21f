from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelens.llm import mixing, queries
from gradelens.llm.mixing import apply_mix_plan, plan_mix
from gradelens.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_table,
    add_conflicting_columns,
    words_of,
)
from tests.support.frames import create_df, get_physical_plan, session_settings

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_mixing_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= over_cap


def test_draws_follow_hypergeometric_distribution(spark):
    population, successes, draws = (
        F.lit(value).cast("bigint") for value in (20, 7, 15)
    )
    counts = dict(
        spark.range(20_000)
        .groupBy(hypergeometric(population, successes, draws, F.col("id")))
        .count()
        .collect()
    )
    assert counts.keys() == set(range(2, 8))
    for outcome, count in counts.items():
        expected = (
            20_000
            * math.comb(7, outcome)
            * math.comb(13, 15 - outcome)
            / math.comb(20, 15)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_split_quotas_gives_exact_totals_and_balanced_shards_with_random_shuffle_variance(
    spark,
):
    quotas, n_shards = [700_000, 0, 299_999, 1], 150
    allocations = split_quotas(
        create_df(spark, "counts ARRAY<BIGINT>", [(quotas,)]), n_shards, seed=1
    ).toPandas()
    assert (
        set(allocations.groupby("shard")["count"].sum()) == {6666, 6667}
        and allocations.shard.nunique() == n_shards
    )
    for source_index, group in allocations.sort_values("shard").groupby("source_index"):
        assert [*group["first"], quotas[source_index]] == [0, *group["count"].cumsum()]
    assert allocations[allocations.source_index == 0]["count"].std() == pytest.approx(
        math.sqrt(6667 * 0.7 * 0.3), rel=0.2
    )


def test_mixing_edge_case_rows_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark,
):
    sources = [None, "b", "B", "é", "😀", "\uffff"]
    rows = [(*row, sources[i % 6]) for i, row in enumerate(make_edge_case_rows())]
    rows += [
        (100 + i, generate_text(i, i % 40), sources[i % 6]) for i in range(300)
    ] * 2
    rows += [(999, "", "wordless")]
    docs = add_conflicting_columns(create_df(spark, SCHEMA, rows), "shard")
    outputs = []
    for n_partitions in (2, 7):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            mix_plan = plan_mix(
                docs.repartition(n_partitions),
                (5, 2, 1),
                budget=1.5,
                block_words=50,
                min_shards=5,
            )
            outputs.append(apply_mix_plan(docs, mix_plan).collect())
    assert outputs[0] == outputs[1] and {row.shard for row in outputs[0]} == set(
        range(5)
    )
    assert not any(
        keyword in get_physical_plan(apply_mix_plan(docs, mix_plan))
        for keyword in ("Python", "Pandas", "InArrow")
    )

    input_sizes, output_sizes = Counter(), Counter()
    for counter, records in ((input_sizes, rows), (output_sizes, outputs[0])):
        for _, text, source, *_ in records:
            counter[source] += len(words_of(text))
    targets = reference_mixing_targets(input_sizes)
    assert {
        row.source: row.target for row in mix_plan.sources.collect()
    } == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(output_sizes[source] - target)
            <= max(len(words_of(row[1])) for row in rows if row[2] == source) / 2
        )
    assert Counter(row[:3] for row in outputs[0]) <= Counter(rows * 2)


def test_named_weights_give_every_shard_the_same_source_proportions(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), ("web", "books", "spam", None)[doc_id % 4])
        for doc_id in range(4000)
    ]
    docs = create_df(spark, SCHEMA, rows)
    mix_plan = plan_mix(
        docs,
        {"web": 3, "books": 0.5, None: 0.5},
        budget=0.5,
        block_words=10,
        min_shards=4,
    )
    mixed = apply_mix_plan(docs, mix_plan).toPandas()
    assert mixed.source.fillna("none").value_counts().to_dict() == {
        "web": 1500,
        "books": 250,
        "none": 250,
    }
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    for _, shard in mixed.groupby("shard"):
        assert len(shard) == 500 and (
            shard.source[:250] == "web"
        ).mean() == pytest.approx(0.75, abs=0.1)


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, SCHEMA, [])
    assert apply_mix_plan(docs, plan_mix(docs, [1])).count() == 0


def test_plan_mix_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(create_df(spark, SCHEMA, [(1, "a", "one"), (2, "b", "two")]), [1])


def test_source_mix_job_meets_every_source_target(spark):
    docs_by_id = {row["doc_id"]: row for row in read_sample_table("documents")}
    result = queries.source_mix(spark, get_sample_dir()).toPandas()
    assert sorted(result.doc_id) == sorted(docs_by_id)
    assert list(result["size"]) == [
        len(words_of(docs_by_id[doc_id]["text"])) for doc_id in result.doc_id
    ]
    assert np.isin(result.taken / result["size"], [0, 1, 2]).all()
    by_source = result.groupby(
        result.doc_id.map(lambda doc_id: docs_by_id[doc_id]["source"])
    )
    targets = reference_mixing_targets(by_source["size"].sum().to_dict())
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=0.02)
