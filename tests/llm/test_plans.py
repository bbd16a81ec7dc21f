"""Tests that the shared query plan helpers handle skewed keys and are independent of partitioning."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradelens.llm.components import connected_components
from gradelens.llm.documents import sample_labelled_documents
from gradelens.llm.plans import join_group_aggregates, bottom_k_by_hash, with_offsets
from gradelens.llm.words import split_words
from tests.llm.corpora import documents, words_of
from tests.support.frames import create_df, to_records, session_settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@given(st.lists(st.none() | st.text("ab é\t\n\r\x0b\x0c\x1c\xa0😀")))
def test_arrow_word_splitting_matches_reference_regex(texts):
    vocabulary, codes, offsets = split_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    words = vocabulary.take(codes).to_pylist()
    assert [words[start:end] for start, end in pairwise(offsets)] == [
        words_of(text) for text in texts
    ]


def test_join_group_aggregates_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2000, -1).otherwise(F.col("id"))
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = join_group_aggregates(
            df, "key", F.col("id"), {"members": F.count("*")}
        )
        result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result.members.value_counts().to_dict() == {2000: 2000, 1: 1000}
    assert result.task.value_counts().max() < 800


def test_offsets_are_running_totals_in_hash_order_for_any_partition_count(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS part", "xxhash64(id div 2) AS ticket"
    )
    for n_partitions in ("1", "13"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            result = (
                with_offsets(df, F.col("id") % 7, ["id"], ["part"])
                .toPandas()
                .sort_values(["ticket", "id"])
            )
        assert len(result) == 500
        for _, group in result.groupby("part", dropna=False):
            assert list(group.before) == [0, *accumulate(group.id % 7)][:-1]


@pytest.mark.parametrize("by", [[], ["part"]])
def test_with_offsets_spreads_duplicate_rows_across_partitions(spark, by):
    ids_df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id END AS id"
    )
    df = ids_df.selectExpr(
        "id", "nullif(pmod(id, 2), 1) AS part", "xxhash64(id) AS ticket"
    )
    with session_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        offsets_df = with_offsets(
            df, F.pmod("id", F.lit(7)) + 1, ["id"], by
        ).withColumn("task", F.spark_partition_id())
        result = offsets_df.toPandas().sort_values(["ticket", "before"])
    assert len(result) == 30_000 and result.task.value_counts().max() < 5000
    for _, group in result.groupby(by, dropna=False) if by else [(None, result)]:
        assert list(group.before) == [0, *accumulate(group.id % 7 + 1)][:-1]


@pytest.mark.parametrize("links_per_task", [50, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, links_per_task):
    nodes = random.Random(0).sample(range(1000), 600)
    path = nodes[:300]
    star = nodes[300:550]
    cycle = nodes[550:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    actual = connected_components(
        create_df(spark, "node BIGINT, root BIGINT", edges * 2), links_per_task
    ).collect()
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("n_rows", "size"), [(50_000, 1), (50_000, 300), (5, 300), (0, 3)]
)
def test_bottom_k_returns_distinct_rows_with_lowest_hashes(spark, n_rows, size):
    df = spark.range(n_rows)
    row_hash = F.xxhash64("id")
    duplicated_df = df.select(F.explode(F.array_repeat("id", 3)).alias("id"))
    assert bottom_k_by_hash(
        duplicated_df, row_hash, size, n_rows
    ).collect() == df.orderBy(row_hash).take(size)


def test_labelled_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (5, "e"), (None, "f")],
    )
    labels = create_df(
        spark,
        "doc_id BIGINT, flag INT",
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1)],
    )
    result = to_records(
        sample_labelled_documents(docs, labels, "flag", 10).orderBy("doc_id")
    )
    assert result == [
        {"doc_id": 1, "label": 1, "text": "b"},
        {"doc_id": 4, "label": 0, "text": None},
    ]
    assert sample_labelled_documents(docs, labels, "flag", 1).count() == 1
