"""Tests that the query plan helpers return correct results and distribute work evenly across tasks."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelens.plans.concurrency import run_concurrently
from gradelens.plans.condensing import MAX_EXACT_ROWS, aggregate_to_grid
from gradelens.plans.expansion import explode_large_range
from gradelens.plans.groups import apply_by_group_size, cached_by_size, solve_groups
from gradelens.plans.limits import BROADCAST_BYTES_KEY, repartition_if_small
from gradelens.plans.lineage import (
    is_local_relation,
    keep,
    materialize,
    get_staging_dir,
)
from gradelens.plans.lookup import (
    CountedKeys,
    join_model,
    broadcast_if_small,
    join_on_group_keys,
    left_join_all,
    colocate_groups,
    get_column_max,
    filter_by_keys,
    with_group_aggregates,
)
from gradelens.plans.ordering import (
    positions_from_runs,
    compute_value_runs,
    with_row_number,
)
from tests.support.frames import (
    LARGE_DATA_CONF,
    assert_same_rows,
    columns,
    create_df,
    get_single_row,
    get_physical_plan,
    to_records,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Yield a skewed 30,000-row DataFrame in which a third of the rows have key 0 and a fifth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 > 2, F.col("id") % 1000)
    with session_settings(spark, LARGE_DATA_CONF):
        yield spark.range(30_000, numPartitions=8).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_model_avoids_skew_when_too_large_to_broadcast(spark, skewed, how):
    model_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = join_model(skewed, model_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(model_df, "key", how))
    assert largest_task_share(joined_df) < 0.15


def test_broadcast_size_check_includes_string_and_array_contents(spark):
    narrow_df = spark.range(10)
    wide_columns = [
        F.repeat(F.lit("x"), 2000),
        F.array_repeat(F.struct(F.lit(1.0), F.lit("x")), 100),
    ]
    with session_settings(spark, LARGE_DATA_CONF | {BROADCAST_BYTES_KEY: "10000"}):
        assert "Broadcast" in get_physical_plan(
            narrow_df.join(broadcast_if_small(narrow_df), "id")
        )
        for column in wide_columns:
            assert "Broadcast" not in get_physical_plan(
                narrow_df.join(
                    broadcast_if_small(narrow_df.withColumn("wide", column)), "id"
                )
            )


def test_join_model_is_null_safe(spark):
    model_df = create_df(
        spark, "key INT, name STRING", [(None, "unknown"), (0, "zero")]
    )
    assert get_single_row(
        join_model(create_df(spark, "key INT", [(None,)]), model_df, ["key"])
    ) == {"key": None, "name": "unknown"}


def test_ungrouped_model_is_inlined_as_literals_without_join(spark):
    schema = "a DOUBLE, b BIGINT, c ARRAY<STRUCT<x: DOUBLE>>, d STRUCT<y: STRING>"
    model_df = create_df(
        spark, schema, [(0.1 + 0.2, None, [{"x": 1 / 3}, None, {"x": 5e-324}], None)]
    )
    result_df = join_model(spark.range(1), model_df, [])
    assert "Join" not in get_physical_plan(result_df)
    assert (result_df.dtypes[1:], get_single_row(result_df)) == (
        model_df.dtypes,
        {"id": 0} | get_single_row(model_df),
    )


def test_empty_ungrouped_model_respects_join_type(spark):
    empty_df = create_df(spark, "a DOUBLE", [])
    assert to_records(join_on_group_keys(spark.range(1), empty_df, [])) == []
    assert to_records(join_on_group_keys(spark.range(1), empty_df, [], "left")) == [
        {"id": 0, "a": None}
    ]
    with pytest.raises(ValueError, match="several rows"):
        join_on_group_keys(spark.range(1), create_df(spark, "a INT", [(1,), (2,)]), [])


def test_left_join_all_merges_without_physical_join(spark):
    groups_df = create_df(spark, "key INT, n INT", [(None, 1), (1, None), (2, 3)])
    arrays_df = create_df(spark, "key INT, a ARRAY<INT>", [(None, [7]), (9, [8])])
    names_df = create_df(spark, "key INT, b STRING", [])
    merged_df = left_join_all(groups_df, [arrays_df, names_df], ["key"])
    assert "Join" not in get_physical_plan(merged_df)
    assert merged_df.orderBy("key").collect() == [
        (None, 1, [7], None),
        (1, None, None, None),
        (2, 3, None, None),
    ]
    assert left_join_all(
        groups_df.limit(0), [create_df(spark, "b STRING", [("x",)])], []
    ).isEmpty()


def test_only_small_tables_are_repartitioned_to_default_parallelism(spark):
    repartitioned_df = repartition_if_small(spark.range(1000, numPartitions=1))
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )


def test_join_model_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="rename the columns .'mean'."):
        join_model(
            create_df(spark, "mean STRING", []), create_df(spark, "mean DOUBLE", []), []
        )


def test_only_large_groups_use_hot_group_plan(skewed):
    def tag_with_plan(plan: str):
        return lambda df: df.withColumn("plan", F.lit(plan))

    routed_df = apply_by_group_size(
        skewed, ["key"], tag_with_plan("ordinary"), tag_with_plan("hot")
    )
    assert routed_df.count() == 30_000
    assert {
        row.key
        for row in routed_df.where("plan = 'hot'").select("key").distinct().collect()
    } == {0, None}


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_are_exact_when_hot_groups_span_partitions(skewed, by):
    numbered_df = with_row_number(
        skewed, "number", [(F.col("id") % 7).desc(), F.col("id")], by
    )
    sorted_pdf = (
        skewed.toPandas()
        .assign(tier=lambda pdf: -(pdf.id % 7), whole=0)
        .sort_values(["tier", "id"])
    )
    expected = sorted_pdf[["id"]].assign(
        number=sorted_pdf.groupby(by or "whole", dropna=False).cumcount() + 1
    )
    assert_same_rows(numbered_df.select("id", "number"), expected)
    assert largest_task_share(numbered_df) < 0.2


def test_positions_for_skewed_value_are_computed_across_tasks(spark):
    value = F.when(F.col("id") % 3 == 0, 50).otherwise(F.col("id") % 101).alias("value")
    with session_settings(spark, LARGE_DATA_CONF):
        positions_df = positions_from_runs(
            compute_value_runs(spark.range(150_000).select(value), "value", [])
        )
        actual = positions_df.toPandas().sort_values("position")
        assert largest_task_share(positions_df) < 0.2
    assert list(actual.position) == list(range(1, 150_001))
    assert actual.value.is_monotonic_increasing and set(actual.n) == {150_000}


def test_large_range_is_exploded_across_tasks(spark):
    exploded_df = explode_large_range(
        create_df(spark, "size BIGINT", [(1,), (4096,), (4097,), (200_000,)]),
        "number",
        1,
        F.col("size"),
    )
    stats_df = exploded_df.groupBy("size").agg(
        F.count("*"), F.count_distinct("number"), F.max("number"), F.min("number")
    )
    assert sorted(stats_df.collect()) == [
        (size, size, size, size, 1) for size in (1, 4096, 4097, 200_000)
    ]
    assert largest_task_share(exploded_df) < 0.2


def test_solver_receives_complete_groups_across_arrow_batches(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS a", "string(id % 4) AS b"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = solve_groups(
            df, ["a", "b"], lambda group: [{"total": group["id"].sum()}], "total BIGINT"
        )
        assert_same_rows(
            result_df, df.groupBy("a", "b").agg(F.sum("id").alias("total"))
        )


def test_grid_aggregation_preserves_moments_and_is_robust_to_outliers(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(40_000, 2)), [[1e7, -1e7], [1e3, 1e3]]]
    )
    cells = aggregate_to_grid(
        columns(spark, x=points[:, 0], y=points[:, 1]), ["x", "y"], [], cells=1600
    ).toPandas()
    centroids = cells[["x", "y"]].to_numpy()
    weights = cells["count"].to_numpy()
    assert (
        len(cells) < 2000
        and weights.sum() == len(points)
        and weights.max() <= 0.04 * len(points)
    )
    assert weights @ centroids == pytest.approx(points.sum(axis=0))
    is_inlier = (abs(centroids) < 100).all(axis=1)
    assert weights[is_inlier] @ ((centroids**2).sum(axis=1) + cells.spread)[
        is_inlier
    ] == pytest.approx((points[:-2] ** 2).sum())


def test_grid_aggregation_skips_small_groups(spark):
    df = spark.range(MAX_EXACT_ROWS * 2 + 1).select(
        (F.col("id") % 2).alias("key"), F.sqrt("id").alias("x")
    )
    cell_counts = dict(
        aggregate_to_grid(df, ["x"], ["key"], cells=200)
        .groupBy("key")
        .count()
        .collect()
    )
    assert cell_counts[1] == MAX_EXACT_ROWS and cell_counts[0] <= 201


def test_staging_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_counted_keys_avoid_group_count_and_model_size_scans(spark):
    df = spark.range(100).withColumn("group", (F.col("id") < 90).cast("int"))
    fail_on_read_df = df.where(F.raise_error("read too early").isNull())
    with session_settings(spark, LARGE_DATA_CONF):
        by = CountedKeys(["group"], df.groupBy("group").count())
        join_model(df, fail_on_read_df.withColumnRenamed("id", "value"), by)
        apply_by_group_size(
            fail_on_read_df,
            by,
            lambda subset_df: subset_df,
            lambda subset_df: subset_df,
        )
        hot_df = apply_by_group_size(
            df, by, lambda subset_df: subset_df.limit(0), lambda subset_df: subset_df
        )
        assert (by, by.n_groups, hot_df.count()) == (("group",), 2, 90)


def test_group_aggregates_are_added_to_each_row_without_join(spark):
    model_df = create_df(
        spark, "key INT, size INT", [(1, 2), (1, 2), (None, 3), (None, None)]
    )
    totals_df = with_group_aggregates(model_df, ["key"], total=F.sum("size"))
    assert sorted(map(tuple, totals_df.collect()), key=str) == [
        (1, 2, 4),
        (1, 2, 4),
        (None, 3, 3),
        (None, None, 3),
    ]
    assert "Join" not in get_physical_plan(totals_df)


def test_ungrouped_model_is_aggregated_without_shuffle(spark):
    model_df = keep(spark.range(4), [])
    totals_df = with_group_aggregates(
        colocate_groups(model_df, []), [], total=F.sum("id")
    )
    assert [row.total for row in totals_df.collect()] == [6] * 4
    assert "Exchange" not in get_physical_plan(totals_df)
    assert with_group_aggregates(
        colocate_groups(model_df.where("id < 0"), []), [], total=F.sum("id")
    ).isEmpty()


@pytest.mark.parametrize("in_memory", [True, False])
def test_model_statistics_match_for_local_and_materialized_models(spark, in_memory):
    df = create_df(
        spark, "key INT, note STRING", [(None, "x" * 500), (7, None), (3, "")]
    )
    model_df = keep(df, []) if in_memory else materialize(df)
    assert is_local_relation(model_df) == in_memory
    assert (
        get_column_max(model_df, "key") == 7
        and get_column_max(model_df.where("key IS NULL"), "key") is None
    )
    assert join_model(model_df.select("key"), model_df, ["key"]).count() == 3
    for threshold_bytes, should_broadcast in (("500", False), ("600", True)):
        with session_settings(spark, {BROADCAST_BYTES_KEY: threshold_bytes}):
            assert (broadcast_if_small(model_df) is not model_df) == should_broadcast


def test_cached_non_hot_groups_keep_partitioning_when_joined_to_large_models(spark):
    df = spark.range(3000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 200 + 1)")
    )
    with session_settings(spark, LARGE_DATA_CONF), cached_by_size(df, ["key"]) as (
        regular_df,
        hot_df,
    ):
        assert_same_rows(hot_df, df.where("key = 0"))
        assert largest_task_share(hot_df) < 0.15
        by, joined_df = (
            CountedKeys(["key"], regular_df.groupBy("key").count()),
            regular_df,
        )
        for name in "abc":
            joined_df = join_model(
                joined_df, spark.range(201).selectExpr("id AS key", f"id AS {name}"), by
            )
        assert_same_rows(
            joined_df,
            df.where("key > 0").withColumns(dict.fromkeys("abc", F.col("key"))),
        )
        assert (
            joined_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 4
        )
        assert_same_rows(
            *(
                frame.select("id", F.spark_partition_id().alias("task"))
                for frame in (joined_df, regular_df)
            )
        )


@pytest.mark.parametrize(("listed", "how"), [(True, "left_semi"), (False, "left_anti")])
def test_filter_by_keys_is_exact_when_keys_are_too_large_to_broadcast(
    spark, listed, how
):
    df = spark.range(4000, numPartitions=4).selectExpr(
        "if(id % 97 > 0, concat('E', id % 3000), NULL) AS key", "id"
    )
    keys_df = spark.range(400).selectExpr(
        "if(id > 0, concat('E', id % 200 * 20), NULL) AS key"
    )
    with session_settings(spark, LARGE_DATA_CONF | {BROADCAST_BYTES_KEY: "1000"}):
        filtered_df = filter_by_keys(df, keys_df, "key", listed)
        assert_same_rows(filtered_df, df.join(keys_df, "key", how))
        assert get_physical_plan(filtered_df).index(
            "SortMergeJoin"
        ) < get_physical_plan(filtered_df).index("BroadcastHashJoin")
