"""Tests for training both classifiers on shared weighted points and scans, and for their decision grids and rules."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelens.jobs.census import CLASSES, GroupStatistics
from gradelens.jobs.classification import ModelComparison
from gradelens.jobs.orientation import extract_leaf_rules
from gradelens.operators import evaluation
from gradelens.operators.learners import fit_logistic_and_tree, build_weighted_points
from gradelens.operators.logistic import fit_logistic, predict_logistic
from gradelens.operators.tree import fit_decision_tree, predict_tree
from gradelens.plans.limits import HOT_GROUP_ROWS_KEY
from gradelens.pupils import MEASURES
from gradelens.queries.orientation import tree_rules
from gradelens.queries.schools import school_tree_rules
from gradelens.sources.tables import read_table
from tests.support.frames import (
    assert_same_rows,
    columns,
    with_read_counter,
    get_single_row,
    to_records,
    session_settings,
)

FEATURES, BY = ["a", "b"], ["group"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return groups of 10 to 5,000 rows with many duplicates. The label decreases with `a` in group 1 and is 0 in group 2."""
    rng = np.random.default_rng(4)
    (a, b), group = rng.normal(50, 1, (2, 6000)).round(1), np.digitize(
        np.arange(6000), [10, 700, 1000]
    )
    label = (np.where(group == 1, 100 - a, a) + b > rng.normal(100, 1, 6000)) & (
        group != 2
    )
    return columns(spark, a=a, b=b, label=label * 1, group=group)


@pytest.fixture(scope="module")
def models(rows):
    return fit_logistic(rows, FEATURES, by=BY), fit_decision_tree(rows, FEATURES, by=BY)


@pytest.mark.parametrize("hot_rows", ["100", "50000"])
def test_weighted_points_produce_same_models_as_raw_rows(spark, rows, models, hot_rows):
    with session_settings(spark, {HOT_GROUP_ROWS_KEY: hot_rows}):
        points_df = build_weighted_points(rows, [*FEATURES, "label"], BY)
        logistic, tree = fit_logistic_and_tree(points_df, FEATURES, BY)
    assert points_df.agg(F.sum("weight")).first()[0] == 6000 and (
        points_df.count() < 4000
    ) == (hot_rows == "100")
    assert_same_rows(logistic, models[0], tolerance=1e-7)
    assert_same_rows(tree, models[1], tolerance=0)


def test_trees_are_unchanged_with_many_hot_groups_and_partitions(
    spark, rows, models, monkeypatch
):
    monkeypatch.setattr("gradelens.plans.passes.GROUPS_PER_PASS", 2)
    monkeypatch.setattr("gradelens.plans.passes._FAN_IN", 2)
    with session_settings(spark, {HOT_GROUP_ROWS_KEY: "250"}):
        assert_same_rows(
            fit_decision_tree(rows.repartition(6), FEATURES, by=BY),
            models[1],
            tolerance=0,
        )


def test_model_comparison_scans_input_once_for_split_and_once_for_both_models(
    spark, sample
):
    students_df, rows_read = with_read_counter(
        read_table(spark, str(sample.folder), "students")
    )
    group_stats = GroupStatistics(students_df, sections=[CLASSES])
    assert ModelComparison.fit(students_df, census=group_stats).scores().count() == 2
    assert rows_read.value == (1 + 2) * len(sample.students)


@pytest.mark.parametrize("points", [2, 64])
def test_run_length_encoded_grid_matches_pointwise_predictions(rows, models, points):
    logistic = models[0].filter("intercept IS NOT NULL")
    tree = models[1]
    ranges_df = rows.groupBy(*BY).agg(*evaluation.feature_range_aggregates(FEATURES))
    axes_df = evaluation.grid_axes(
        ranges_df, FEATURES, logistic, BY, points
    ).checkpoint()
    grid_df = evaluation.grid_points(axes_df, FEATURES, BY, points)
    cases = (evaluation.logistic_runs, predict_logistic, logistic), (
        evaluation.tree_runs,
        predict_tree,
        tree,
    )
    for find_runs, predict, model in cases:
        expanded_df = evaluation.expand_runs(
            find_runs(axes_df, FEATURES, model, BY, points), axes_df, FEATURES, BY
        )
        assert_same_rows(
            expanded_df,
            predict(grid_df, FEATURES, model, BY).select(*expanded_df.columns),
            tolerance=0,
        )


def test_each_rule_selects_students_in_its_leaf(awkward):
    rules = [
        *to_records(awkward.run(tree_rules)),
        *to_records(awkward.run(school_tree_rules)),
    ]
    labelled = awkward.labelled
    assert (
        sum(rule["n_students"] for rule in rules)
        == len(labelled) + labelled.school_id.count()
    )
    for rule in rules:
        students = (
            labelled[labelled.school_id == rule["school_id"]]
            if "school_id" in rule
            else labelled
        )
        labels = (
            students.label
            if rule["rule"] == "everyone"
            else students.query(rule["rule"]).label
        )
        assert (rule["n_students"], rule["scientific_share"]) == (
            len(labels),
            pytest.approx(labels.mean()),
        )
        assert rule["suggested_major"] == (
            "scientific" if labels.mean() > 0.5 else "literary"
        )


def test_tree_without_splits_has_single_rule(spark):
    students_df = columns(
        spark, average_grade=[9.0, 12.0], attendance=[80.0, 90.0], label=[1, 1]
    )
    rule = get_single_row(extract_leaf_rules(fit_decision_tree(students_df, MEASURES)))
    assert (rule["rule"], rule["average_grade_above"], rule["suggested_major"]) == (
        "everyone",
        None,
        "scientific",
    )
