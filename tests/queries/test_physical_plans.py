"""Check the physical plan properties that determine query cost on large tables."""

from __future__ import annotations

import re

import pytest

from gradelens.queries import get_query_catalog
from tests.support.frames import get_physical_plan


def get_final_plan(tables, query_name: str) -> str:
    return get_physical_plan(
        get_query_catalog()[query_name](tables.spark, str(tables.folder))
    )


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "standardize",
        "outliers_iqr",
        "ols_residuals",
        "student_review_list",
        "logistic_regression",
        "decision_tree",
    ],
)
def test_single_model_is_applied_in_one_scan(sample, name):
    plan_ops = operators(get_final_plan(sample, name))
    assert plan_ops.count("Scan") == 1
    assert not [
        op for op in plan_ops if "Exchange" in op or "Join" in op or "Python" in op
    ]


@pytest.mark.parametrize(
    "name",
    ["stratified_split", "inverse_standardize", "cluster_assignments", "kmeans_fit"],
)
def test_small_model_table_is_broadcast_without_shuffle(sample, name):
    plan_ops = operators(get_final_plan(sample, name))
    assert "Exchange" not in plan_ops
    assert {op for op in plan_ops if "Join" in op} == {"BroadcastHashJoin"}


@pytest.mark.parametrize(
    "name",
    ["school_normality", "school_error_analysis", "synth_cohort", "csv_type_inference"],
)
def test_unskewed_groups_use_one_shuffle(sample, name):
    assert operators(get_final_plan(sample, name)).count("Exchange") == 1


def test_iqr_scan_uses_predicate_pushdown_and_column_pruning(sample):
    plan = get_final_plan(sample, "outliers_iqr")
    assert re.search(
        r"PushedFilters: .*Or\(LessThan\(average_grade,[-\d.]+\),GreaterThan\(average_grade",
        plan,
    )
    assert (
        "ReadSchema: struct<student_id:string,average_grade:double,attendance:double,major:string>"
        in plan
    )


def test_top_n_query_avoids_full_sort(sample):
    plan_ops = operators(get_final_plan(sample, "top_surprises"))
    assert "TakeOrderedAndProject" in plan_ops and "Sort" not in plan_ops
