"""Check that single-pass group statistics match the results of the individual operators."""

from __future__ import annotations

import pytest

from gradelens.jobs.census import GRADES, GroupStatistics
from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.study import run_study
from gradelens.operators.comoments import comoments
from gradelens.operators.descriptive import fit_summary
from gradelens.operators.evaluation import feature_range_aggregates
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.quantiles import fit_quantiles
from gradelens.operators.sampling import class_count_aggregates
from gradelens.operators.scaling import fit_scaler
from gradelens.pupils import ATTENDANCE, GRADE, MEASURES, labelled
from gradelens.sources.tables import read_table
from tests.support.frames import (
    assert_same_rows,
    columns,
    with_read_counter,
    get_single_row,
)


@pytest.mark.parametrize(
    "scope", [AnalysisScope(), AnalysisScope.per_school()], ids=["whole", "per school"]
)
def test_single_pass_statistics_match_individual_operators(spark, awkward, scope):
    students_df = read_table(spark, str(awkward.folder), "students")
    instrumented_df, rows_read = with_read_counter(students_df)
    stats = GroupStatistics(instrumented_df, scope)
    scoped_df = scope.rows(students_df)
    group_cols = scope.by
    scaler_df = fit_scaler(scoped_df, MEASURES, group_cols)
    assert_same_rows(stats.cloud().select(*scaler_df.columns), scaler_df)
    assert_same_rows(
        stats.comoments(), comoments(scoped_df, ATTENDANCE, GRADE, group_cols)
    )
    assert_same_rows(
        stats.classes(),
        labelled(scoped_df)
        .groupBy(*group_cols)
        .agg(*class_count_aggregates(), *feature_range_aggregates(MEASURES)),
    )
    assert rows_read.value == len(awkward.students)

    assert_same_rows(stats.grade_summary(), fit_summary(scoped_df, GRADE, group_cols))
    rows_read_after_quartiles = rows_read.value
    medians_df = fit_quantiles(
        filter_complete_rows(scoped_df, MEASURES),
        ATTENDANCE,
        {"median": 0.5},
        group_cols,
    )
    assert_same_rows(stats.attendance_medians(), medians_df)
    assert rows_read.value == rows_read_after_quartiles


def test_section_requires_only_its_input_columns(spark):
    stats = GroupStatistics(
        columns(spark, average_grade=[8.0, None, 12.0, float("nan")]), sections=[GRADES]
    )
    summary = get_single_row(stats.grade_summary())
    assert (summary["n"], summary["mean"], summary["q1"]) == (2, 10.0, 9.0)


def test_full_study_runs_at_most_120_spark_jobs(spark, sample, tmp_path):
    sc = spark.sparkContext
    sc.setJobGroup("counted study", "")
    try:
        run_study(
            read_table(spark, str(sample.folder), "students"), str(tmp_path)
        ).overview().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 60 < len(sc.statusTracker().getJobIdsForGroup("counted study")) <= 120
