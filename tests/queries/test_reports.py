"""Compare the metrics saved by the report jobs with reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from gradelens.pupils import MEASURES, BASE_STUDENT_COLUMNS
from gradelens.pupils import PROFILE_NAMES
from gradelens.queries import (
    orientation,
    profiles,
    reports,
    schools,
    schools_sql,
    trend_sql,
)
from tests.support import naive
from tests.support.frames import assert_same_rows, get_single_row, to_records
from tests.support.naive import LinearFit, Logistic, round_or_none
from tests.support.tables import filter_finite_measures, finite_values, points, xy


def z_outliers(students: pd.DataFrame, population: pd.DataFrame) -> int:
    grades = finite_values(population, "average_grade")
    if len(set(grades)) < 2:
        return 0
    return int(
        (
            abs(finite_values(students, "average_grade") - grades.mean())
            > 2 * grades.std(ddof=1)
        ).sum()
    )


def can_cluster(students: pd.DataFrame) -> bool:
    return len(np.unique(points(students), axis=0)) >= 9


def expected_holdout_size(students: pd.DataFrame) -> int | None:
    return (
        -(-3 * len(students) // 10)
        if min(np.bincount(students.label, minlength=2)) >= 2
        else None
    )


def assert_plausible_accuracy(
    students: pd.DataFrame, model_name: str, accuracy: float
) -> None:
    """Assert that holdout accuracy is close to that of the same model type fitted and scored on all students."""
    labels = students.label.to_numpy()
    if model_name == "Logistic Regression":
        n_correct = (
            (Logistic.fit(points(students), labels).probability(points(students)) > 0.5)
            == labels
        ).sum()
    else:
        n_correct = sum(
            np.bincount(leaf).max()
            for leaf in naive.greedy_tree_leaves(points(students), labels)
        )
    assert accuracy == pytest.approx(
        n_correct / len(students),
        abs=0.01 + 2 / math.sqrt(expected_holdout_size(students)),
    )


def test_bivariate_report(tables):
    actual, (x, y) = get_single_row(tables.run(reports.bivariate_report)), xy(
        tables.complete
    )
    expected = dict.fromkeys(actual) | {"n": len(x)}
    r = naive.pearson(x, y)[0]
    if r is not None:
        linear_fit = LinearFit.fit(x, y).published()
        correlation = naive.select_correlation(x, y)
        kinds = tables.sql(trend_sql.COUNTER_EXAMPLES)["kind"].to_pylist()
        expected |= {
            "pearson_r": round_or_none(r, 4),
            "spearman_rho": round_or_none(naive.spearman(x, y)[0], 4),
            "method_used": correlation["method_used"],
            "strength": correlation["strength"],
            "slope": linear_fit.slope,
            "intercept": linear_fit.intercept,
            "r_squared": round_or_none(r * r, 4),
            "rmse": linear_fit.rmse,
            "globally_unreliable": linear_fit.half_width(linear_fit.x_mean) > 4.5,
            "n_high_fail": kinds.count("high_attendance_fail"),
            "n_low_succeed": kinds.count("low_attendance_succeed"),
        }
    assert_same_rows([actual], [expected])


def test_clustering_report(tables):
    actual = tables.result(reports.clustering_report).sort_values(
        ["grade_centroid", "attendance_centroid"]
    )
    students, k = tables.complete, len(actual)
    assert bool(k) == can_cluster(students)
    if k:
        centroids = actual[["grade_centroid", "attendance_centroid"]].to_numpy()
        scaled = naive.standardize(points(students))
        assert (list(actual.cluster_id), set(actual.k_selected)) == (
            list(range(k)),
            {k},
        )
        assert (actual.n_students.sum(), actual.n_z_outliers.sum()) == (
            len(students),
            z_outliers(students, tables.students),
        )
        assert list(actual.proportion_pct) == list(
            (actual.n_students / len(students) * 100).round(1)
        )
        assert np.average(centroids, 0, actual.n_students) == pytest.approx(
            points(students).mean(axis=0), abs=0.005
        )
        [inertia] = set(actual.inertia)
        assert inertia == pytest.approx(
            naive.inertia(scaled, naive.standardize(centroids, points(students))),
            rel=0.002,
        )
        assert inertia <= 1.05 * naive.best_inertia(scaled, k)
        for name, signs in zip(
            actual.profile_name,
            np.sign((centroids - points(students).mean(axis=0)).round(9)),
        ):
            assert (
                name
                == PROFILE_NAMES[
                    {(1, 1): 0, (-1, -1): 1, (1, 0): 2, (1, -1): 2}.get(tuple(signs), 3)
                ]
            )


def test_classification_report(tables):
    actual = tables.result(reports.classification_report).set_index("model_name")
    students = tables.labelled
    n_test = expected_holdout_size(students)
    assert set(actual.index) == (
        {"Logistic Regression", "Decision Tree"} if n_test else set()
    )
    for name, row in actual.iterrows():
        assert row.n_test == row.tn + row.fp + row.fn + row.tp == n_test
        assert (
            row.test_positives
            == row.fn + row.tp
            == math.floor(n_test * students.label.sum() / len(students) + 0.5)
        )
        assert row.accuracy == round_or_none((row.tn + row.tp) / n_test, 4)
        assert_plausible_accuracy(students, name, row.accuracy)
        tree_is_better = (
            actual.accuracy["Decision Tree"] > actual.accuracy["Logistic Regression"]
        )
        assert row.selected == (tree_is_better == (name == "Decision Tree"))


def test_model_selection_matches_classification_report(awkward):
    selection = awkward.result(orientation.select_model)
    assert_same_rows(
        selection, awkward.result(reports.classification_report)[selection.columns]
    )


def test_decision_chart_pupils(tables):
    actual = tables.result(reports.decision_chart_pupils)
    students = tables.labelled
    if not expected_holdout_size(students):
        assert actual.empty
        return
    actual = actual.merge(students, on=["student_id", "label"], validate="one_to_one")
    train = actual.query("split == 'train'")
    test = actual.query("split == 'test'")
    assert (len(actual), len(test)) == (len(students), expected_holdout_size(students))
    model = Logistic.fit(points(train), train.label.to_numpy())
    assert actual[["grade_z", "attendance_z"]].to_numpy() == pytest.approx(
        naive.standardize(points(actual), model.train)
    )
    assert actual.probability.to_numpy() == pytest.approx(
        model.probability(points(actual)), abs=1e-6
    )
    labels_by_leaf = train.groupby("leaf_id").label
    reference_leaves = naive.greedy_tree_leaves(points(train), train.label.to_numpy())
    assert sorted(zip(labels_by_leaf.size(), labels_by_leaf.sum())) == sorted(
        (len(leaf), leaf.sum()) for leaf in reference_leaves
    )

    predictions = {
        "Logistic Regression": actual.probability > 0.5,
        "Decision Tree": actual.leaf_id.map(labels_by_leaf.mean() > 0.5),
    }
    best_model = max(
        predictions,
        key=lambda name: round_or_none(
            (predictions[name][test.index] == test.label).mean(), 4
        ),
    )
    assert (
        set(actual.selected_model) == {best_model}
        and (actual.prediction == predictions[best_model]).all()
    )


def test_roster_study(tables):
    actual = get_single_row(tables.run(reports.roster_study))
    raw_lines = tables.read("roster_lines").query("line_no > 1")
    parsed_lines = [
        naive.parse_roster_line(line)
        for text in raw_lines.line_text
        if (line := text.rstrip("\r"))
    ]
    students = pd.DataFrame(
        filter(None, parsed_lines), columns=BASE_STUDENT_COLUMNS
    ).astype(dict.fromkeys(MEASURES, float))
    grades = finite_values(students, "average_grade")
    complete = filter_finite_measures(students)
    labelled = complete.dropna(subset="major").assign(
        label=lambda df: (df.major == "scientific").astype(int)
    )
    model_name = actual.pop("selected_model")
    accuracy = actual.pop("accuracy")
    assert actual == {
        "n_rows": len(students),
        "n_rejected": len(parsed_lines) - len(students),
        "n_grades": len(grades),
        "grade_mean": round_or_none(grades.mean(), 2) if len(grades) else None,
        "n_z_outliers": z_outliers(students, students),
        "n_complete": len(complete),
        "spearman_rho": round_or_none(naive.spearman(*xy(complete))[0], 4),
        "n_test": -(-3 * len(labelled) // 10),
    }
    if expected_holdout_size(labelled):
        assert_plausible_accuracy(labelled, model_name, accuracy)
    else:
        assert model_name is accuracy is None


def test_full_study(tables):
    actual = get_single_row(tables.run(reports.full_study))
    grades = finite_values(tables.students, "average_grade")
    linear_fit = LinearFit.fit(*xy(tables.complete))
    is_clusterable = can_cluster(tables.complete)
    k, model_name, accuracy = (
        actual.pop(name) for name in ("k_selected", "selected_model", "accuracy")
    )
    assert actual == {
        "n_grades": len(grades),
        "grade_mean": round_or_none(grades.mean(), 2) if len(grades) else None,
        "n_z_outliers": z_outliers(tables.students, tables.students),
        "n_clustered": len(tables.complete),
        "spearman_rho": round_or_none(naive.spearman(*xy(tables.complete))[0], 4),
        "slope": linear_fit and linear_fit.published().slope,
        "n_outliers_in_clusters": z_outliers(tables.complete, tables.students),
        "n_test": -(-3 * len(tables.labelled) // 10),
    }
    sweep = tables.result(profiles.optimal_k).sort_values("k")
    assert k == (
        naive.select_k(list(sweep.k), sweep.inertia, sweep.silhouette)
        if is_clusterable
        else None
    )
    if expected_holdout_size(tables.labelled):
        assert_plausible_accuracy(tables.labelled, model_name, accuracy)
    else:
        assert model_name is accuracy is None


def test_school_full_study(tables):
    actual = {
        row["school_id"]: row
        for row in to_records(tables.run(reports.school_full_study))
    }
    school_stats = to_records(tables.sql(schools_sql.SCHOOL_UNIVARIATE))
    assert actual.keys() == {
        *tables.read("schools").school_id,
        *tables.students.school_id.dropna(),
    }
    assert sum(row["n_grades"] > 0 for row in actual.values()) == len(school_stats)
    k_by_school = dict(
        tables.result(schools.school_clustering)
        .query("selected")[["school_id", "k"]]
        .to_numpy()
    )
    for grade_stats in school_stats:
        school_id = grade_stats["school_id"]
        row = actual[school_id]
        students, labelled = (
            df[df.school_id == school_id] for df in (tables.complete, tables.labelled)
        )
        linear_fit = LinearFit.fit(*xy(students))
        assert (row["n_grades"], row["n_z_outliers"]) == (
            grade_stats["n"],
            grade_stats["n_z_outliers"],
        )
        assert (
            row["method_used"] == naive.select_correlation(*xy(students))["method_used"]
        )
        assert row["slope"] == (
            linear_fit and pytest.approx(linear_fit.slope, abs=0.000051)
        )
        assert row["k_selected"] == (
            k_by_school[school_id] if can_cluster(students) else None
        )
        assert (row["selected_model"] is not None) == bool(
            expected_holdout_size(labelled)
        )
        assert (row["n_complete"], row["n_test"]) == (
            len(students),
            -(-3 * len(labelled) // 10),
        )


def test_generated_cohort_metrics_match_source_distribution(sample):
    n = len(sample.students)
    actual = get_single_row(sample.run(reports.generate_and_study))
    sampling_error = 1 / math.sqrt(n)
    assert actual == {
        "n_rows": n,
        "n_test": -(-3 * n // 10),
        "k_selected": 2,
        "method_used": "Spearman",
        "grade_mean": pytest.approx(11.8, abs=0.01 + 12 * sampling_error),
        "spearman_rho": pytest.approx(0.56, abs=0.002 + 3 * sampling_error),
        "slope": pytest.approx(0.1776, abs=0.001 + sampling_error),
        "accuracy": pytest.approx(0.835, abs=0.005 + 3 * sampling_error),
    }
