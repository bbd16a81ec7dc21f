"""Compare logistic models with an independent solver, and decision trees with an exhaustive greedy reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gradelens.queries import feeds, orientation, schools
from tests.support import naive
from tests.support.frames import assert_same_rows
from tests.support.naive import Logistic
from tests.support.tables import filter_finite_measures, points


def fit(students: pd.DataFrame) -> Logistic | None:
    return Logistic.fit(points(students), students.label.to_numpy())


def split_by_year(tables) -> tuple[pd.DataFrame, pd.DataFrame]:
    students = tables.labelled.dropna(subset="school_year")
    is_latest_year = students.school_year == students.school_year.max()
    return students[~is_latest_year], students[is_latest_year]


def predict_majors(model: Logistic | None, newcomers: pd.DataFrame) -> pd.DataFrame:
    probability = (
        model.probability(points(newcomers))
        if model
        else np.full(len(newcomers), np.nan)
    )
    major = np.where(
        np.isnan(probability),
        None,
        np.where(probability > 0.5, "scientific", "literary"),
    )
    return newcomers[["newcomer_id"]].assign(
        probability=probability, suggested_major=major
    )


def test_logistic_regression(tables):
    train, test = split_by_year(tables)
    expected = []
    if model := fit(train):
        probability = model.probability(points(test))
        expected = test[["student_id", "label"]].assign(
            probability=probability, prediction=(probability > 0.5) * 1
        )
    assert_same_rows(tables.run(orientation.logistic_regression), expected)


def test_decision_grid(tables):
    actual = tables.result(orientation.decision_grid).sort_values(
        ["grade_index", "attendance_index"]
    )
    model = fit(tables.labelled)
    scaled = naive.standardize(points(tables.labelled))
    assert list(actual.grade_index * 300 + actual.attendance_index) == list(
        range(90_000 if model else 0)
    )
    if model:
        axes = np.linspace(scaled.min(axis=0) - 0.5, scaled.max(axis=0) + 0.5, 300)
        grid = np.column_stack(
            [axes[actual.grade_index, 0], axes[actual.attendance_index, 1]]
        )
        np.testing.assert_allclose(actual[["grade_z", "attendance_z"]], grid, atol=1e-9)
        np.testing.assert_allclose(actual.probability, model.at_scaled(grid), atol=1e-9)
        assert (actual.prediction == (actual.probability > 0.5)).all()


def test_newcomer_orientation(tables):
    assert_same_rows(
        tables.run(orientation.newcomer_orientation),
        predict_majors(fit(tables.labelled), tables.newcomers),
    )


def test_stream_advice_disagreements(tables):
    advised = filter_finite_measures(tables.newcomers).query(
        "teacher_advice in ['scientific', 'literary']"
    )
    expected = (
        predict_majors(fit(tables.labelled), advised)
        .assign(teacher_advice=advised.teacher_advice)
        .dropna()
    )
    expected = expected.assign(
        needs_review=expected.suggested_major != expected.teacher_advice
    )
    assert_same_rows(tables.run(feeds.stream_advice_disagreements), expected)


def test_yearly_model_review(tables):
    expected = []
    for year, test in tables.labelled.groupby("school_year"):
        if model := fit(tables.labelled[tables.labelled.school_year < year]):
            probability = model.probability(points(test))
            expected.append(
                {"school_year": year, "n_train": len(model.train), "n_test": len(test)}
                | dict(
                    zip(["grade_weight", "attendance_weight"], model.coefficients[1:])
                )
                | {
                    "mean_probability": probability.mean(),
                    "positive_share": test.label.mean(),
                }
                | {"accuracy": ((probability > 0.5) == test.label).mean()}
            )
    assert_same_rows(tables.run(orientation.yearly_model_review), expected)


def test_school_logistic(tables):
    expected = []
    for school_id, students in tables.labelled.groupby("school_id"):
        model = fit(students)
        fit_values = [*model.coefficients, model.objective] if model else [None] * 4
        expected.append(
            {
                "school_id": school_id,
                "n": len(students),
                "n_positive": students.label.sum(),
            }
            | dict(
                zip(
                    ["intercept", "grade_weight", "attendance_weight", "objective"],
                    fit_values,
                )
            )
        )
    assert_same_rows(tables.run(schools.school_logistic), expected)


def test_decision_tree(tables):
    (train, test), actual = split_by_year(tables), tables.result(
        orientation.decision_tree
    )
    splits = pd.concat([train.assign(split="train"), test.assign(split="test")])
    columns = ["student_id", "split", "label"]
    assert_same_rows(actual[columns], splits[columns] if len(train) else [])
    if len(train):
        joined = actual.merge(splits)
        labels_by_leaf = {
            leaf: rows.to_numpy()
            for leaf, rows in joined.query("split == 'train'").groupby("leaf_id").label
        }
        assert len(labels_by_leaf) <= 16
        assert (
            joined.prediction
            == [labels_by_leaf[leaf].mean() > 0.5 for leaf in joined.leaf_id]
        ).all()
        reference_leaves = naive.greedy_tree_leaves(
            points(train), train.label.to_numpy()
        )
        assert (
            naive.impurity(list(labels_by_leaf.values()))
            <= naive.impurity(reference_leaves) + 0.003
        )
        for _, rows in joined.groupby("leaf_id"):
            in_bounds = (points(joined) >= points(rows).min(axis=0)) & (
                points(joined) <= points(rows).max(axis=0)
            )
            assert in_bounds.all(axis=1).sum() == len(rows)


def test_tree_nodes(tables):
    nodes = {
        row["node_id"]: row for row in tables.run(orientation.tree_nodes).to_pylist()
    }

    def validate_and_collect_leaves(
        node_id: int, students: pd.DataFrame
    ) -> list[np.ndarray]:
        node = nodes.pop(node_id)
        labels = students.label.to_numpy()
        assert node["depth"] == node_id.bit_length() - 1 <= 4
        assert (node["n_samples"], node["n_positive"]) == (len(labels), labels.sum())
        assert (node["n_negative"], node["prediction"]) == (
            (labels == 0).sum(),
            labels.mean() > 0.5,
        )
        assert node["impurity"] == pytest.approx(2 * labels.var())
        if node["feature"] is None:
            assert node["threshold"] is None
            return [labels]
        left_mask = students[node["feature"]] <= node["threshold"]
        return validate_and_collect_leaves(
            2 * node_id, students[left_mask]
        ) + validate_and_collect_leaves(2 * node_id + 1, students[~left_mask])

    if len(tables.labelled):
        reference_leaves = naive.greedy_tree_leaves(
            points(tables.labelled), tables.labelled.label.to_numpy()
        )
        assert (
            naive.impurity(validate_and_collect_leaves(1, tables.labelled))
            <= naive.impurity(reference_leaves) + 0.003
        )
    assert not nodes
