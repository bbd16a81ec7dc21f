"""Test name normalization, seed derivation, synthetic student data and random splits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from gradelens.queries import features, synthesis
from tests.support import naive
from tests.support.frames import assert_same_rows, to_records
from tests.support.tables import points

DISTRIBUTION_KEYS = ("grade", "attendance")


def read_valid_specs(tables) -> dict[int, dict]:
    def is_valid(spec: dict) -> bool:
        distributions = [spec[key] or {"std": None} for key in DISTRIBUTION_KEYS]
        numbers = [
            spec["n_students"],
            spec["correlation"],
            *(value for dist in distributions for value in dist.values()),
        ]
        return (
            all(number is not None and math.isfinite(number) for number in numbers)
            and all(
                dist["std"] > 0 and dist["minimum"] <= dist["maximum"]
                for dist in distributions
            )
            and spec["n_students"] > 0
            and abs(spec["correlation"]) < 1
        )

    return {
        spec["group_id"]: spec
        for spec in to_records(tables.read("cohort_specs"))
        if is_valid(spec)
    }


def get_distribution_param(spec: dict, name: str) -> np.ndarray:
    return np.array([spec[key][name] for key in DISTRIBUTION_KEYS])


def simulate_cohort(spec: dict, n: int = 100_000) -> tuple[np.ndarray, float]:
    """Simulate a large cohort with NumPy and return its clipped measures and share of scientific majors."""
    rng = np.random.default_rng(0)
    rho = spec["correlation"]
    z_scores = rng.standard_normal((n, 2)) @ np.linalg.cholesky([[1, rho], [rho, 1]]).T
    measures = (
        z_scores * get_distribution_param(spec, "std")
        + get_distribution_param(spec, "mean")
    ).clip(
        get_distribution_param(spec, "minimum"), get_distribution_param(spec, "maximum")
    )
    return measures, (rng.normal(measures @ [0.42, 0.028], 0.85) >= 7.4).mean()


def assert_standard_normal(draws: np.ndarray) -> None:
    tolerance = 5 / math.sqrt(len(draws))
    assert abs(draws.mean()) < tolerance
    assert abs(draws.std() - 1) < tolerance
    assert abs((abs(draws) < 1).mean() - 0.6827) < tolerance / 2


def iter_large_groups(
    actual: pd.DataFrame, row_number_col: str, specs: dict[int, dict]
):
    assert set(actual.group_id) == specs.keys()
    for group_id, rows in actual.groupby("group_id"):
        assert sorted(rows[row_number_col]) == list(
            range(1, specs[group_id]["n_students"] + 1)
        )
        if len(rows) >= 100:
            yield specs[group_id], rows


def test_normalize_name(tables):
    expected = [
        {
            "newcomer_id": row.newcomer_id,
            "normalized_name": (
                None if row.full_name is None else naive.canonical_name(row.full_name)
            ),
            "n_words": (
                None if row.full_name is None else len(naive.name_words(row.full_name))
            ),
        }
        for row in tables.newcomers.itertuples()
    ]
    assert_same_rows(tables.run(synthesis.normalize_name), expected)


def test_name_seed(tables):
    expected = []
    for spec in tables.read("cohort_specs").itertuples():
        name = naive.canonical_name(spec.leader_name or "")
        seed = naive.compute_name_seed(name) if name else None
        expected.append(
            {
                "group_id": spec.group_id,
                "normalized_name": name,
                "seed": seed,
                "rejected": not name,
            }
        )
    assert_same_rows(tables.run(synthesis.name_seed), expected)


def test_correlated_draws_match_specified_distributions(tables):
    actual = tables.result(synthesis.synth_correlated_normal)
    assert not actual.grade_draw.duplicated().any()
    for spec, rows in iter_large_groups(actual, "draw_no", read_valid_specs(tables)):
        grade_z, attendance_z = (
            (
                rows[["grade_draw", "attendance_draw"]].to_numpy()
                - get_distribution_param(spec, "mean")
            )
            / get_distribution_param(spec, "std")
        ).T
        assert_standard_normal(grade_z)
        assert_standard_normal(attendance_z)
        assert abs(
            (grade_z * attendance_z).mean() - spec["correlation"]
        ) < 7 / math.sqrt(len(rows))


def test_synthetic_cohorts_match_specified_distributions(tables):
    actual = tables.result(synthesis.synth_cohort)
    assert list(actual.student_id) == [f"E{number:03}" for number in actual.student_no]
    assert actual.equals(actual.round({"average_grade": 2, "attendance": 1}))
    for spec, rows in iter_large_groups(actual, "student_no", read_valid_specs(tables)):
        (simulated, scientific_share), tolerance = simulate_cohort(spec), 5 / math.sqrt(
            min(len(rows), 50_000)
        )
        assert (
            points(rows)
            == points(rows).clip(
                get_distribution_param(spec, "minimum"),
                get_distribution_param(spec, "maximum"),
            )
        ).all()
        assert (
            abs(points(rows).mean(axis=0) - simulated.mean(axis=0))
            < tolerance * get_distribution_param(spec, "std")
        ).all()
        assert (
            abs(points(rows).std(axis=0) - simulated.std(axis=0))
            < tolerance * get_distribution_param(spec, "std")
        ).all()
        assert (
            abs((rows.major == "scientific").mean() - scientific_share) < tolerance / 2
        )


def test_generate_and_profile(tables):
    actual = tables.result(synthesis.generate_and_profile).set_index("group_id")
    specs = {
        group_id: spec
        for group_id, spec in read_valid_specs(tables).items()
        if naive.name_words(spec["leader_name"] or "")
    }
    assert set(actual.index) == specs.keys()
    profiles_by_spec = {}
    for group_id, spec in specs.items():
        row, n = actual.loc[group_id], spec["n_students"]
        (simulated, scientific_share), tolerance = simulate_cohort(spec), 5 / math.sqrt(
            min(n, 50_000)
        )
        assert (
            row.n_rows,
            row.n_scientific + row.n_literary,
            row.first_id,
            row.last_id,
        ) == (n, n, "E001", f"E{n:03}")
        assert (
            abs([row.grade_mean, row.attendance_mean] - simulated.mean(axis=0))
            < tolerance * get_distribution_param(spec, "std")
        ).all()
        assert abs(row.n_scientific / n - scientific_share) < tolerance / 2
        spec_key = str(
            spec
            | {
                "group_id": None,
                "leader_name": naive.canonical_name(spec["leader_name"]),
            }
        )
        assert profiles_by_spec.setdefault(spec_key, list(row)) == list(row)


def test_noisy_score_label(tables):
    actual = tables.result(synthesis.noisy_score_label)
    scores = points(tables.complete).clip([4, 55], [19.5, 100]) @ [0.42, 0.028]
    assert_same_rows(
        actual[["student_id", "base_score"]],
        tables.complete[["student_id"]].assign(base_score=scores),
    )
    assert list(actual.drawn_major) == list(
        np.where(actual.base_score + actual.noise >= 7.4, "scientific", "literary")
    )
    if len(actual) >= 100:
        assert_standard_normal(actual.noise.to_numpy() / 0.85)
        assert abs(actual.noise.corr(actual.base_score)) < 5 / math.sqrt(len(actual))


def test_stratified_split(tables):
    actual = tables.result(features.stratified_split)
    students = tables.labelled
    assert_same_rows(actual[["student_id", "label"]], students[["student_id", "label"]])
    if len(students):
        test = students.merge(actual.query("split == 'test'"))
        assert set(actual.split) <= {"train", "test"}
        assert len(test) == -(-3 * len(students) // 10)
        assert test.label.sum() == math.floor(
            len(test) * students.label.sum() / len(students) + 0.5
        )
        mean_z_scores = naive.standardize(points(test), points(students)).mean(axis=0)
        assert mean_z_scores == pytest.approx([0, 0], abs=4 / math.sqrt(len(test)))
