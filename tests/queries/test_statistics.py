"""Check statistical tests, correlations and intervals against reference implementations."""

from __future__ import annotations

import numpy as np
import pytest

from gradelens.queries import distribution, schools, trend
from tests.support import naive
from tests.support.frames import assert_same_rows, get_single_row
from tests.support.naive import LinearFit, round_or_none
from tests.support.tables import MEASURES, finite_values, xy


def normality(values: np.ndarray, statistic_decimals: int = 4) -> dict:
    w, p = naive.shapiro_wilk(values)
    is_normal = None if p is None else bool(p > 0.05)
    return {
        "statistic": round_or_none(w, statistic_decimals),
        "p_value": round_or_none(p, 4),
        "is_normal": is_normal,
    }


def expected_normality_rows(students, statistic_decimals: int = 4) -> list[dict]:
    samples = {name: finite_values(students, name) for name in MEASURES}
    return [
        {
            "column_name": name,
            "n": len(v),
            "p_reliable": 3 <= len(v) <= 5000,
            **normality(v, statistic_decimals),
        }
        for name, v in samples.items()
    ]


def assert_rank_error(values: np.ndarray, estimate: float, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def school_lines(tables) -> dict[int, LinearFit]:
    fits = {
        school_id: LinearFit.fit(*xy(students))
        for school_id, students in tables.complete.groupby("school_id")
    }
    return {school_id: fit for school_id, fit in fits.items() if fit}


def interval(fit: LinearFit | None, x: float) -> dict:
    if fit is None or np.isnan(x):
        return dict.fromkeys(["predicted_grade", "lower_grade", "upper_grade"])
    predicted = fit.published().at(x)
    half_width = fit.published().half_width(x)
    return {
        "predicted_grade": predicted,
        "lower_grade": predicted - half_width,
        "upper_grade": predicted + half_width,
    }


def expected_reliable_zone(
    fit: LinearFit, x: np.ndarray, max_half_width: float
) -> tuple:
    zone = [
        point
        for point in np.linspace(x.min(), x.max(), 200)
        if fit.half_width(point) <= max_half_width
    ]
    return min(zone, default=None), max(zone, default=None)


def test_shapiro_wilk(tables):
    assert_same_rows(
        tables.run(distribution.shapiro_wilk), expected_normality_rows(tables.students)
    )


def test_school_normality(tables):
    expected = [
        {"school_id": school_id, **row}
        for school_id, students in tables.students.groupby("school_id")
        for row in expected_normality_rows(students, statistic_decimals=12)
        if row["n"]
    ]
    assert_same_rows(tables.run(schools.school_normality), expected)


def test_sampled_shapiro_wilk_uses_reported_sample_ids(tables):
    actual = tables.run(distribution.shapiro_wilk_sampled).to_pylist()
    assert sorted(row["column_name"] for row in actual) == sorted(MEASURES)
    for row in actual:
        n = len(finite_values(tables.students, row["column_name"]))
        sample = finite_values(
            tables.students.set_index("student_id").loc[row["sample_ids"]],
            row["column_name"],
        )
        assert row["sample_ids"] == sorted(set(row["sample_ids"]))
        assert len(sample) == min(n, 5000)
        assert_same_rows(
            [row], [row | {"n": n, "n_sampled": len(sample), **normality(sample)}]
        )


def test_approx_quartiles_are_within_rank_error_bound(tables):
    actual = tables.result(distribution.approx_quartiles).set_index(
        ["school_year", "column_name"]
    )
    groups = {
        (year, name): finite_values(students, name)
        for year, students in tables.students.groupby("school_year")
        for name in MEASURES
    }
    assert set(actual.index) == {key for key, values in groups.items() if len(values)}
    for key, row in actual.iterrows():
        assert (row.n, row.minimum, row.maximum) == (
            len(groups[key]),
            groups[key].min(),
            groups[key].max(),
        )
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_rank_error(groups[key], row[name], quantile)


def test_iqr_outlier_counts_are_exact_for_approx_bounds(tables):
    actual = tables.result(distribution.approx_outliers_iqr).set_index("event_type")
    groups = {
        event_type: finite_values(events, "value")
        for event_type, events in tables.read("events").groupby("event_type")
    }
    assert set(actual.index) == {
        event_type for event_type, values in groups.items() if len(values)
    }
    for event_type, row in actual.iterrows():
        values, margin = groups[event_type], 1.5 * (row.q3 - row.q1)
        assert_rank_error(values, row.q1, 0.25)
        assert_rank_error(values, row.q3, 0.75)
        assert (row.n, row.lower_bound, row.upper_bound) == (
            len(values),
            row.q1 - margin,
            row.q3 + margin,
        )
        assert (row.n_low, row.n_high) == (
            (values < row.lower_bound).sum(),
            (values > row.upper_bound).sum(),
        )


@pytest.mark.parametrize(
    ("query", "name", "textbook"),
    [
        (trend.pearson_corr, "pearson_r", naive.pearson),
        (trend.spearman_corr, "spearman_rho", naive.spearman),
    ],
)
def test_correlation(tables, query, name, textbook):
    r, p = textbook(*xy(tables.complete))
    assert_same_rows(
        tables.run(query),
        [
            {
                "n": len(tables.complete),
                name: round_or_none(r, 4),
                "p_value": round_or_none(p, 4),
            }
        ],
    )


def test_approx_spearman_is_close_to_exact(tables):
    expected = [
        {
            "school_year": year,
            "n": len(students),
            "spearman_rho": naive.spearman(*xy(students))[0],
        }
        for year, students in tables.complete.groupby("school_year")
    ]
    assert_same_rows(tables.run(trend.approx_spearman), expected, tolerance=0.001)


def test_auto_correlation(tables):
    actual = get_single_row(tables.run(trend.auto_correlation))
    expected = {
        "n": len(tables.complete),
        **naive.select_correlation(*xy(tables.complete)),
    }
    assert actual == {
        name: expected[name] for name in ("n", "method_used", "coefficient", "p_value")
    }


def test_correlation_strength(tables):
    actual = get_single_row(tables.run(trend.correlation_strength))
    r = naive.pearson(*xy(tables.complete))[0]
    if r is None:
        assert set(actual.values()) == {None}
    else:
        assert f"{r:.3f}" in actual.pop("interpretation")
        assert actual == {
            "pearson_r": round_or_none(r, 4),
            **naive.describe_correlation(round_or_none(r, 4)),
        }


def test_school_correlation(tables):
    expected = [
        {
            "school_id": school_id,
            "n": len(students),
            **naive.select_correlation(*xy(students)),
        }
        for school_id, students in tables.complete.groupby("school_id")
    ]
    assert_same_rows(tables.run(schools.school_correlation), expected)


def test_ols_fit(tables):
    actual = get_single_row(tables.run(trend.ols_fit))
    fit = LinearFit.fit(*xy(tables.complete))
    expected = dict.fromkeys(actual) | {"n": len(tables.complete)}
    if fit:
        (r, p), rounded_fit = naive.pearson(*xy(tables.complete)), fit.published()
        expected |= vars(rounded_fit) | {
            "df": fit.n - 2,
            "r_squared": r and round_or_none(r * r, 4),
            "r_squared_pct": r and round_or_none(r * r * 100, 1),
            "pearson_r": round_or_none(r, 4),
            "p_value_slope": round_or_none(p, 6),
            "t_critical": round_or_none(naive.student_critical(fit.n - 2), 3),
            "equation": f"grade = {rounded_fit.slope:z.4f} × attendance + {rounded_fit.intercept:z.4f}",
        }
    assert_same_rows([actual], [expected])


def test_prediction_interval(tables):
    fit = LinearFit.fit(*xy(tables.complete))
    newcomers = tables.newcomers.itertuples()
    expected = [
        {"newcomer_id": row.newcomer_id, **interval(fit, row.attendance)}
        for row in newcomers
    ]
    assert_same_rows(tables.run(trend.prediction_interval), expected)


def test_prediction_band(tables):
    x, y = xy(tables.complete)
    fit = LinearFit.fit(x, y)
    grid = np.linspace(x.min() - 2, x.max() + 2, 200) if fit else []
    expected = [
        {"point_no": i, "attendance": point, **interval(fit, point)}
        for i, point in enumerate(grid)
    ]
    assert_same_rows(tables.run(trend.prediction_band), expected)


def test_prediction_reliability(tables):
    x, y = xy(tables.complete)
    expected = []
    if unrounded_fit := LinearFit.fit(x, y):
        fit = unrounded_fit.published()
        grid = np.linspace(x.min(), x.max(), 200)
        margin = 1.5 * x.std(ddof=1)
        eval_points = {
            "min": fit.x_mean,
            "left": grid[0],
            "center": grid[100],
            "right": grid[199],
        }
        bounds = [
            *expected_reliable_zone(fit, x, 4.5),
            *np.clip([fit.x_mean - margin, fit.x_mean + margin], x.min(), x.max()),
        ]
        bound_names = ["zone_low", "zone_high", "supported_low", "supported_high"]
        expected.append(
            {
                "n": fit.n,
                "rmse": fit.rmse,
                "globally_unreliable": fit.half_width(fit.x_mean) > 4.5,
            }
            | {
                f"{prefix}_half_width": round_or_none(fit.half_width(point), 2)
                for prefix, point in eval_points.items()
            }
            | {
                name: round_or_none(bound, 1)
                for name, bound in zip(bound_names, bounds)
            }
        )
    assert_same_rows(tables.run(trend.prediction_reliability), expected)


def test_interval_coverage(tables):
    expected = []
    for year, students in tables.complete.groupby("school_year"):
        if fit := LinearFit.fit(
            *xy(tables.complete[tables.complete.school_year < year])
        ):
            x, y = xy(students)
            residuals = y - fit.at(x)
            half_widths = fit.half_width(x) + 1e-9
            counts = {"n_train": fit.n, "n_test": len(x)}
            miss_counts = {
                "n_below": (residuals < -half_widths).sum(),
                "n_above": (residuals > half_widths).sum(),
            }
            means = {
                "coverage": (abs(residuals) <= half_widths).mean(),
                "mean_residual": residuals.mean(),
            }
            expected.append({"school_year": year} | counts | miss_counts | means)
    assert_same_rows(tables.run(trend.interval_coverage), expected)


def test_school_regression(tables):
    thresholds = tables.read("schools").set_index("school_id").pi_half_width_alert
    thresholds = thresholds[np.isfinite(thresholds) & (thresholds > 0)]
    groups = tables.complete.groupby("school_id")
    expected = []
    for school_id, fit in school_lines(tables).items():
        (x, y), threshold = xy(groups.get_group(school_id)), thresholds.get(
            school_id, 4.5
        )
        r = naive.pearson(x, y)[0]
        min_half_width = fit.half_width(fit.x_mean)
        expected.append(
            {
                "school_id": school_id,
                "n": fit.n,
                "slope": fit.slope,
                "intercept": fit.intercept,
                "rmse": fit.rmse,
            }
            | {
                "r_squared": r and r * r,
                "min_half_width": min_half_width,
                "globally_unreliable": min_half_width > threshold,
            }
            | dict(
                zip(
                    ["zone_low", "zone_high"], expected_reliable_zone(fit, x, threshold)
                )
            )
        )
    assert_same_rows(tables.run(schools.school_regression), expected)


def test_school_prediction_intervals(tables):
    fits = school_lines(tables)
    expected = tables.newcomers[["newcomer_id", "school_id"]].copy()
    pairs = [
        (fits.get(row.school_id), row.attendance)
        for row in tables.newcomers.itertuples()
    ]
    expected["predicted_grade"] = [fit.at(x) if fit else np.nan for fit, x in pairs]
    expected["half_width"] = [fit.half_width(x) if fit else np.nan for fit, x in pairs]
    assert_same_rows(tables.run(schools.school_prediction_intervals), expected)
