"""Operator tests on small, hand-computable examples and on edge cases."""

from __future__ import annotations

import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gradelens.operators import (
    correlation,
    descriptive,
    evaluation,
    intervals,
    kmeans,
    outliers,
    regression,
    sampling,
)
from gradelens.operators.anchors import Anchors
from gradelens.operators.logistic import fit_logistic
from gradelens.operators.normality import shapiro_wilk, shapiro_wilk_sampled
from gradelens.operators.profiles import build_cluster_profiles
from gradelens.operators.quantiles import fit_quantiles, compute_table_quantiles
from gradelens.operators.scaling import (
    fit_scaler,
    inverse_standardize,
    standardize,
    standardize_complete_rows,
)
from gradelens.operators.silhouette import silhouette
from gradelens.operators.tree import fit_decision_tree, predict_tree
from gradelens.plans.groups import solve_groups
from gradelens.plans.limits import HOT_GROUP_ROWS_KEY
from tests.support import naive
from tests.support.frames import (
    LARGE_DATA_CONF,
    assert_same_rows,
    columns,
    create_df,
    get_single_row,
    to_records,
    session_settings,
)


@pytest.fixture
def random():
    return np.random.default_rng(3)


@pytest.fixture
def one_far_value(spark):
    return columns(spark, x=[*range(1, 10), 100])


@pytest.fixture
def five_pairs(spark):
    return columns(spark, x=[1, 2, 3, 4, 5], y=[2, 4, 5, 4, 5])


@pytest.fixture
def rectangle(spark):
    return columns(
        spark,
        a=[0.0, 0.0, 4.0, 4.0],
        b=[0.0, 3.0, 0.0, 3.0],
        side=["left", "left", "right", "right"],
    )


def create_points_df(spark, points: np.ndarray, **extra_columns):
    return columns(spark, a=points[:, 0], b=points[:, 1], **extra_columns)


def assert_row_matches(row: dict, **expected) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(expected, abs=5e-5)


class TestDistribution:
    def test_box_plot_summary_fences_and_whiskers(self, one_far_value):
        limits = outliers.fit_limits(one_far_value, "x")
        box = get_single_row(
            outliers.box_plot(
                outliers.flag_outliers(one_far_value, "x", limits), "x", limits
            )
        )
        assert_row_matches(
            box,
            mean=14.5,
            median=5.5,
            variance=909.16667,
            q1=3.25,
            q3=7.75,
            lower_bound=-3.5,
        )
        assert_row_matches(
            box, upper_bound=14.5, whisker_low=1, whisker_high=9, n_low_z=0, n_high_z=1
        )

    def test_iqr_and_zscore_flag_outlier_with_direction(self, one_far_value):
        assert_row_matches(
            get_single_row(outliers.iqr_outliers(one_far_value, "x")),
            x=100,
            type_iqr="high",
        )
        negated_df = one_far_value.withColumn("x", -F.col("x"))
        assert_row_matches(
            get_single_row(outliers.find_zscore_outliers(negated_df, "x")),
            z_score=-2.8356,
            type_z="low",
        )

    def test_boundary_value_is_not_an_outlier(self, spark):
        assert outliers.iqr_outliers(
            columns(spark, x=[0.1, 0.1, 0.2, 0.3, 0.6]), "x"
        ).isEmpty()
        assert outliers.find_zscore_outliers(
            columns(spark, x=[-3.0, 3.0, *[0.0] * 7]), "x"
        ).isEmpty()

    def test_histogram_keeps_empty_bins(self, one_far_value):
        bins_df = descriptive.histogram(
            one_far_value, "x", descriptive.fit_summary(one_far_value, "x")
        )
        assert [row["count"] for row in to_records(bins_df.orderBy("bin_no"))] == [
            7,
            2,
            *[0] * 12,
            1,
        ]

    @settings(max_examples=12, deadline=None, database=None, derandomize=True)
    @given(values=st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
    def test_quantiles_match_numpy_for_arbitrary_doubles(self, spark, values):
        probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
        assert compute_table_quantiles(columns(spark, x=values), ["x"], probabilities)[
            "x"
        ] == list(np.quantile(values, probabilities))

    def test_quantiles_requiring_multiple_refinement_passes(self, spark, random):
        values = 1e9 + np.concatenate(
            [random.normal(size=20_000) * 1e-3, np.zeros(10_000), [1e5]]
        )
        probabilities = [0.25, 0.5, 0.9]
        actual = compute_table_quantiles(
            columns(spark, x=values, y=-values), ["x", "y"], probabilities
        )
        assert actual == {
            "x": list(np.quantile(values, probabilities)),
            "y": list(np.quantile(-values, probabilities)),
        }

    @pytest.mark.parametrize(
        ("values", "statistic", "p_value"),
        [
            ([1, 2, 4], 0.9643, 0.6369),
            ([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], 0.7888, 0.0067),
        ],
    )
    def test_shapiro_wilk_on_known_samples(self, spark, values, statistic, p_value):
        assert_row_matches(
            get_single_row(shapiro_wilk(columns(spark, x=values), ["x"])),
            statistic=statistic,
            p_value=p_value,
        )

    def test_shapiro_wilk_matches_reference_for_small_samples(self, spark, random):
        samples = {n: random.normal(size=n) for n in range(1, 15)}
        df = create_df(
            spark,
            "size INT, x DOUBLE",
            [(n, value) for n, values in samples.items() for value in values],
        )
        for row in to_records(shapiro_wilk(df, ["x"], ["size"])):
            assert (row["statistic"], row["p_value"]) == pytest.approx(
                naive.shapiro_wilk(samples[row["size"]])
            )

    def test_sample_has_exact_size_and_is_uniform_and_partition_independent(
        self, spark
    ):
        df = spark.range(60_000).withColumn("x", F.col("id") / 60_000)
        first, second = (
            get_single_row(shapiro_wilk_sampled(df.repartition(n), ["x"], "id"))
            for n in (1, 5)
        )
        assert (first["n"], first["n_sampled"], first["sample_ids"]) == (
            60_000,
            5000,
            second["sample_ids"],
        )
        assert first["sample_ids"] == pytest.approx(
            np.linspace(0, 60_000, 5000), abs=0.025 * 60_000
        )


class TestRegression:
    def test_line_report(self, five_pairs):
        report = get_single_row(
            regression.build_line_report(
                regression.fit_line(five_pairs, "x", "y"), "x", "y"
            )
        )
        assert_row_matches(
            report,
            slope=0.6,
            intercept=2.2,
            r_squared=0.6,
            pearson_r=0.7746,
            rmse=0.894,
            t_critical=3.182,
        )
        assert (report["p_value_slope"], report["equation"]) == (
            0.124027,
            "y = 0.6000 × x + 2.2000",
        )

    def test_spearman_uses_average_rank_for_ties(self, five_pairs):
        assert_row_matches(
            get_single_row(correlation.spearman(five_pairs, "x", "y")),
            spearman_rho=0.7379,
        )

    def test_largest_residuals_break_ties_by_key(self, five_pairs):
        residuals_df = regression.with_residuals(
            five_pairs, "x", "y", regression.fit_line(five_pairs, "x", "y")
        )
        top_df = regression.top_surprises(residuals_df, "id").orderBy("list_rank")
        assert [(row.id, row.residual) for row in top_df.collect()] == [
            (3, 1.0),
            (1, -0.8),
            (2, 0.6),
        ]

    @pytest.mark.parametrize(
        ("sigma", "wanted"), [(0.5, {4: "high_x_low_y", 2: "low_x_high_y"}), (1.5, {})]
    )
    def test_counter_examples(self, five_pairs, sigma, wanted):
        model = regression.fit_line(five_pairs, "x", "y")
        medians = fit_quantiles(five_pairs, "x", {"median": 0.5})
        residuals_df = regression.with_residuals(
            five_pairs, "x", "y", model, sigma=sigma
        )
        assert (
            dict(
                regression.counter_examples(residuals_df, "x", "id", medians)
                .select("id", "kind")
                .collect()
            )
            == wanted
        )

    def test_prediction_intervals_from_exact_and_rounded_models(
        self, spark, five_pairs
    ):
        model = regression.fit_line(five_pairs, "x", "y")
        input_df = columns(spark, x=[3])
        assert_row_matches(
            get_single_row(intervals.with_intervals(input_df, "x", model)),
            predicted=4.0,
            half_width=3.11815,
        )
        assert_row_matches(
            get_single_row(
                intervals.with_intervals(input_df, "x", regression.round_line(model))
            ),
            half_width=3.1167,
        )

    def test_reliable_zone_shrinks_as_alert_threshold_decreases(self, five_pairs):
        model = regression.fit_line(five_pairs, "x", "y")
        assert_row_matches(
            get_single_row(intervals.with_reliability(model, 4.0)),
            zone_low=1,
            zone_high=5,
        )
        assert_row_matches(
            get_single_row(intervals.with_reliability(model, 3.2)),
            zone_low=2.206,
            zone_high=3.794,
        )
        assert_row_matches(
            get_single_row(intervals.with_reliability(model, 3.0)),
            zone_low=None,
            globally_unreliable=True,
        )

    def test_perfect_fit_has_no_off_trend_rows(self, spark, random):
        x = random.normal(88, 10, 500)
        df = columns(spark, x=x, y=0.1832 * x - 4.267).repartition(4)
        model = regression.fit_line(df, "x", "y")
        assert get_single_row(model)["rmse"] == 0
        assert (
            regression.with_residuals(df, "x", "y", model).where("off_trend").isEmpty()
        )

    def test_correlation_strength_uses_rounded_coefficient(self, spark):
        strength_df = correlation.with_strength(
            columns(spark, r=[0.29994, 0.29996, -0.5, 0.7, 0.00004, None]), "r"
        )
        assert [
            (row.strength, row.direction) for row in strength_df.orderBy("id").collect()
        ] == [
            ("weak", "positive"),
            ("moderate", "positive"),
            ("moderate to strong", "negative"),
            ("strong", "positive"),
            ("weak", "negative"),
            (None, None),
        ]

    def test_binned_spearman_with_heavy_ties_and_non_monotonic_relationship(
        self, spark, random
    ):
        x = np.minimum(random.normal(size=60_000), 0.2)
        y = np.abs(x + 0.5) + random.standard_cauchy(60_000) / 20
        result = get_single_row(
            correlation.estimate_spearman(columns(spark, x=x, y=y), "x", "y", "id")
        )
        assert result["spearman_rho"] == pytest.approx(
            naive.spearman(x, y)[0], abs=2e-4
        )


class TestClusters:
    def test_scaling_uses_population_stddev_and_is_invertible(self, rectangle):
        scaler = fit_scaler(rectangle, ["a", "b"])
        scaled_df = standardize(rectangle, ["a", "b"], scaler)
        assert {
            abs(row[name]) for row in to_records(scaled_df) for name in ("a_z", "b_z")
        } == {1.0}
        assert_same_rows(
            inverse_standardize(scaled_df.drop("a", "b"), ["a", "b"], scaler), scaled_df
        )

    def test_extreme_magnitudes_scale_to_finite_values(self, spark):
        max_float = sys.float_info.max
        df = columns(
            spark,
            a=[max_float, -max_float, 0.0],
            b=[1e-300, 3e-300, 2e-300],
            c=[1e17] * 3,
        )
        scaled_df = (
            standardize_complete_rows(df, ["a", "b", "c"])
            .orderBy("id")
            .select("a_z", "b_z", "c_z")
        )
        assert np.array(scaled_df.collect()) == pytest.approx(
            np.array([[1, -1, 0], [-1, 1, 0], [0, 0, 0]])
        )

    def test_silhouette_and_kmeans_on_rectangle(self, rectangle):
        assert_row_matches(
            get_single_row(silhouette(rectangle, ["a", "b"], "side")), silhouette=1 / 3
        )
        fit = get_single_row(kmeans.fit_kmeans(rectangle, ["a", "b"], [2]))
        assert (fit["inertia"], fit["a_centres"], fit["b_centres"]) == (
            9,
            [0, 4],
            [1.5, 1.5],
        )

    @pytest.mark.parametrize(("best_separated", "chosen"), [(5, 3), (2, 2)])
    def test_select_k_takes_smaller_of_elbow_and_best_silhouette(
        self, spark, best_separated, chosen
    ):
        k_values = np.arange(2, 9)
        scores_df = columns(
            spark,
            k=k_values,
            inertia=[100, 60, 50, 44, 40, 37, 35],
            silhouette=(k_values == best_separated) * 0.5,
        )
        assert (
            get_single_row(kmeans.select_k(scores_df).where("selected"))["k"] == chosen
        )

    def test_assigns_profile_names_and_allows_duplicates(self, spark):
        members_df = columns(spark, a=[1, 2, -3, 1, -1, 0], b=[1, 1, -1, -1, 1, -1])
        profiles_df = build_cluster_profiles(
            members_df, ("a", "b"), "id", ("both", "neither", "first", "other")
        ).orderBy("id")
        names = [row.profile_name for row in profiles_df.collect()]
        assert names == ["both", "both", "neither", "first", "other", "other"]

    def test_recovers_separated_blobs_regardless_of_partitioning(self, spark, random):
        centroids = np.array([[-1.2, -0.7], [0.0, 1.4], [1.2, -0.7]])
        df = create_points_df(
            spark, centroids.repeat(4000, axis=0) + random.normal(0, 0.2, (12_000, 2))
        )
        first, second = (
            to_records(kmeans.sweep_k(df.repartition(n), ["a", "b"])) for n in (1, 6)
        )
        assert_same_rows(first, second)
        [selected] = [fit for fit in first if fit["selected"]]
        assert np.column_stack(
            [selected["a_centres"], selected["b_centres"]]
        ) == pytest.approx(centroids, abs=0.02)

    @pytest.mark.parametrize(
        "shape", ["ceiling", "heavy tails", "far outlier", "mostly one point"]
    )
    def test_grid_aggregated_kmeans_is_accurate_on_full_data(
        self, spark, random, shape
    ):
        normal_points = random.normal(size=(5000, 2))
        points = naive.standardize(
            {
                "ceiling": np.minimum(normal_points @ [[1, 0.6], [0, 0.8]], [9, 0.5]),
                "heavy tails": random.standard_cauchy((5000, 2)),
                "far outlier": np.vstack([normal_points, [[1e6, 1e6]]]),
                "mostly one point": np.vstack(
                    [np.zeros((5000, 2)), 50 + normal_points[:12] / 100]
                ),
            }[shape]
        )
        fits = to_records(
            kmeans.fit_kmeans(
                create_points_df(spark, points),
                ["a", "b"],
                [3, 8],
                with_silhouette=True,
            )
        )
        assert len(fits) == 2
        for fit in fits:
            centroids = np.column_stack([fit["a_centres"], fit["b_centres"]])
            labels = naive.pairwise_distances(points, centroids).argmin(axis=1)
            means = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in range(fit["k"])]
            )
            assert means == pytest.approx(centroids, abs=0.015)
            assert fit["inertia"] == pytest.approx(naive.inertia(points, centroids))
            assert fit["inertia"] <= 1.1 * naive.best_inertia(points, fit["k"])
            assert fit["silhouette"] == pytest.approx(
                naive.silhouette(points, labels), abs=0.005
            )

    def test_kmeans_silhouette_requires_no_extra_scan(self, spark, random):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        df = create_points_df(spark, random.normal(size=(6000, 2)))
        df = df.mapInArrow(count_rows, df.schema)
        baseline_fits = to_records(kmeans.fit_kmeans(df, ["a", "b"], [2, 3]))
        baseline_rows_read, rows_read.value = rows_read.value, 0
        assert_same_rows(
            kmeans.fit_kmeans(df, ["a", "b"], [2, 3], with_silhouette=True).drop(
                "silhouette"
            ),
            baseline_fits,
        )
        assert rows_read.value == baseline_rows_read

    def test_silhouette_is_recomputed_after_centroid_refinement(
        self, spark, random, monkeypatch
    ):
        monkeypatch.setattr(kmeans, "CENTRE_TOLERANCE", 0.001)
        monkeypatch.setattr(kmeans, "_CELLS", 100)
        points = random.exponential(size=(3000, 2))
        fit = get_single_row(
            kmeans.fit_kmeans(
                create_points_df(spark, points), ["a", "b"], [3], with_silhouette=True
            )
        )
        centroids = np.column_stack([fit["a_centres"], fit["b_centres"]])
        labels = naive.pairwise_distances(points, centroids).argmin(axis=1)
        assert centroids == pytest.approx(
            np.array([points[labels == i].mean(axis=0) for i in range(3)]), abs=0.001
        )
        assert fit["silhouette"] == pytest.approx(naive.silhouette(points, labels))

    def test_silhouette_with_large_overlapping_clusters(self, spark, random):
        labels = random.integers(0, 2, 8000)
        points = random.standard_t(3, (8000, 2)) + labels[:, None] * 2
        result = get_single_row(
            silhouette(
                create_points_df(spark, points, label=labels), ["a", "b"], "label"
            )
        )
        assert result["silhouette"] == pytest.approx(
            naive.silhouette(points, labels), abs=0.002
        )

    def test_silhouette_with_many_clusters(self, spark, random):
        points = random.standard_t(5, (15_000, 2))
        labels = naive.pairwise_distances(points, points[:40]).argmin(axis=1)
        result = get_single_row(
            silhouette(
                create_points_df(spark, points, label=labels), ["a", "b"], "label"
            )
        )
        assert result["silhouette"] == pytest.approx(
            naive.silhouette(points, labels), abs=0.003
        )

    def test_silhouette_compares_only_neighbouring_clusters_in_bounded_blocks(
        self, spark, random, monkeypatch
    ):
        points = np.vstack([random.normal(size=(12_000, 2)), [[40, 40]]])
        candidate_counts = []
        block_sizes = []
        labels = naive.pairwise_distances(points, points[-100:]).argmin(axis=1)

        def solve_groups_spy(df, keys, *args):
            (candidate_counts if "_host" in df.columns else block_sizes).extend(
                df.groupBy(*keys).count().toPandas()["count"]
            )
            return solve_groups(df, keys, *args)

        monkeypatch.setattr(
            "gradelens.operators.silhouette.solve_groups", solve_groups_spy
        )
        with session_settings(spark, {HOT_GROUP_ROWS_KEY: "512"}):
            result = get_single_row(
                silhouette(
                    create_points_df(spark, points, label=labels), ["a", "b"], "label"
                )
            )
        assert_row_matches(
            result,
            n=12_001,
            n_clusters=100,
            silhouette=naive.silhouette(points, labels),
            error_bound=0,
        )
        assert (
            len(block_sizes) > 100
            and max(block_sizes) <= 300
            and np.mean(candidate_counts) < 15
        )

    def test_blockwise_silhouette_matches_default_plan_on_aggregated_clusters(
        self, spark, random
    ):
        labels = random.integers(0, 3, 9000)
        points = random.normal(size=(9000, 2)) + labels[:, None]
        groups = np.digitize(np.arange(9000), [50, 700])
        df = create_points_df(
            spark, points, label=np.where(groups == 1, 0, labels), group=groups
        )
        expected = to_records(silhouette(df, ["a", "b"], "label", ["group"]))
        with session_settings(spark, {HOT_GROUP_ROWS_KEY: "600"}):
            assert_same_rows(silhouette(df, ["a", "b"], "label", ["group"]), expected)

    def test_silhouette_with_many_clusters_is_exact_and_balanced_across_tasks(
        self, spark, random, monkeypatch
    ):
        points = random.normal(size=(12_000, 2))
        cells_per_task = []
        labels = naive.pairwise_distances(points, points[:100]).argmin(axis=1)

        def solve_groups_spy(cells_df, *args):
            cells_per_task.append(
                cells_df.where("_scored").groupBy("_task").count().toPandas()["count"]
            )
            return solve_groups(cells_df, *args)

        monkeypatch.setattr(
            "gradelens.operators.silhouette.solve_groups", solve_groups_spy
        )
        result = get_single_row(
            silhouette(
                create_points_df(spark, points, label=labels), ["a", "b"], "label"
            )
        )
        assert (result["silhouette"], result["error_bound"]) == (
            pytest.approx(naive.silhouette(points, labels)),
            0,
        )
        assert len(cells_per_task[0]) == 8 and cells_per_task[0].max() < 1700

    def test_coarse_grid_respects_error_bound_and_is_refined_to_tolerance(
        self, spark, random, monkeypatch
    ):
        monkeypatch.setattr("gradelens.plans.condensing._CELLS_PER_RADIUS", 2)
        labels = random.integers(0, 3, 9000)
        points = (
            random.standard_t(4, (9000, 2)) + np.array([[0, 0], [2, 0], [1, 2]])[labels]
        )
        df = create_points_df(spark, points, label=labels)
        expected = naive.silhouette(points, labels)
        coarse, fine = (
            get_single_row(silhouette(df, ["a", "b"], "label", tolerance=tolerance))
            for tolerance in (5, 0.01)
        )
        assert coarse["error_bound"] > 0.01 >= fine["error_bound"]
        assert all(
            abs(result["silhouette"] - expected) <= result["error_bound"]
            for result in (coarse, fine)
        )

    def test_grid_is_not_over_refined_when_tolerance_is_narrowly_missed(
        self, spark, random, monkeypatch
    ):
        monkeypatch.setattr(
            "gradelens.operators.silhouette._ADAPTIVE_CELLS_PER_CLUSTER", []
        )
        points = random.uniform(-2, 2, (12_000, 2))
        labels = (points > 0) @ np.array([1, 2])
        df = create_points_df(spark, points, label=labels)
        tolerance = (
            0.7
            * get_single_row(silhouette(df, ["a", "b"], "label", tolerance=5))[
                "error_bound"
            ]
        )
        result = get_single_row(
            silhouette(df, ["a", "b"], "label", tolerance=tolerance)
        )
        assert tolerance / 4 < result["error_bound"] <= tolerance
        assert (
            abs(result["silhouette"] - naive.silhouette(points, labels))
            <= result["error_bound"]
        )

    def test_extreme_outlier_does_not_collapse_distinct_points(self, spark):
        df = standardize_complete_rows(
            columns(spark, a=[*np.linspace(0, 20, 5000), 1e18], b=[1.0] * 5001),
            ["a", "b"],
        )
        assert kmeans.sweep_k(df, ["a_z", "b_z"]).count() == 7

    def test_assigns_nearest_of_many_anchors(self, spark, random):
        points = naive.standardize(random.normal(size=(300, 2)))
        anchor_points = random.normal(size=(60, 2))
        df = create_points_df(spark, points)
        anchors_df = create_points_df(spark, anchor_points).withColumnRenamed(
            "id", "anchor_id"
        )
        assigned_df = (
            Anchors.load(anchors_df, ["a", "b"], fit_scaler(df, ["a", "b"]))
            .assign(df)
            .orderBy("id")
        )
        assert [row.anchor_id - 1 for row in assigned_df.collect()] == list(
            naive.pairwise_distances(points, anchor_points).argmin(axis=1)
        )


class TestClassification:
    def test_metrics_and_model_selection(self, spark):
        counts = [
            ("tree", 13, 10, 3, 19),
            ("line", 14, 9, 3, 19),
            ("twin", 19, 3, 9, 14),
            ("never", 5, 0, 5, 0),
        ]
        confusion_df = create_df(
            spark, "model_name STRING, tn INT, fp INT, fn INT, tp INT", counts
        )
        scores_df = evaluation.with_error_analysis(
            evaluation.with_metrics(confusion_df)
        )
        ranked_df = evaluation.select_model(
            scores_df, ["tree", "line", "twin", "never"]
        )
        metrics = {row["model_name"]: row for row in to_records(ranked_df)}
        assert_row_matches(
            metrics["line"],
            accuracy=0.7333,
            precision=0.6786,
            recall=0.8636,
            f1=0.76,
            selected=True,
        )
        assert_row_matches(
            metrics["line"],
            total_test=45,
            total_errors=12,
            error_rate_pct=26.7,
            bias="positive",
        )
        assert_row_matches(
            metrics["tree"],
            accuracy=0.7111,
            precision=0.6552,
            recall=0.8636,
            selected=False,
        )
        assert_row_matches(
            metrics["twin"], accuracy=0.7333, bias="negative", selected=False
        )
        assert_row_matches(metrics["never"], precision=0, recall=0, f1=0)

    def test_holdout_size_uses_integer_arithmetic(self, spark):
        sizes_df = columns(spark, n=[0, 1, 100, 10**15 + 1]).select(
            sampling.compute_test_count(F.col("n"), 0.07)
        )
        assert sorted(row[0] for row in sizes_df.collect()) == [0, 1, 7, 7 * 10**13 + 1]
        with pytest.raises(ValueError, match="test_size"):
            sampling.compute_test_count(F.lit(1), 30)

    def test_stratified_split_is_exact_per_group_and_deterministic_per_seed(
        self, spark
    ):
        group = F.floor(F.log(F.col("id") + 1) * 3)
        df = spark.range(40_000).withColumns(
            {"group": group, "label": (F.col("id") % 7 < 2).cast("int")}
        )
        baseline, repartitioned, reseeded = (
            sampling.stratified_split(df.repartition(n), "id", by=["group"], seed=seed)
            .orderBy("id")
            .toPandas()
            for n, seed in [(1, 42), (6, 42), (1, 43)]
        )
        assert baseline.equals(repartitioned) and not baseline.equals(reseeded)
        for _, group_pdf in baseline.groupby("group"):
            test_pdf, n = group_pdf.query("split == 'test'"), len(group_pdf)
            assert len(test_pdf) == -(-3 * n // 10)
            assert test_pdf.label.sum() == math.floor(
                len(test_pdf) * group_pdf.label.sum() / n + 0.5
            )

    def test_logistic_fit_matches_mllib_on_three_features(self, spark, random):
        points = random.normal(size=(400, 3))
        features = ["a", "b", "c"]
        df = create_points_df(
            spark,
            points,
            c=points[:, 2],
            label=(points @ [2, -1, 0] > random.logistic(1, size=400)) * 1,
        )
        feature_vector = array_to_vector(F.array("a_z", "b_z", "c_z"))
        features_df = standardize_complete_rows(df, features).withColumn(
            "features", feature_vector
        )
        mllib_model = LogisticRegression(
            regParam=1 / 400, standardization=False, tol=1e-12
        ).fit(features_df)
        weights = {
            f"{name}_weight": weight
            for name, weight in zip(features, mllib_model.coefficients)
        }
        assert_row_matches(
            get_single_row(fit_logistic(df, features)),
            intercept=mllib_model.intercept,
            **weights,
        )

    @pytest.mark.parametrize(
        "case", ["separable", "one positive", "mislabelled outlier"]
    )
    def test_logistic_fit_converges_on_edge_cases(self, spark, random, case):
        points = np.vstack(
            [
                random.normal(size=(20_000, 2)),
                [[1e4 if case == "mislabelled outlier" else -1, 0]],
            ]
        )
        labels = (
            np.append(
                (
                    np.arange(20_000) == 0
                    if case == "one positive"
                    else points[:-1, 0] > 0
                ),
                False,
            )
            * 1
        )
        fit = get_single_row(
            fit_logistic(create_points_df(spark, points, label=labels), ["a", "b"])
        )
        scaled = naive.standardize(points)
        weights = np.array([fit["a_weight"], fit["b_weight"]])
        errors = (1 + np.tanh((fit["intercept"] + scaled @ weights) / 2)) / 2 - labels
        assert [errors.sum(), *(errors @ scaled + weights)] == pytest.approx(
            [0, 0, 0], abs=1e-6
        )

    def test_batched_logistic_fit_for_hot_groups_matches_in_task_fit(
        self, spark, random, monkeypatch
    ):
        points = random.normal(size=(500, 2))
        df = create_points_df(
            spark,
            points,
            label=(points[:, 0] > random.normal(size=500)) * 1,
            group=np.arange(500) % 5,
        )
        expected_df = fit_logistic(df, ["a", "b"], by=["group"])
        monkeypatch.setattr("gradelens.operators.logistic._GROUPS_PER_PASS", 2)
        with session_settings(spark, LARGE_DATA_CONF):
            assert_same_rows(fit_logistic(df, ["a", "b"], by=["group"]), expected_df)

    def test_per_group_trees_match_exhaustive_greedy_search(self, spark, random):
        points = random.normal(size=(900, 2)).round(1)
        groups = random.integers(0, 6, 900)
        labels = (points.sum(axis=1) > random.normal(size=900)) * 1
        df = create_points_df(spark, points, label=labels, group=groups)
        nodes = fit_decision_tree(df, ["a", "b"], by=["group"]).toPandas()
        for group, leaves in nodes[nodes.feature.isna()].groupby("group"):
            reference_leaves = naive.greedy_tree_leaves(
                points[groups == group], labels[groups == group]
            )
            expected = [(len(leaf), leaf.sum()) for leaf in reference_leaves]
            assert sorted(zip(leaves.n_samples, leaves.n_positive)) == sorted(expected)

    def test_near_tie_at_root_split_matches_exhaustive_search(self, spark):
        rng = np.random.default_rng(8)
        points = np.column_stack(
            [rng.uniform(0, 20, 20_000), rng.uniform(50, 100, 20_000)]
        )
        labels = (
            (points[:, 0] > 10) ^ (points[:, 1] > 75) ^ (rng.random(20_000) < 0.1)
        ) * 1
        leaves = (
            fit_decision_tree(create_points_df(spark, points, label=labels), ["a", "b"])
            .where("feature IS NULL")
            .collect()
        )
        expected = [
            (len(leaf), leaf.sum()) for leaf in naive.greedy_tree_leaves(points, labels)
        ]
        assert sorted((leaf.n_samples, leaf.n_positive) for leaf in leaves) == sorted(
            expected
        )

    def test_tree_is_independent_of_hot_group_threshold(self, spark, random):
        points = np.column_stack(
            [random.normal(size=9000), random.normal(size=9000).round(1).clip(max=1)]
        )
        labels = (points.sum(axis=1) > random.normal(size=9000)) * 1
        df = create_points_df(
            spark, points, label=labels, group=np.digitize(np.arange(9000), [30, 500])
        )
        expected = to_records(fit_decision_tree(df, ["a", "b"], by=["group"]))
        with session_settings(spark, {HOT_GROUP_ROWS_KEY: "40"}):
            assert_same_rows(
                fit_decision_tree(df, ["a", "b"], by=["group"]), expected, tolerance=0
            )

    def test_tree_weights_duplicate_points_by_row_count(self, spark, random):
        points = random.normal(size=(20_000, 2)).round(1)
        labels = (points.sum(axis=1) > random.normal(size=20_000)) * 1
        leaves = (
            fit_decision_tree(create_points_df(spark, points, label=labels), ["a", "b"])
            .where("feature IS NULL")
            .collect()
        )
        expected = [
            (len(leaf), leaf.sum()) for leaf in naive.greedy_tree_leaves(points, labels)
        ]
        assert sorted((leaf.n_samples, leaf.n_positive) for leaf in leaves) == sorted(
            expected
        )

    def test_tree_finds_sharp_decision_boundaries_in_large_table(self, spark, random):
        points = random.lognormal(0, 3, (60_000, 2))
        df = create_points_df(
            spark, points, label=((points > 0.1) & (points < 30)).all(axis=1) * 1
        )
        tree = fit_decision_tree(df.where("id <= 40000"), ["a", "b"])
        predictions_df = predict_tree(df.where("id > 40000"), ["a", "b"], tree)
        assert (
            get_single_row(
                evaluation.with_metrics(evaluation.confusion_matrix(predictions_df))
            )["accuracy"]
            > 0.997
        )

    def test_in_task_and_distributed_trees_agree_on_ties_pure_nodes_and_duplicates(
        self, spark
    ):
        symmetric_rows = [(0, 0, 0), (1, 1, 1), (2, 2, 1), (3, 3, 0)]
        groups = {
            None: symmetric_rows,
            1: [(5, 0.0, 0), (5, -0.0, 1)],
            2: [(1, 2, 1), (2, 1, 1)],
            3: [(7, 7, 0)],
        }
        indexed_rows = enumerate(
            (group, *row) for group, rows in groups.items() for row in rows
        )
        df = create_df(
            spark,
            "id INT, group INT, a DOUBLE, b DOUBLE, label INT",
            [(key, *row) for key, row in indexed_rows],
        )
        in_task_nodes = to_records(fit_decision_tree(df, ["a", "b"], by=["group"]))
        splits = [
            (node["group"], node["feature"], node["threshold"])
            for node in in_task_nodes
            if node["feature"]
        ]
        assert (
            splits == [(None, "a", 0.5), (None, "a", 2.5)] and len(in_task_nodes) == 8
        )
        with session_settings(spark, {HOT_GROUP_ROWS_KEY: "0"}):
            assert_same_rows(
                fit_decision_tree(df, ["a", "b"], by=["group"]),
                in_task_nodes,
                tolerance=0,
            )

    @pytest.mark.parametrize("by", [[], ["group"]])
    def test_tree_separates_adjacent_doubles(self, spark, by):
        low = math.nextafter(1.0, 2)
        df = columns(spark, x=[low, math.nextafter(low, 2)], label=[0, 1], group=[1, 1])
        assert evaluation.filter_misclassified(
            predict_tree(df, ["x"], fit_decision_tree(df, ["x"], by=by), by)
        ).isEmpty()
