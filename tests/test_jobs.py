"""Tests for job outputs and for job behaviour when rerun, interrupted and resumed."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gradelens import cli
from gradelens.jobs import study
from gradelens.jobs.classification import read_decision_grid
from gradelens.jobs.clustering import run_clustering
from gradelens.jobs.corrections import PupilStore, merge_updates
from gradelens.jobs.generation import generate_from_name, run_generation
from gradelens.jobs.quality import validate_students
from gradelens.jobs.rosters import load_rosters
from gradelens.jobs.school_documents import write_school_documents
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators.evaluation import confusion_matrix
from gradelens.operators.logistic import predict_logistic
from gradelens.operators.tree import predict_tree
from gradelens.pupils import MEASURES, STUDENT_SCHEMA
from gradelens.queries import distribution_sql, exchange_sql, reports_sql, trend_sql
from gradelens.settings import Config, StudySettings, load_config
from gradelens.sources.archived_reports import read_outliers
from gradelens.sources.csv_files import read_csv
from gradelens.sources.editions import VersionedDirectory
from gradelens.sources.keyed_table import KeyedTable
from gradelens.sources.tables import read_table
from tests.support import naive
from tests.support.frames import (
    assert_same_rows,
    with_read_counter,
    create_df,
    get_single_row,
    to_records,
)


@pytest.fixture(scope="module")
def table(awkward):
    return lambda name: read_table(awkward.spark, str(awkward.folder), name)


@pytest.fixture(scope="module")
def finished(table, tmp_path_factory) -> study.Study:
    return study.run_study(table("students"), str(tmp_path_factory.mktemp("study")))


@pytest.fixture(scope="module")
def schooled(table):
    """Return the students, extended with a school whose majors are not linearly separable, and a per-school scope."""
    nonlinear_rows = [
        (
            f"T{i}",
            i / 5,
            80.0 + i % 7,
            "scientific" if 30 < i < 70 else "literary",
            14,
            2024,
        )
        for i in range(100)
    ]
    students_df = table("students").unionByName(
        create_df(table("students").sparkSession, STUDENT_SCHEMA, nonlinear_rows)
    )
    return students_df, AnalysisScope.per_school(table("schools"))


@pytest.fixture(scope="module")
def by_school(schooled, tmp_path_factory) -> study.Study:
    students_df, scope = schooled
    return study.run_study(students_df, str(tmp_path_factory.mktemp("schools")), scope)


def stop(*_, **__):
    raise InterruptedError("stopped by the test")


def test_univariate_report_writes_outliers_and_histogram(finished, awkward):
    report = finished.univariate
    assert_same_rows(
        report.table("iqr_outliers"), awkward.sql(distribution_sql.OUTLIERS_IQR)
    )
    assert_same_rows(
        report.table("z_outliers"), awkward.sql(distribution_sql.OUTLIERS_ZSCORE)
    )
    assert_same_rows(report.table("histogram"), awkward.sql(distribution_sql.HISTOGRAM))
    assert (
        get_single_row(report.summary())["zscore_detection"]["n_outliers"]
        == report.table("z_outliers").count()
        > 0
    )


def test_bivariate_report_writes_detail_tables_and_chart_data(finished, awkward):
    report = finished.bivariate
    assert_same_rows(
        report.table("counter_examples"), awkward.sql(trend_sql.COUNTER_EXAMPLES)
    )
    assert_same_rows(
        report.table("top_surprises"), awkward.sql(trend_sql.TOP_SURPRISES)
    )
    assert (
        report.table("residuals").count(),
        report.table("prediction_band").count(),
    ) == (len(awkward.complete), 200)
    assert report.table("residuals").where("off_trend").count() == len(
        awkward.sql(trend_sql.RESIDUAL_OUTLIERS)
    )
    summary = get_single_row(report.summary())
    assert summary["normality"].keys() == {"attendance", "average_grade"}
    assert (
        summary["correlation"]["strength"] in summary["correlation"]["interpretation"]
    )


def test_clustering_report_is_consistent_with_cluster_assignments(finished, awkward):
    report = finished.clustering
    summary = get_single_row(finished.clustering.summary())
    members = report.table("members").toPandas()
    outliers = report.table("cluster_outliers").toPandas()
    outlier_ids = set(finished.univariate.table("z_outliers").toPandas().student_id)
    assert sorted(members.student_id) == sorted(awkward.complete.student_id)
    assert_same_rows(outliers, members[members.student_id.isin(outlier_ids)])
    centroids = report.table("centres").toPandas().set_index("cluster_id")
    for profile, sentence in zip(
        summary["profiles"], summary["synthesis"].splitlines(), strict=True
    ):
        cluster = members[members.cluster_id == profile["cluster_id"]]
        assert (profile["n_students"], profile["n_z_outliers"]) == (
            len(cluster),
            cluster.student_id.isin(outlier_ids).sum(),
        )
        assert profile["grade_centroid"] == round(cluster.average_grade.mean(), 2)
        assert centroids.attendance[profile["cluster_id"]] == pytest.approx(
            cluster.attendance.mean(), abs=0.1
        )
        assert sentence.startswith(profile["profile_name"])


def test_classification_report_writes_selected_model_errors_and_grid(finished, awkward):
    report = finished.classification
    summary = get_single_row(finished.classification.summary())
    error_counts = dict(report.table("errors").groupBy("error_kind").count().collect())
    assert error_counts == {
        kind: summary["error_analysis"][f"n_{kind}s"]
        for kind in ("false_positive", "false_negative")
    }
    assert (
        get_single_row(report.table("grid_axes"))["selected_model"]
        == summary["selected_model"]
    )
    assert read_decision_grid(report).count() == 90_000
    root = get_single_row(report.table("tree_nodes").where("node_id = 1"))
    model = get_single_row(report.table("logistic_model"))
    assert root["n_samples"] == model["n"] == len(awkward.labelled) - summary["n_test"]


def test_saved_predictions_reproduce_confusion_matrix_and_errors(finished):
    report = finished.classification
    summary = get_single_row(finished.classification.summary())
    test_df = report.table("pupils").where("split = 'test'")
    [selected_model] = [
        model
        for model in summary["performances"]
        if model["model_name"] == summary["selected_model"]
    ]
    assert (
        get_single_row(confusion_matrix(test_df)) == selected_model["confusion_matrix"]
    )
    misclassified_df = test_df.where("label != prediction").select("student_id")
    assert_same_rows(report.table("errors").select("student_id"), misclassified_df)


def test_per_school_decision_grid_matches_selected_model_predictions(by_school):
    report = by_school.classification
    group_cols = ["school_id"]
    grid_df = read_decision_grid(report, group_cols).withColumnRenamed(
        "prediction", "stored"
    )
    logistic_df = predict_logistic(
        grid_df, MEASURES, report.table("logistic_model"), group_cols
    )
    predictions_df = predict_tree(
        logistic_df.withColumnRenamed("prediction", "by_line"),
        MEASURES,
        report.table("tree_nodes"),
        group_cols,
    )
    match_counts_df = predictions_df.groupBy(*group_cols).agg(
        F.count_distinct("average_grade_index", "attendance_index").alias("points"),
        F.count_if(F.col("stored") == F.col("by_line")).alias("Logistic Regression"),
        F.count_if(F.col("stored") == F.col("prediction")).alias("Decision Tree"),
    )
    schools = to_records(
        match_counts_df.join(
            report.summary().where("selected_model IS NOT NULL"), group_cols, "full"
        )
    )
    assert {school["selected_model"] for school in schools} == {
        "Logistic Regression",
        "Decision Tree",
    }
    assert all(
        school["points"] == school[school["selected_model"]] == 90_000
        for school in schools
    )


def test_selected_k_is_consistent_with_saved_curves(finished, by_school):
    for report in (finished.clustering, by_school.clustering):
        curves = to_records(report.table("k_curves").orderBy("k"))
        for summary in to_records(report.summary().where("k_selection IS NOT NULL")):
            school_curve = [
                point
                for point in curves
                if point.get("school_id") == summary.get("school_id")
            ]
            expected_k = naive.select_k(
                *(
                    [point[name] for point in school_curve]
                    for name in ("k", "inertia", "silhouette")
                )
            )
            assert summary["k_selection"]["k_selected"] == expected_k


def test_clustering_reads_outliers_from_archived_report(table, awkward, tmp_path):
    ids = sorted(awkward.complete.student_id[:3])
    archived_report = {
        "zscore_detection": {
            "students": [{"student_id": student_id} for student_id in (*ids, "left")]
        }
    }
    (tmp_path / "old.json").write_text(json.dumps(archived_report, indent=2))
    report = run_clustering(
        table("students"),
        str(tmp_path / "out"),
        outlier_source=str(tmp_path / "old.json"),
    )
    assert sorted(report.table("cluster_outliers").toPandas().student_id) == ids


def test_clustering_without_univariate_report_finds_no_outliers(table, tmp_path):
    report = run_clustering(
        table("students"),
        str(tmp_path / "out"),
        outlier_source=str(tmp_path / "absent"),
    )
    assert {
        profile["n_z_outliers"]
        for profile in get_single_row(report.summary())["profiles"]
    } == {0}


def test_interrupted_study_reruns_only_missing_report(
    spark, table, finished, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "run_clustering", stop)
        study.run_study(table("students"), str(tmp_path))
    assert VersionedDirectory(spark, str(tmp_path)).current() is None

    for completed_step in ("run_univariate", "run_bivariate", "run_classification"):
        monkeypatch.setattr(study, completed_step, stop)
    assert_same_rows(
        study.run_study(table("students"), str(tmp_path)).overview(),
        finished.overview(),
    )
    with pytest.raises(InterruptedError):
        study.run_study(table("students"), str(tmp_path))


def test_interrupted_per_school_study_reruns_only_missing_report(
    schooled, by_school, tmp_path, monkeypatch
):
    students_df, scope = schooled
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "run_classification", stop)
        study.run_study(students_df, str(tmp_path), scope)
    for completed_step in ("run_univariate", "run_bivariate", "run_clustering"):
        monkeypatch.setattr(study, completed_step, stop)
    assert_same_rows(
        study.run_study(students_df, str(tmp_path), scope).overview(),
        by_school.overview(),
    )


def test_study_results_are_unchanged_by_task_retries(spark, table, finished, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise InterruptedError("lost by the test")

    flaky_df = table("students").mapInArrow(
        fail_first_attempt, table("students").schema
    )
    assert_same_rows(
        study.run_study(flaky_df, str(tmp_path)).overview(), finished.overview()
    )


@pytest.mark.parametrize(
    "change",
    [{"fresh": True}, {"scope": AnalysisScope(StudySettings(zscore_threshold=3.0))}],
)
def test_fresh_run_or_changed_settings_do_not_reuse_partial_results(
    table, tmp_path, monkeypatch, change
):
    for step in ("run_bivariate", "run_clustering", "run_classification"):
        monkeypatch.setattr(study, step, stop)
    for options in ({}, change):
        with pytest.raises(InterruptedError):
            study.run_study(table("students"), str(tmp_path), **options)
    assert len(list(tmp_path.glob("*/univariate/*/summary"))) == 2


def test_generation_records_rejection_reasons_and_profiles_every_cohort(
    spark, table, tmp_path
):
    profile = run_generation(table("cohort_specs"), str(tmp_path))
    students = read_csv(spark, str(tmp_path / "cohorts")).toPandas()
    assert dict(profile.table("rejected").groupBy("reason").count().collect()) == {
        "name_without_letters": 4,
        "missing_number": 6,
        "size_not_positive": 2,
        "std_not_positive": 1,
        "limits_reversed": 1,
        "correlation_out_of_range": 2,
    }
    assert_same_rows(
        profile.table("preview"),
        students[students.student_id.isin([f"E00{i}" for i in range(1, 6)])],
    )
    major_counts = students.value_counts(["group_id", "major"]).reset_index()
    assert_same_rows(profile.table("major_counts").drop("list_rank"), major_counts)
    actual_stats = get_single_row(
        profile.table("statistics").where("group_id = 0 AND column_name = 'attendance'")
    )
    expected_stats = students.query("group_id == 0").attendance.describe()
    assert list(actual_stats.values())[2:] == pytest.approx(
        list(expected_stats), abs=0.0051
    )
    assert to_records(
        profile.summary()
        .where("group_id < 2")
        .select("normalized_name", "seed")
        .distinct()
    ) == [{"normalized_name": "AB", "seed": 2081}]


def test_name_without_letters_raises_and_writes_no_output(spark, tmp_path):
    with pytest.raises(ValueError, match="name_without_letters"):
        generate_from_name(spark, "123", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_writes_one_complete_json_line_per_school(spark, table, awkward, tmp_path):
    output_dir = Path(
        write_school_documents(table("students"), table("schools"), str(tmp_path))
    )
    documents = [
        json.loads(line)
        for part_file in output_dir.glob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    schools = to_records(awkward.sql(exchange_sql.JSON_REPORT_SINK))
    assert len(documents) == len(schools)
    for school in schools:
        [detection] = [
            document["zscore_detection"]
            for document in documents
            if document["school_id"] == school["school_id"]
        ]
        assert [entry["student_id"] for entry in detection["students"]] == school[
            "outlier_ids"
        ]
        assert detection["n_outliers"] == school["n_outliers"]
    assert read_outliers(spark, str(tmp_path)).count() == sum(
        school["n_outliers"] for school in schools
    )


def test_validation_writes_each_student_exactly_once(table, awkward, tmp_path):
    result = validate_students(table("students"), table("schools"), str(tmp_path))
    clean = result.clean().toPandas()
    quarantined = result.quarantined().toPandas()
    assert sorted([*clean.student_id, *quarantined.student_id]) == sorted(
        awkward.students.student_id
    )
    assert ["grade_missing", "attendance_missing"] in [
        list(rules) for rules in quarantined.broken_rules
    ]
    with pytest.raises(ValueError, match="major must be string but is absent"):
        validate_students(
            table("students").drop("major"), table("schools"), str(tmp_path)
        )


def test_quarantined_lines_preserve_raw_text(table, tmp_path):
    rejected_df = load_rosters(table("roster_lines"), str(tmp_path)).where(
        "outcome = 'rejected'"
    )
    assert (
        rejected_df.count()
        == rejected_df.join(
            table("roster_lines"), ["file_id", "line_no", "line_text"]
        ).count()
        > 0
    )


def test_merge_updates_is_incremental_and_idempotent(table, awkward, tmp_path):
    updates_df = table("student_updates")
    merge_updates(
        table("students"), updates_df.where("update_id % 2 = 0"), str(tmp_path)
    ).compact()
    store = merge_updates(table("students"), updates_df, str(tmp_path))
    assert_same_rows(store.pupils(), awkward.sql(exchange_sql.STUDENT_UPDATES_MERGE))
    invalid_df = (
        updates_df.where("student_id IS NULL OR changed_at IS NULL")
        .select("update_id")
        .distinct()
    )
    assert_same_rows(store.rejected().select("update_id"), invalid_df)


def test_batch_is_applied_and_aggregated_in_single_table_scan(
    spark, table, awkward, tmp_path, monkeypatch
):
    store = PupilStore(spark, str(tmp_path))
    updates_df = table("student_updates")
    merge_updates(
        table("students"), updates_df.where("update_id % 2 = 0"), store.folder
    )
    snapshot_df, changes_df = store.table.parts()
    instrumented_df, rows_read = with_read_counter(snapshot_df)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "parts", lambda *_: [instrumented_df, changes_df])
        partial_counts_df = store.apply_and_total(
            updates_df.where("update_id % 2 = 1"), [F.count("*").alias("count")]
        )
        actual = (
            partial_counts_df.groupBy("school_id", "bucket")
            .agg(F.sum("count").alias("count"))
            .dropna()
            .collect()
        )
    expected = (
        store.pupils()
        .groupBy("school_id", store.bucket_of("student_id").alias("bucket"))
        .count()
        .collect()
    )
    assert (
        actual
        and set(actual) <= set(expected)
        and rows_read.value == len(awkward.students)
    )


class TestSettings:
    def test_example_config_matches_defaults(self):
        assert (
            load_config(Path(__file__).parents[1] / "settings.example.toml") == Config()
        )

    def test_config_file_overrides_only_specified_keys(self, tmp_path):
        (tmp_path / "a.toml").write_text("[cohort.grade]\nmean = 10")
        assert load_config(tmp_path / "a.toml").cohort.grade == replace(
            Config().cohort.grade, mean=10.0
        )

    def test_unknown_setting_raises(self, tmp_path):
        (tmp_path / "a.toml").write_text("[study]\nz_threshold = 3")
        with pytest.raises(ValueError, match="unknown setting 'z_threshold'"):
            load_config(tmp_path / "a.toml")


class TestCommandLine:
    @pytest.fixture
    def run(self, spark, capsys):
        def run_cli(*args) -> list[dict]:
            cli.main([str(arg) for arg in args])
            return json.loads(capsys.readouterr().out)

        return run_cli

    @pytest.fixture
    def path(self, awkward):
        return lambda name: awkward.folder / f"{name}.parquet"

    def test_generate_only_output_can_be_analysed_with_custom_config(
        self, run, tmp_path
    ):
        [cohort] = run(
            "run", "a b c", "--size", 1200, "--generate-only", "--output", tmp_path
        )
        assert (cohort["seed"], cohort["last_id"]) == (65568, "E1200") and not (
            tmp_path / "study"
        ).exists()

        (tmp_path / "a.toml").write_text("[study]\nzscore_threshold = 1")
        options = (
            "--format",
            "csv",
            "--config",
            tmp_path / "a.toml",
            "--output",
            tmp_path / "grades",
        )
        [report] = run("univariate", tmp_path / "cohorts", *options)
        assert report["descriptive_statistics"]["mean"] == cohort["grade_mean"]
        assert report["zscore_detection"]["n_outliers"] == pytest.approx(
            0.32 * 1200, rel=0.15
        )

    def test_study_handles_csv_null_markers(self, run, tmp_path):
        lines = [
            f"E{i},{i},{80 + i % 7},{'scientific' if i > 9 else 'literary'}"
            for i in range(20)
        ]
        lines += [
            "A,NA,90,literary",
            "B,9.5,N/A,literary",
            "C,9.5,90,null",
            'D,"NaN",,NA',
        ]
        (tmp_path / "pupils.csv").write_text(
            "\n".join(["student_id,average_grade,attendance,major", *lines])
        )
        [overview] = run(
            "study",
            tmp_path / "pupils.csv",
            "--format",
            "csv",
            "--output",
            tmp_path / "study",
        )
        assert [
            overview[name]
            for name in ("n_grades", "grade_mean", "n_complete", "n_test")
        ] == [22, 9.5, 21, 6]

    def test_schools_option_runs_analysis_per_school(self, run, path, tmp_path):
        reports = run(
            "bivariate",
            path("students"),
            "--schools",
            path("schools"),
            "--output",
            tmp_path,
        )
        alerts = {
            report["school_id"]: (report["reliability"] or {}).get(
                "pi_half_width_alert"
            )
            for report in reports
        }
        assert [alerts[school_id] for school_id in (1, 2, 3, 4)] == [
            5.05,
            4.5,
            4.5,
            None,
        ]

    def test_saved_model_scores_new_students_without_retraining(
        self, run, path, tmp_path
    ):
        predictions = run(
            "orient",
            path("newcomers"),
            "--train",
            path("students"),
            "--output",
            tmp_path,
        )
        assert run("orient", path("newcomers"), "--output", tmp_path) == predictions
        assert {"scientific", "literary"} <= {
            row["suggested_major"] for row in predictions
        }

    def test_etl_commands_match_reference_sql(self, run, path, awkward, tmp_path):
        check_output = run(
            "check", path("students"), path("schools"), "--output", tmp_path / "check"
        )
        assert_same_rows(check_output, awkward.sql(exchange_sql.STUDENT_QUALITY_CHECK))
        rosters_output = run(
            "rosters", path("roster_lines"), "--output", tmp_path / "rosters"
        )
        assert_same_rows(rosters_output, awkward.sql(exchange_sql.ROSTER_FILE_REPORTS))
        follow_up_output = run(
            "follow-up",
            path("students"),
            path("saved_reports"),
            "--output",
            tmp_path / "follow-up",
        )
        assert sum(row["count"] for row in follow_up_output) == len(
            awkward.sql(reports_sql.OUTLIER_FOLLOW_UP)
        )
        merge_output = run(
            "merge",
            path("students"),
            path("student_updates"),
            "--compact",
            "--output",
            tmp_path / "merge",
        )
        assert sum(row["count"] for row in merge_output) == len(
            awkward.sql(exchange_sql.STUDENT_UPDATES_MERGE)
        )

    def test_restarted_stream_ingests_each_line_exactly_once(
        self, run, awkward, tmp_path
    ):
        first, second = (
            run("stream", "stream_roster_ingest", awkward.folder, "--output", tmp_path)
            for _ in range(2)
        )
        assert first and first == second

    def test_query_command_runs_predefined_query(self, run, awkward, tmp_path):
        counts = run("query", "value_counts", awkward.folder, "--output", tmp_path)
        assert_same_rows(counts, awkward.sql(distribution_sql.VALUE_COUNTS))
