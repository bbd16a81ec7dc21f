"""Tests for study execution strategies: skew handling and point deduplication. All student data is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from gradelens.jobs import study
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators import kmeans
from gradelens.plans.limits import BROADCAST_BYTES_KEY, HOT_GROUP_ROWS_KEY
from tests.support.frames import LARGE_DATA_CONF, assert_same_rows, session_settings


def pupils(spark):
    """Build a skewed dataset with one school of 120 students and three schools of 40."""
    return spark.range(240, numPartitions=2).selectExpr(
        "concat('E', id) AS student_id",
        "pmod(xxhash64(id, 1), 200000) / 1e4 AS average_grade",
        "50 + pmod(xxhash64(id, 2), 500000) / 1e4 AS attendance",
        "if(average_grade + pmod(xxhash64(id, 3), 10) > 14, 'scientific', 'literary') AS major",
        "if(id % 2 = 0, 0, id % 3 + 1) AS school_id",
    )


def flat(df):
    """Flatten struct fields into top-level columns so nested floats are compared like other float columns."""
    for col_name in (
        col_name for col_name, dtype in df.dtypes if dtype.startswith("struct")
    ):
        fields = df.schema[col_name].dataType.names
        df = df.withColumns(
            {f"{col_name}_{field}": df[col_name][field] for field in fields}
        ).drop(col_name)
    return df


def test_processing_skewed_schools_separately_produces_same_reports(
    spark, tmp_path, monkeypatch
):
    baseline_result = study.run_study(
        pupils(spark), str(tmp_path / "plain"), AnalysisScope.per_school()
    )
    input_row_counts = []
    original_run_univariate = study.run_univariate

    def spy_run_univariate(students, *args, **kwargs):
        input_row_counts.append(students.count())
        return original_run_univariate(students, *args, **kwargs)

    monkeypatch.setattr(study, "run_univariate", spy_run_univariate)
    with session_settings(
        spark, LARGE_DATA_CONF | {HOT_GROUP_ROWS_KEY: "100", BROADCAST_BYTES_KEY: "120"}
    ):
        split_result = study.run_study(
            pupils(spark), str(tmp_path / "apart"), AnalysisScope.per_school()
        )

    assert input_row_counts == [120, 120]
    assert_same_rows(split_result.overview(), baseline_result.overview())
    for analysis in study.ANALYSES:
        actual = getattr(split_result, analysis)
        expected = getattr(baseline_result, analysis)
        assert actual.table_names() == expected.table_names()
        for table_name in expected.table_names():
            assert_same_rows(
                flat(actual.table(table_name)), flat(expected.table(table_name))
            )
    assert not list(tmp_path.rglob("_draft-*"))


def test_sweep_k_deduplicates_points_and_weights_by_row_count(spark, monkeypatch):
    df = spark.range(20_000).selectExpr(
        "int(sqrt(id % 1600)) / 12D AS x", "id % 37 / 11D AS y"
    )
    point_counts = []
    original_condense = kmeans.condense_around_centres

    def spy_condense(points, *args, **kwargs):
        point_counts.append(points.count())
        return original_condense(points, *args, **kwargs)

    monkeypatch.setattr(kmeans, "condense_around_centres", spy_condense)
    models = kmeans.sweep_k(df, ["x", "y"], ks=[2, 3]).collect()
    points = df.toPandas().to_numpy()
    assert set(point_counts) == {2 * len(np.unique(points, axis=0))}
    assert sorted(model.k for model in models) == [2, 3]
    for model in models:
        centroid_offsets = points[:, None] - np.column_stack(
            [model.x_centres, model.y_centres]
        )
        assert model.inertia == pytest.approx(
            np.square(centroid_offsets).sum(axis=2).min(axis=1).sum(), rel=1e-9
        )
