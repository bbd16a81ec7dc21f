"""Tests for paginated school reports. All student data is synthetic."""

from __future__ import annotations

import json
from itertools import batched
from pathlib import Path

import numpy as np
import pytest

from gradelens.jobs.school_documents import read_school_pages, write_school_pages
from gradelens.sources.archived_reports import read_outliers
from tests.support.frames import LARGE_DATA_CONF, create_df, session_settings

SCHOOLS = [(1, 'Lycée "à distance"'), (2, None), (3, "no outliers"), (4, "no pupils")]


def make_synthetic_pupils() -> list[tuple]:
    """Build rows with 300 outliers (one with 60 duplicates) in school 1 and two each in schools 2, 9 and null."""
    large_school_rows = [
        (f"E{i}", 20.0 if i % 20 == 0 else 10.0, 1) for i in range(6000)
    ]
    small_school_rows = [
        (f"S{school_id}-{i}", 12.0 * (i > 1), school_id)
        for school_id in (2, 9, None)
        for i in range(40)
    ]
    return [
        *large_school_rows,
        *large_school_rows[:1] * 60,
        *small_school_rows,
        ("F1", 9.0, 3),
        ("F2", None, 3),
        ("F3", float("nan"), 2),
    ]


def outlier_ids(school_id: int) -> list[str]:
    valid_rows = [
        row
        for row in make_synthetic_pupils()
        if row[2] == school_id and row[1] is not None and np.isfinite(row[1])
    ]
    if len(valid_rows) < 2:
        return []
    grades = np.array([grade for _, grade, _ in valid_rows])
    outlier_mask = np.abs(grades - grades.mean()) > 2 * grades.std(ddof=1)
    return sorted(
        row[0] for row, is_outlier in zip(valid_rows, outlier_mask) if is_outlier
    )


@pytest.fixture
def tables(spark):
    students_df = create_df(
        spark,
        "student_id STRING, average_grade DOUBLE, school_id BIGINT",
        make_synthetic_pupils(),
    )
    return students_df, create_df(
        spark, "school_id BIGINT, school_name STRING", SCHOOLS
    )


def read_pages_by_file(output_dir: Path) -> list[list[dict]]:
    return [
        [json.loads(line) for line in part_file.read_bytes().splitlines()]
        for part_file in output_dir.rglob("*.json")
    ]


def pages_of(output_dir: Path, school_id: int) -> list[dict]:
    school_pages = (
        page
        for pages in read_pages_by_file(output_dir)
        for page in pages
        if page["school_id"] == school_id
    )
    return sorted(school_pages, key=lambda page: page["page"])


@pytest.mark.parametrize(
    ("settings", "page_size"), [({}, 2), (LARGE_DATA_CONF, 7)], ids=["ordinary", "hot"]
)
def test_pages_list_every_outlier_once_and_in_order(
    spark, tables, tmp_path, settings, page_size
):
    with session_settings(spark, settings):
        write_school_pages(*tables, str(tmp_path), page_size)
    assert {
        page["school_id"] for pages in read_pages_by_file(tmp_path) for page in pages
    } == {1, 2, 3, 4}
    for school_id, school_name in SCHOOLS:
        pages, expected_ids = pages_of(tmp_path, school_id), outlier_ids(school_id)
        ids_by_page = [
            tuple(entry["student_id"] for entry in page["zscore_detection"]["students"])
            for page in pages
        ]
        assert ids_by_page == (list(batched(expected_ids, page_size)) or [()])
        assert [page["page"] for page in pages] == list(range(1, len(pages) + 1))
        headers = {
            (
                page["school_name"],
                page["n_pages"],
                page["zscore_detection"]["n_outliers"],
            )
            for page in pages
        }
        assert headers == {(school_name, len(pages), len(expected_ids))}


def test_skewed_school_pages_are_written_by_multiple_tasks(spark, tables, tmp_path):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        write_school_pages(*tables, str(tmp_path), page_size=3)
    pages_per_file = [
        sum(page["school_id"] == 1 for page in pages)
        for pages in read_pages_by_file(tmp_path)
    ]
    assert sum(pages_per_file) == 120 and max(pages_per_file) < 60


def test_overwrite_removes_stale_pages_and_is_readable_downstream(
    spark, tables, tmp_path
):
    write_school_pages(*tables, str(tmp_path), page_size=10)
    write_school_pages(*tables, str(tmp_path), page_size=200)
    assert [page["page"] for page in pages_of(tmp_path, 1)] == [1, 2]
    assert read_school_pages(spark, str(tmp_path)).count() == 5
    actual_ids = {
        row.student_id for row in read_outliers(spark, str(tmp_path)).collect()
    }
    assert actual_ids == {*outlier_ids(1), *outlier_ids(2)}


def test_rejects_zero_page_size(tables, tmp_path):
    with pytest.raises(ValueError, match="at least one"):
        write_school_pages(*tables, str(tmp_path), page_size=0)
