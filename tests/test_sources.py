"""Tests for file I/O: lossless round trips, overwrites and malformed input. All edge-case text is synthetic."""

from __future__ import annotations

import csv
import itertools
import json
import math
from pathlib import Path

import pytest

from gradelens.sources.archived_reports import explode_outlier_ids, read_documents
from gradelens.sources.csv_files import export_csv, read_csv
from gradelens.sources.csv_lines import parse_lines
from gradelens.sources.editions import VersionedDirectory
from gradelens.sources.json_files import export_json, read_json
from gradelens.sources.keyed_table import KeyedTable
from gradelens.sources.tables import read_students, require_columns
from tests.support.frames import (
    assert_same_rows,
    columns,
    create_df,
    get_single_row,
    to_records,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = 'a ,"\\\n\r\t#\0é\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(characters, repeat=length)
    ]
    texts += ["NA", "null", "NaN", "first", "x" * 100_000]
    df = (
        columns(spark, first=texts, last=texts[::-1])
        .select("first", "id", "last")
        .repartition(3)
    )
    export_csv(df, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), "first STRING, id BIGINT, last STRING"), df
    )


def test_csv_preserves_finite_doubles_and_nulls_non_finite_values(spark, tmp_path):
    finite_values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e23]
    export_csv(
        columns(spark, x=[*finite_values, math.nan, math.inf, None]), str(tmp_path)
    )
    assert [
        row.x
        for row in read_csv(spark, str(tmp_path), "id BIGINT, x DOUBLE")
        .orderBy("id")
        .collect()
    ] == [
        *finite_values,
        None,
        None,
        None,
    ]


def test_export_writes_standard_csv_with_header_and_overwrites_previous_export(
    spark, tmp_path
):
    output_dir = str(tmp_path / "new" / "folder")
    export_csv(columns(spark, text=["old", "rows"]), output_dir)
    path = export_csv(columns(spark, text=['é, "b"\nc']), output_dir)
    lines_by_file = [
        part_file.read_text(encoding="utf-8").splitlines(keepends=True)
        for part_file in sorted(Path(path).glob("*.csv"))
    ]
    assert [list(csv.reader(lines)) for lines in lines_by_file] == [
        [["id", "text"], ["1", 'é, "b"\nc']],
        [["id", "text"]],
    ]
    assert to_records(read_csv(spark, output_dir)) == [{"id": 1, "text": 'é, "b"\nc'}]


def test_external_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "pupils.csv"
    path.write_bytes(
        "\ufeffclass,major,attendance,average_grade,student_id\r\nA,literary,100,12.97,001\r\n".encode()
    )
    expected = {
        "student_id": "001",
        "average_grade": 12.97,
        "attendance": 100.0,
        "major": "literary",
    }
    assert get_single_row(read_students(spark, str(path), "csv")) == expected
    with pytest.raises(ValueError, match="school_id"):
        read_csv(spark, str(path), "school_id BIGINT")


def test_schema_validation_reports_all_missing_and_mistyped_columns(spark):
    with pytest.raises(
        ValueError,
        match="id must be string but is bigint; grade must be double but is absent",
    ):
        require_columns(spark.range(1), "id STRING, grade DOUBLE")


def test_parse_lines_applies_declared_schema(spark):
    lines_df = columns(
        spark, line_text=["n,note", " 7 ,a", "7.5,a", ",a", "7"]
    ).withColumnRenamed("id", "line_no")
    parsed_df = parse_lines(lines_df, "n BIGINT, note STRING", key="n").orderBy(
        "line_no"
    )
    assert [(row.n, row.status) for row in parsed_df.collect()] == [
        (None, "skipped"),
        (7, "ok"),
        (None, "bad_number"),
        (None, "no_id"),
        (None, "bad_shape"),
    ]


def test_json_round_trip_preserves_nulls_empty_arrays_and_unicode(spark, tmp_path):
    document = {"name": '北 "é"\\', "section": {"mean": None, "ids": []}}
    df = create_df(
        spark,
        "name STRING, section STRUCT<mean: DOUBLE, ids: ARRAY<STRING>>",
        [document.values()],
    )
    text = next(Path(export_json(df, str(tmp_path))).glob("*.json")).read_text(
        encoding="utf-8"
    )
    assert json.loads(text) == document and "北" in text
    stored_df = read_json(spark, str(tmp_path))
    assert (stored_df.dtypes, get_single_row(stored_df)) == (df.dtypes, document)


def test_reading_outliers_skips_corrupt_and_missing_report_files(spark, tmp_path):
    text = json.dumps(
        {
            "zscore_detection": {
                "students": [{"student_id": "E023", "z_score": math.nan}]
            }
        },
        indent=2,
    )
    (tmp_path / "whole.json").write_text(text)
    (tmp_path / "cut.json").write_text(text.replace("E023", "E999")[:-1])
    assert to_records(explode_outlier_ids(read_documents(spark, str(tmp_path)))) == [
        {"student_id": "E023"}
    ]
    assert explode_outlier_ids(
        read_documents(spark, str(tmp_path / "absent.json"))
    ).isEmpty()


class TestEditions:
    @staticmethod
    def interrupted(versioned_dir: VersionedDirectory, **options) -> str:
        with pytest.raises(KeyboardInterrupt), versioned_dir.publish(**options) as path:
            Path(path).mkdir(exist_ok=True)
            raise KeyboardInterrupt
        return path

    def test_failed_publish_keeps_current_version_and_deletes_nothing(
        self, spark, tmp_path
    ):
        versioned_dir = VersionedDirectory(spark, str(tmp_path))
        unrelated_file = tmp_path / "edition-notes.txt"
        unrelated_file.write_text("not ours")
        assert versioned_dir.current() is None
        with versioned_dir.publish() as first_path:
            pass
        failed_path = self.interrupted(versioned_dir)
        assert versioned_dir.current() == first_path
        with versioned_dir.publish() as third_path:
            pass
        assert (versioned_dir.current(), versioned_dir.superseded()) == (
            third_path,
            [first_path, failed_path],
        )
        assert unrelated_file.exists() and Path(first_path).exists()

    def test_incomplete_version_resumes_only_with_matching_key(self, spark, tmp_path):
        versioned_dir = VersionedDirectory(spark, str(tmp_path))
        incomplete_path = self.interrupted(versioned_dir, resume_key="a")
        assert self.interrupted(versioned_dir, resume_key="a") == incomplete_path
        fresh_path = self.interrupted(versioned_dir, resume_key="a", fresh=True)
        assert (
            incomplete_path
            < fresh_path
            < self.interrupted(versioned_dir, resume_key="b")
        )


def test_keyed_table_ignores_duplicate_and_stale_upserts_across_compaction(
    spark, tmp_path
):
    schema = "key STRING, version INT, value STRING"
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.replace(
        create_df(spark, schema, [("a", None, "start"), ("b", None, "start")])
    )
    for _ in range(2):
        table.upsert(create_df(spark, schema, [("a", 2, "new"), ("c", 1, "added")]))
    table.compact()
    table.upsert(create_df(spark, schema, [("a", 1, "stale")]))
    assert dict(table.read().select("key", "value").collect()) == {
        "a": "new",
        "b": "start",
        "c": "added",
    }
    assert (table.read().count(), table.history().count()) == (3, 4)
