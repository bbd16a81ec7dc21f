"""Test exports to fixed output paths from the perspective of external readers. All student data is synthetic."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradelens.jobs import study
from gradelens.jobs.publication import (
    export_path,
    publish_study,
    summary_path,
    table_path,
)
from gradelens.jobs.school_documents import write_school_documents
from gradelens.sources import exports
from gradelens.sources.csv_files import export_csv, read_csv
from gradelens.sources.json_files import export_json, read_json
from gradelens.sources.tables import read_table
from tests.support.frames import assert_same_rows, columns


def read_csv_rows(directory: Path | str) -> list[dict]:
    contents = (part.read_bytes().decode() for part in Path(directory).rglob("*.csv"))
    return [
        row
        for text in contents
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def documents(directory: Path | str) -> list[dict]:
    return [
        json.loads(line)
        for part in Path(directory).rglob("*.json")
        for line in part.read_bytes().splitlines()
    ]


def stop(*_, **__):
    raise InterruptedError("stopped by the test")


def test_overwrite_leaves_no_stale_or_duplicate_rows_for_external_readers(
    spark, tmp_path
):
    export_dir = tmp_path / "é 100%" / "export"
    for start, end, num_partitions in [
        (0, 30, 3),
        (100, 150, 5),
        (200, 204, 2),
        (0, 0, 1),
    ]:
        export_csv(
            spark.range(start, end, numPartitions=num_partitions), str(export_dir)
        )
        assert sorted(int(row["id"]) for row in read_csv_rows(export_dir)) == list(
            range(start, end)
        )
        assert spark.read.csv(str(export_dir), header=True).count() == end - start
        assert not [path for path in export_dir.iterdir() if path.is_dir()]


def test_export_can_overwrite_its_source_path(spark, tmp_path):
    export_json(spark.range(4, numPartitions=4), str(tmp_path))
    export_json(
        read_json(spark, str(tmp_path)).filter("id > 1").coalesce(1), str(tmp_path)
    )
    assert sorted(row["id"] for row in documents(tmp_path)) == [2, 3]


def test_unmanaged_files_are_not_modified_or_read(spark, tmp_path):
    unmanaged_files = [tmp_path / "notes.csv", tmp_path / "part-7.csv"]
    for path in unmanaged_files:
        path.write_text("not ours")
    for num_rows in (5, 2):
        export_csv(spark.range(num_rows, numPartitions=1), str(tmp_path))
    assert read_csv(spark, str(tmp_path), "id BIGINT").count() == 2

    unmanaged_files.append(tmp_path / "part-00000001.csv")
    unmanaged_files[-1].write_text("not ours")
    with pytest.raises(FileExistsError, match="part-00000001.csv"):
        export_csv(spark.range(9, numPartitions=2), str(tmp_path))
    with pytest.raises(FileExistsError, match="export of csv"):
        export_json(spark.range(9), str(tmp_path))
    assert {path.read_text() for path in unmanaged_files} == {"not ours"}
    assert (tmp_path / "part-00000000.csv").read_text() == "id\n0\n1\n"


def test_failed_query_preserves_previous_export(spark, tmp_path):
    export_csv(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="no seventh row"):
        export_csv(
            spark.range(9).filter(
                F.assert_true(F.col("id") != 7, "no seventh row").isNull()
            ),
            str(tmp_path),
        )
    assert read_csv(spark, str(tmp_path)).count() == 3


def test_reading_interrupted_export_raises_until_rerun(spark, tmp_path, monkeypatch):
    export_csv(spark.range(2, numPartitions=2), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exports, "solve_groups", stop)
        export_csv(spark.range(8, numPartitions=4), str(tmp_path))
    with pytest.raises(OSError, match="incomplete"):
        read_csv(spark, str(tmp_path))
    export_csv(spark.range(1), str(tmp_path))
    assert read_csv_rows(tmp_path) == [{"id": "0"}]


def test_keep_empty_text_distinguishes_empty_string_from_null(spark, tmp_path):
    df = columns(spark, major=["", None, '""'], grade=[None, 1.5, None])
    export_csv(df, str(tmp_path), keep_empty_text=True)
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema.toDDL()), df)


def test_rerun_leaves_one_current_document_per_school(spark, awkward, tmp_path):
    students_df, schools_df = (
        read_table(spark, str(awkward.folder), name) for name in ("students", "schools")
    )
    write_school_documents(students_df, schools_df.repartition(3), str(tmp_path))
    write_school_documents(
        students_df.filter("school_id != 1"),
        schools_df.filter("school_id <= 2"),
        str(tmp_path),
    )
    school_has_students = [
        (doc["school_id"], doc["descriptive_statistics"]["n"] > 0)
        for doc in documents(tmp_path)
    ]
    assert sorted(school_has_students) == [(1, False), (2, True)]


def test_republish_overwrites_tables_and_failed_publish_preserves_reports(
    spark, awkward, tmp_path, monkeypatch
):
    students_df = read_table(spark, str(awkward.folder), "students")
    output_dir = str(tmp_path)
    publish_study(students_df.repartition(3), output_dir)
    unmanaged_file = tmp_path / "output" / "univariate" / "reading notes.txt"
    unmanaged_file.write_text("not ours")
    publish_study(students_df.filter("school_id = 1"), output_dir)

    enrolled_ids, complete_ids = (
        df[df.school_id == 1].student_id for df in (awkward.students, awkward.complete)
    )
    assert sorted(
        row["student_id"] for row in read_csv_rows(export_path(output_dir))
    ) == sorted(enrolled_ids)
    for analysis, table in (("clustering", "members"), ("bivariate", "residuals")):
        assert sorted(
            pq.read_table(table_path(output_dir, analysis, table))[
                "student_id"
            ].to_pylist()
        ) == sorted(complete_ids)
    reports = [
        documents(summary_path(output_dir, analysis)) for analysis in study.ANALYSES
    ]
    assert [len(docs) for docs in reports] == [1, 1, 1, 1] and reports[2][0][
        "n_students"
    ] == len(complete_ids)

    for analysis in study.ANALYSES[1:]:
        monkeypatch.setattr(study, f"run_{analysis}", stop)
    with pytest.raises(InterruptedError):
        publish_study(students_df, output_dir)
    assert [
        documents(summary_path(output_dir, analysis)) for analysis in study.ANALYSES
    ] == reports
    assert unmanaged_file.read_text() == "not ours" and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["data", "output"]
