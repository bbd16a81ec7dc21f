"""Tests for ingesting directories of uploaded CSV files. All student records and malformed lines are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from gradelens import cli
from gradelens.jobs.rosters import import_rosters, load_rosters
from gradelens.jobs.univariate import run_univariate
from gradelens.pupils import ROSTER_LINE_SCHEMA
from gradelens.sources.csv_folder import read_lines, restore_files
from gradelens.sources.tables import read_students
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_single_row,
    session_settings,
)

HEADER = "student_id,average_grade,attendance,major"
UPLOADS = {
    9: [
        f"\ufeff{HEADER}\r",
        "A,10,90,literary\r",
        "\r\r",
        'B,11,80,"open',
        "C,12,NA,scientific\r\r",
        "D,1,2,a\rb",
    ],
    10: [
        HEADER,
        'A,"12,5",95,scientific',
        HEADER,
        ",1,2,x",
        "E,1,2,x",
        "E,3,lots,",
        "",
        "F;1;2;x",
    ],
    11: [HEADER],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (file_id, line_no, text)
        for file_id, file_lines in UPLOADS.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return create_df(spark, ROSTER_LINE_SCHEMA, rows[::-1])


@pytest.fixture(scope="module")
def uploads(lines, tmp_path_factory) -> Path:
    upload_dir = tmp_path_factory.mktemp("schools") / "sent in"
    restore_files(lines, str(upload_dir))
    return upload_dir


def test_restore_files_is_byte_exact_and_round_trips(spark, lines, uploads):
    file_contents = {
        path.name: path.read_bytes().decode() for path in uploads.iterdir()
    }
    assert file_contents == {
        f"{file_id}.csv": "\n".join([*file_lines, ""])
        for file_id, file_lines in UPLOADS.items()
    }
    assert_same_rows(
        read_lines(spark, str(uploads)).drop("file"),
        lines.replace(UPLOADS[9][0], f"{HEADER}\r"),
    )
    with pytest.raises(FileExistsError):
        restore_files(lines, str(uploads))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "north.csv").write_text("\n".join(map(str, range(1, 5001))))
    (tmp_path / "notes.txt").write_text("not a roster")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.file_id, row.line_no, int(row.line_text)) for row in rows) == [
        (None, line_no, line_no) for line_no in range(1, 5001)
    ]


def test_import_keeps_students_with_unparseable_values(spark, uploads, tmp_path):
    students_df, quarantine_df = import_rosters(spark, str(uploads), str(tmp_path))
    assert sorted(map(tuple, students_df.collect())) == [
        ("A", None, 95.0, "scientific", "12,5", None, 10, 2),
        ("C", 12.0, None, "scientific", None, None, 9, 1),
        ("D", 1.0, 2.0, "a\rb", None, None, 9, 1),
        ("E", 3.0, None, None, None, "lots", 10, 2),
    ]
    assert sorted(
        (Path(row.file).name, row.line_no, row.line_text, row.reason)
        for row in quarantine_df.collect()
    ) == [
        ("10.csv", 2, 'A,"12,5",95,scientific', "bad_number"),
        ("10.csv", 3, HEADER, "repeated_header"),
        ("10.csv", 4, ",1,2,x", "no_id"),
        ("10.csv", 6, "E,3,lots,", "bad_number"),
        ("10.csv", 8, "F;1;2;x", "bad_shape"),
        ("9.csv", 4, 'B,11,80,"open', "bad_shape"),
    ]
    report = run_univariate(
        read_students(spark, str(tmp_path / "pupils")), str(tmp_path / "grades")
    )
    assert get_single_row(report.summary())["descriptive_statistics"]["median"] == 3


def test_loading_from_files_matches_loading_from_lines_table(
    spark, lines, uploads, tmp_path
):
    from_files_df = load_rosters(
        read_lines(spark, str(uploads)), str(tmp_path / "files")
    )
    from_table_df = load_rosters(lines, str(tmp_path / "table"))
    assert_same_rows(
        from_files_df.drop("file"), from_table_df.replace(UPLOADS[9][0], f"{HEADER}\r")
    )
    assert dict(from_files_df.groupBy("outcome").count().collect()) == {
        "loaded": 4,
        "rejected": 6,
        "skipped": 5,
    }
    assert (
        get_single_row(from_files_df.filter("student_id = 'C'"))["major"]
        == "scientific"
    )


def test_read_students_warns_and_nulls_non_numeric_csv_values(spark, tmp_path):
    (tmp_path / "pupils.csv").write_text(
        f"{HEADER}\nA,twelve,90,literary\nB,NA,80,literary\n"
    )
    with pytest.warns(UserWarning, match="1 unreadable"):
        students_df = read_students(spark, str(tmp_path / "pupils.csv"), "csv")
    assert sorted(map(tuple, students_df.collect())) == [
        ("A", None, 90.0, "literary"),
        ("B", None, 80.0, "literary"),
    ]


def test_cli_imports_and_summarises_directory(spark, uploads, tmp_path, capsys):
    cli.main(["import", str(uploads), "--output", str(tmp_path / "imported")])
    counts_by_reason = {
        row["reason"]: row["count"] for row in json.loads(capsys.readouterr().out)
    }
    assert counts_by_reason == {
        "bad_number": 2,
        "bad_shape": 2,
        "no_id": 1,
        "repeated_header": 1,
    }
    cli.main(
        [
            "rosters",
            str(uploads),
            "--format",
            "csv",
            "--output",
            str(tmp_path / "summaries"),
        ]
    )
    counts_by_file = {
        Path(row["file"]).name: row["n"] for row in json.loads(capsys.readouterr().out)
    }
    assert counts_by_file == {"9.csv": 3, "10.csv": 1, "11.csv": 0}
