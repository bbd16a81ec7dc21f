"""Small tables of edge-case rows. All names, grades and malformed documents are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradelens.sources.tables import SCHEMAS

TABLE_SCHEMAS = SCHEMAS | {
    "lineitem": "l_orderkey BIGINT, l_quantity DOUBLE, l_extendedprice DOUBLE",
    "events": "event_id BIGINT, event_type STRING, value DOUBLE",
}

NAMES = [
    "Dupont Éloïse",
    "b-á",
    "a b c",
    "Straße Søren",
    "  Émile\tZOLA  ",
    "ﬁn ǆ İı",
    "王 小明",
    "123",
    "",
    None,
    "Jean-Luc Martin",
    "long " * 400,
]
MAJORS = [
    None,
    "",
    "Scientific",
    "scientific ",
    "littéraire",
    'a, "b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "# x",
    " ",
]
# Two anchors have identical coordinates, one contains a NaN and one is far from every student.
ANCHORS = [
    (9, 15.0, 96.0),
    (2, 8.0, 72.0),
    (5, 8.0, 72.0),
    (3, 11.3, 88.1),
    (4, nan, 50.0),
    (7, 90.0, 0.0),
]

_START = datetime(2025, 8, 31, 23, 30)


def write_tables(base_dir: Path, tables: dict[str, Sequence[tuple]]) -> Path:
    """Write each table as three Parquet part files so that its rows are spread across several tasks."""
    for table_name in TABLE_SCHEMAS:
        for part_index in range(3):
            write_parquet_part(
                base_dir,
                table_name,
                part_index,
                tables.get(table_name, [])[part_index::3],
            )
    return base_dir


def write_parquet_part(
    base_dir: Path, table_name: str, part_index: int, rows: Sequence[tuple]
) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    (base_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    temp_path = base_dir / f"{table_name}.parquet" / f".part-{part_index}"
    pq.write_table(table, temp_path)
    temp_path.rename(temp_path.with_name(f"part-{part_index}.parquet"))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "students": _students(rng),
        "schools": _make_schools(),
        "newcomers": _make_newcomers(rng),
        "student_updates": _make_updates(rng),
        "roster_lines": _make_roster_lines(rng),
        "saved_reports": [
            (i, [1, 2, 3, None][i % 4], _START, text)
            for i, text in enumerate(_make_documents())
        ],
        "cohort_specs": _make_cohort_specs(),
        "profile_anchors": ANCHORS,
        "lineitem": _make_order_lines(rng),
        "events": [
            *(
                (i // 2, ["view", "View", None][i % 3], value)
                for i, value in enumerate(rng.lognormal(0, 1, 400))
            ),
            *[
                (1, "view", nan),
                (2, "view", -50.0),
                (3, "flat", 2.0),
                (3, "flat", 2.0),
                (4, "void", inf),
                (5, "", 1.0),
            ],
        ],
    }


def _make_pupils(
    rng: np.random.Generator, n: int, step: float = 0.01
) -> list[tuple[float, float, str]]:
    attendance = rng.normal(88, 10, n)
    grade = 11.5 + 0.17 * (attendance - 88) + rng.normal(0, 2.5, n)
    is_scientific = 0.42 * grade + 0.028 * attendance + rng.normal(0, 0.85, n) >= 7.4
    grade = (np.rint(grade / step) * step).round(9)
    attendance = attendance.clip(max=100).round(1)
    return list(
        zip(
            grade.tolist(),
            attendance.tolist(),
            np.where(is_scientific, "scientific", "literary").tolist(),
        )
    )


def _make_edge_case_pupils() -> list[tuple]:
    measures = [(None, 90.0), (nan, 80.0), (inf, 70.0), (30.0, -inf), (-1.0, None)]
    measures += [(0.0, 0.8), (-0.0, 104.5), (nan, nan)]
    return [(*pair, "literary") for pair in measures] + [
        (9.0 + i, 95.0 - i, major) for i, major in enumerate(MAJORS)
    ]


def _make_pupils_by_school(
    rng: np.random.Generator, first_school_size: int
) -> list[tuple]:
    students_by_school = {
        1: _make_pupils(rng, first_school_size) + _make_edge_case_pupils(),
        2: _make_pupils(rng, 70, step=0.5),
        3: _make_pupils(rng, 35, step=1e-9),
        4: _make_pupils(rng, 1),
        5: _make_pupils(rng, 2),
        6: _make_pupils(rng, 3),
        7: [
            (10.1, attendance, major) for _, attendance, major in _make_pupils(rng, 13)
        ],
        8: [(grade, 87.3, major) for grade, _, major in _make_pupils(rng, 45)],
        9: [(grade, None, major) for grade, _, major in _make_pupils(rng, 5)],
        10: [
            (grade, attendance, "scientific")
            for grade, attendance, _ in _make_pupils(rng, 11)
        ],
        11: [
            (0.1 * x + 3.3, float(x), "literary" if x < 80 else "scientific")
            for x in range(61, 100, 4)
        ],
        12: [(12.3, 91.7, "literary")] * 50 + [(12.3, 91.7, "scientific")] * 2,
        13: [(grade, 80.0 + grade, "literary") for grade in (7.1, 13.1, *[10.1] * 7)],
        99: _make_pupils(rng, 4),
        None: _make_pupils(rng, 45),
    }
    return [
        (*student, school_id)
        for school_id, students in students_by_school.items()
        for student in students
    ]


def _students(rng: np.random.Generator) -> list[tuple]:
    students = _make_pupils_by_school(rng, 200)
    years = [
        2019,
        2019,
        *(
            rng.choice(
                [2020, 2021, 2023, None], len(students) - 2, p=[0.3, 0.3, 0.35, 0.05]
            )
        ),
    ]
    id_numbers = rng.permutation(len(students)) + 800
    return [
        (f"E{id_number}", *student, year)
        for id_number, student, year in zip(id_numbers, students, years)
    ]


def _make_schools() -> list[tuple]:
    return [
        (1, ' Lycée "du" \\ 北 ', 1.0, 1.5, 1.0, 5.05),
        (2, None, None, None, None, None),
        (3, "", nan, -2.0, 0.0, inf),
        *((school_id, "Same name", 3.0, 2.0, 2.0, 4.0) for school_id in range(4, 15)),
    ]


def _make_newcomers(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for i, (grade, attendance, advised_major, school_id) in enumerate(
        _make_pupils_by_school(rng, 60)
    ):
        event_time = _START + timedelta(hours=int(rng.integers(0, 24 * 70)))
        delay = [
            timedelta(0),
            timedelta(days=14),
            timedelta(days=14, microseconds=1),
            timedelta(days=-1),
        ][i % 4]
        enrolled_at = event_time if i % 17 else None
        rows.append(
            (
                i,
                NAMES[i % len(NAMES)],
                grade,
                attendance,
                advised_major,
                school_id,
                enrolled_at,
                event_time + delay,
            )
        )
    return rows + rows[::7] + rows[:1] * 50


def _make_updates(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for i, (grade, attendance, major, school_id) in enumerate(
        _make_pupils_by_school(rng, 20)
    ):
        student_id = f"E{rng.integers(1200, 1400)}" if i % 23 else None
        changed_at = (
            _START + timedelta(days=int(rng.integers(0, 3))) if i % 19 else None
        )
        withdrawn = [False, False, True, None][rng.integers(4)]
        rows.append(
            (
                i,
                student_id,
                grade,
                attendance,
                major,
                school_id,
                2024,
                withdrawn,
                changed_at,
                _START,
                None,
            )
        )
    # Out-of-order updates: the only student of a new school withdraws, and the withdrawal precedes the insert.
    rows.append(
        (
            900,
            "e1",
            5.0,
            50.0,
            "literary",
            50,
            2024,
            True,
            _START + timedelta(days=9),
            _START,
            "left",
        )
    )
    rows.append(
        (901, "e1", 5.0, 50.0, "literary", 50, 2024, False, _START, _START, None)
    )
    return rows + rows[::5]


def _make_roster_lines(rng: np.random.Generator) -> list[tuple]:
    header = "student_id,average_grade,attendance,major"
    edge_case_lines = [
        'E1," 12.5 ",+9e1,"a, ""b"""',
        "",
        "\r",
        header,
        "E2,1,2",
        "E3,1,2,x,y",
        'E4,1,2,"open',
        'E5,1,2,a"b',
        'E6,"1,5",2,x',
        ",1,2,x",
        '"",1,2,x',
        "NA,abc,2,x",
        "E7,NaN,N/A,null",
        'E8,.5,5.,"NA"',
        "E9,1e999,2,x",
        "E10,inf,2,x",
        "E11,1d,2,x",
        "E12, ,2,x",
        "E13,\t1,2,x",
        "E14,٣,2,x",
        " E15 ,-0,0x10, X ",
        'E16,1,2, "x"',
        'E17,1,2,"x" ',
        "E18,1\u0085,2,x",
        "E19,1,2,a\rb",
        "E20;1;2;x",
        ",,,",
        'E21,3,4,"' + 'ab""' * 20_000 + '"',
    ]
    files = [
        [header, *edge_case_lines, edge_case_lines[0]],
        [f"\ufeff{header}\r", "1,10,90,7\r", '"2","10","-80",""\r'],
        [
            header,
            "E1,3,4,scientific\r\r",
            "\r\r",
            'E22,5,6,"x"\r\r',
            '"student_id",1,2,x',
            "E8,n/a,7,x",
        ],
        [header],
        [header, "E1;2;3;x"],
        [header, "1,,999999999999999999,x", "2,NA,1000000000000000000,1"],
        [
            header,
            *(
                ",".join([f"E{i}", *map(str, student)])
                for i, student in enumerate(_make_pupils(rng, 90))
            ),
        ],
    ]
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _make_documents() -> list[str | None]:
    def make_report(*students: object) -> str:
        sections = {
            "iqr_detection": {"students": [{"student_id": "E801"}]},
            "zscore_detection": {"students": students},
        }
        return json.dumps({"mean": nan, **sections}, indent=2, ensure_ascii=False)

    report = make_report(
        *(
            {"student_id": f"E{id_number}", "z_score": nan}
            for id_number in [*range(900, 1100), 900, 7]
        )
    )
    return [
        report,
        report[:-2],
        report[:4000],
        f"{report} trailing",
        f"{report}{report}",
        f"{report}]",
        f"[{report}]",
        make_report(),
        make_report(
            {"student_id": "É"},
            {"student_id": None},
            {"student_id": 905},
            {},
            None,
            "E906",
            [1],
        ),
        make_report({"student_id": "E999"}, {"student_id": "e1000"}),
        "{}",
        '{"zscore_detection": 3}',
        '{"zscore_detection": {"students": {"student_id": "E907"}}}',
        '{"zscore_detection": {"students": "[]"}}',
        '{"zscore_detection": {"students": null}}',
        "{'zscore_detection': {'students': []}}",
        "null",
        "7",
        "",
        " ",
        None,
        '{"a": 1, "a": 2, "zscore_detection": {"b": 1, "b": {"c": 1, "c": 2}, "students": [{"student_id": "E908"}]}}',
        '{"zscore_detection": {"students": [{"b": 1, "b": NaN, "student_id": "E909"}, 7, {"student_id": "E910"}]}}',
        make_report(
            json.dumps({"student_id": "E911"}),
            [{"student_id": "E912"}],
            {"student_id": ["E913"]},
        ),
    ]


def _make_cohort_specs() -> list[tuple]:
    def spec(name="a b", n=3, correlation=0.58, **grade_overrides) -> tuple:
        grade_params = {
            "mean": 11.8,
            "std": 3.1,
            "minimum": 4.0,
            "maximum": 19.5,
        } | grade_overrides
        return (
            name,
            n,
            grade_params,
            {"mean": 87.5, "std": 11.0, "minimum": 55.0, "maximum": 100.0},
            correlation,
        )

    valid_specs = [
        spec("b á", 150),
        spec("AB", 150),
        spec(n=9000, correlation=-0.9),
        spec(n=1),
        spec(minimum=19.5),
    ]
    invalid_specs = [
        spec(n=0),
        spec(n=-5),
        spec(n=None),
        spec(std=0.0),
        spec(mean=nan),
        spec(maximum=inf),
        spec(std=None),
        spec(maximum=3.0),
        spec(correlation=58.0),
        spec(correlation=-1.0),
        spec(correlation=None),
        ("a", 5, None, None, 0.1),
    ]
    return [
        (group_id, *row)
        for group_id, row in enumerate(
            [*valid_specs, *invalid_specs, *(spec(name) for name in NAMES)]
        )
    ]


def _make_order_lines(rng: np.random.Generator) -> list[tuple]:
    quantities = rng.integers(1, 50, 400).astype(float)
    lines = list(
        zip(
            rng.integers(0, 120, 400).tolist(),
            quantities,
            (quantities * rng.lognormal(6, 1, 400)),
        )
    )
    edge_case_lines = [
        (200, 1.005, 2.675),
        (201, nan, -9e6),
        (202, 3.0, inf),
        (203, None, None),
        (1, 2.0, nan),
    ]
    return lines + lines[:5] + edge_case_lines
