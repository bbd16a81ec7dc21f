from __future__ import annotations

import duckdb
import pyarrow as pa

from gradelens.llm import queries, queries_sql
from gradelens.llm.line_dedup import dedup_lines, explode_line_hashes
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, get_physical_plan


def reference_line_dedup(rows) -> list[dict]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        results.append({"doc_id": doc_id, "text": "\n".join(retained_lines)} | counts)
    return results


def test_edge_cases_match_reference_and_preserve_extra_columns(spark):
    boundary_text = "123456789\n1234567890\néééééééé😀\nÉléphant rose"
    rows = [
        *make_edge_case_rows(),
        (20, boundary_text),
        (21, boundary_text.replace("É", "é")),
        (22, "1234567890"),
    ]
    cleaned = dedup_lines(
        add_conflicting_columns(documents(spark, rows), "N_LINES").repartition(3)
    )
    assert_same_rows(
        cleaned,
        [
            row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
            for row in reference_line_dedup(rows)
        ],
    )


def test_min_documents_counts_distinct_documents_not_lines(spark):
    rows = [
        (1, "in two\nin two\nin three"),
        (2, "in two\nin three"),
        (2, "in two"),
        (3, "in three"),
    ]
    cleaned = dedup_lines(
        documents(spark, rows), min_documents=3, min_chars=1, keep_first=False
    )
    assert sorted(row.text for row in cleaned.collect()) == [
        "",
        "in two",
        "in two",
        "in two\nin two",
    ]


def test_long_document_is_hashed_once_before_explode(spark):
    rows = [
        (step, "\n".join(f"line number {line}" for line in range(0, 100_000, step)))
        for step in (1, 2)
    ]
    docs = documents(spark, rows).checkpoint()
    before_explode, _, after_explode = get_physical_plan(
        explode_line_hashes(docs, 10)
    ).partition(") Generate")
    assert (
        "xxhash64" in before_explode
        and "xxhash64" not in after_explode
        and before_explode.count(") ArrowEvalPython") == 1
    )
    assert_same_rows(dedup_lines(docs), reference_line_dedup(rows))


def test_handles_empty_table(spark):
    cleaned = dedup_lines(documents(spark, []))
    assert (cleaned.columns, cleaned.count()) == (
        ["doc_id", "text", "n_lines", "n_dropped"],
        0,
    )


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.Table.from_pylist(read_sample_table("documents"))
        )
        expected = connection.sql(queries_sql.LINE_DEDUP).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, get_sample_dir()), expected)
