"""End-to-end tests that chain the pipeline stages over a synthetic corpus with known junk and duplicates."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from gradelens.llm.plans import store
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    words_of,
)
from tests.support.frames import create_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
FOOTER = "Subscribe to our newsletter"
CLEAN = range(100, 160)
JUNK = range(200, 220)
NEAR_COPIES = range(300, 310)
EXACT_COPIES = range(400, 405)
MANY_LINES, EDITED_COPY = 500, 501
LINES = [generate_text(seed, 12) for seed in range(1000, 1030)]


def write_tables(spark, data_dir, rows, labels) -> str:
    add_conflicting_columns(create_df(spark, SCHEMA, rows), "kept").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list]:
    texts = [
        *make_edge_case_rows(),
        *((doc_id, f"{generate_text(doc_id, 120)}\n{FOOTER}") for doc_id in CLEAN),
        *(
            (doc_id, f"{generate_text(doc_id, 120).replace(' ', '### ')}\n{FOOTER}")
            for doc_id in JUNK
        ),
        *(
            (doc_id, f"{generate_text(doc_id - 200, 120)} postscript")
            for doc_id in NEAR_COPIES
        ),
        *((doc_id, generate_text(150, 120)) for doc_id in EXACT_COPIES),
        (MANY_LINES, "\n".join(LINES)),
        (EDITED_COPY, "\n".join([*LINES[:9], f"{LINES[9]} indeed", *LINES[10:]])),
    ]
    rows = [(*row, None, ("a", "b", None)[i % 3], None) for i, row in enumerate(texts)]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN[::2], *JUNK[::2])]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def ids(rows) -> set:
    return {row.doc_id for row in rows}


def test_intermediate_stages_return_document_columns(outputs):
    assert {tuple(rows[0].asDict()) for rows in list(outputs.values())[:-1]} == {
        corpus_pipeline.COLUMNS
    }


def test_quality_rules_drop_junk_and_keep_clean_documents(outputs):
    retained_ids = ids(outputs["quality_rules"])
    assert retained_ids >= {
        *CLEAN,
        *NEAR_COPIES,
        *EXACT_COPIES,
    } and retained_ids.isdisjoint({*JUNK, 1, 2, 3, 4})


def test_line_dedup_keeps_footer_only_in_first_document(outputs):
    rows = outputs["line_dedup"]
    assert [row.doc_id for row in rows if FOOTER in row.text] == [CLEAN[0]]
    assert len(rows) == len(outputs["quality_rules"]) and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_near_dedup_removes_only_exact_and_near_duplicates(outputs):
    before, after = (
        Counter(row.doc_id for row in outputs[name])
        for name in ("line_dedup", "near_dedup")
    )
    assert before - after == Counter([7, *NEAR_COPIES, *EXACT_COPIES, EDITED_COPY])
    assert all(words_of(row.text) for row in outputs["near_dedup"])


def test_source_mix_upsamples_whole_documents_and_each_copy_is_packed(outputs):
    row_counts = Counter(outputs["source_mix"])
    assert (
        row_counts.keys()
        <= {row for row in outputs["near_dedup"] if words_of(row.text)}
        and max(row_counts.values()) == 2
    )
    first_piece_counts = Counter(
        row.doc_id for row in outputs["sequence_packing"] if row.piece == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in row_counts.elements())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
