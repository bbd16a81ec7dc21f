"""Tests that streaming jobs persist the same results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gradelens.jobs.corrections import PupilStore
from gradelens.queries import exchange_sql, feeds, feeds_sql
from gradelens.sources.keyed_table import KeyedTable
from gradelens.sources.tables import read_table, stream_table
from gradelens.streaming import corrections, newcomers, rosters
from gradelens.streaming.home import (
    INITIAL_BATCH_ID,
    StreamContext,
    with_batch_id,
    await_queries,
)
from tests.support.awkward import make_edge_case_tables, write_parquet_part
from tests.support.frames import assert_same_rows


@pytest.fixture
def home(spark, tmp_path) -> StreamContext:
    return StreamContext(spark, str(tmp_path / "job"), batches_per_compaction=2)


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return a generator function that writes a shuffled table as three files, yielding a new stream after each."""

    def write_and_stream(table_name: str):
        rows = make_edge_case_tables()[table_name]
        random.Random(5).shuffle(rows)
        for part_index in range(3):
            write_parquet_part(tmp_path, table_name, part_index, rows[part_index::3])
            yield stream_table(spark, str(tmp_path), table_name)

    return write_and_stream


@pytest.fixture
def drifting_students(awkward):
    """Return three students snapshots with drifting grades, one per job start. Only the first should affect results."""
    students_df = read_table(awkward.spark, str(awkward.folder), "students")
    return [
        students_df.withColumn("average_grade", F.col("average_grade") + shift)
        for shift in (0, 5, -5)
    ]


def test_school_statistics(home, deliveries, awkward):
    for stream_df in deliveries("newcomers"):
        await_queries(newcomers.start_school_statistics(stream_df, home))
    actual_df = newcomers.read_school_statistics(home).drop("variance")
    assert_same_rows(actual_df, awkward.sql(feeds_sql.STREAM_DESCRIPTIVE_STATS))


def test_weekly_histogram_quarantines_late_and_undated_rows_once(
    home, deliveries, awkward
):
    for stream_df in deliveries("newcomers"):
        await_queries(newcomers.start_weekly_histogram(stream_df, home))
    assert_same_rows(
        newcomers.read_weekly_histogram(home),
        awkward.sql(feeds_sql.STREAM_WEEKLY_HISTOGRAM),
    )
    expected = awkward.sql("""
        SELECT DISTINCT newcomer_id, if(enrolled_at IS NULL, 'undated', 'late') AS reason
        FROM newcomers WHERE enrolled_at IS NULL OR sent_at > enrolled_at + INTERVAL 14 DAY
    """)
    assert_same_rows(
        newcomers.read_quarantined_rows(home).select("newcomer_id", "reason"), expected
    )


def test_outlier_alerts_keep_initial_baseline_across_restarts(
    home, deliveries, awkward, drifting_students
):
    for stream_df, students_df in zip(deliveries("newcomers"), drifting_students):
        await_queries(newcomers.start_outlier_alerts(stream_df, students_df, home))
    assert_same_rows(
        newcomers.read_outlier_alerts(home),
        awkward.sql(feeds_sql.STREAM_OUTLIER_ALERTS),
    )


def test_late_rows_update_monthly_counts(
    spark, home, deliveries, awkward, drifting_students
):
    anchors_df = read_table(spark, str(awkward.folder), "profile_anchors")
    for stream_df, students_df in zip(deliveries("newcomers"), drifting_students):
        await_queries(
            newcomers.start_profile_counts(stream_df, students_df, anchors_df, home)
        )
    assert_same_rows(
        newcomers.read_profile_counts(home),
        awkward.sql(feeds_sql.STREAM_PROFILE_COUNTS),
    )


def test_review_queue_contains_each_disagreement_once(
    home, deliveries, awkward, drifting_students
):
    for stream_df, students_df in zip(deliveries("newcomers"), drifting_students):
        await_queries(newcomers.start_advice_check(stream_df, students_df, home))
    single_batch_result = awkward.result(feeds.stream_advice_disagreements)
    assert_same_rows(
        newcomers.read_review_queue(home),
        single_batch_result.query("suggested_major != teacher_advice"),
    )


def test_roster_ingest(home, deliveries, awkward):
    for stream_df in deliveries("roster_lines"):
        await_queries(rosters.start_roster_ingest(stream_df, home))
    assert_same_rows(
        rosters.read_ingest_counts(home), awkward.sql(feeds_sql.STREAM_ROSTER_INGEST)
    )


def crash_after_writing(monkeypatch, table_name: str, start_job) -> None:
    """Run a job that fails after upserting a micro-batch into the table, before Spark commits it to the checkpoint."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table: KeyedTable, df) -> None:
        original_upsert(table, df)
        if table.folder.endswith(table_name):
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        await_queries(start_job())


def test_school_regressions_do_not_double_count_replayed_batch(
    home, deliveries, awkward, monkeypatch
):
    for run_index, stream_df in enumerate(deliveries("newcomers")):
        if run_index == 1:
            crash_after_writing(
                monkeypatch,
                "lines",
                lambda: newcomers.start_school_regressions(stream_df, home),
            )
        else:
            await_queries(newcomers.start_school_regressions(stream_df, home))
    expected = awkward.sql(feeds_sql.STREAM_OLS_FIT)
    assert_same_rows(
        newcomers.read_school_regressions(home).select(*expected.column_names), expected
    )


def test_corrections_recover_from_crash_between_upsert_and_stats_update(
    spark, home, deliveries, awkward, drifting_students, monkeypatch
):
    for run_index, (stream_df, students_df) in enumerate(
        zip(deliveries("student_updates"), drifting_students)
    ):
        if run_index == 1:
            crash_after_writing(
                monkeypatch,
                "pupils",
                lambda: corrections.start_student_upserts(stream_df, students_df, home),
            )
        else:
            await_queries(
                corrections.start_student_upserts(stream_df, students_df, home)
            )
    assert_same_rows(
        corrections.read_school_grade_stats(home),
        awkward.sql(feeds_sql.STREAM_STUDENT_UPSERT),
    )
    assert_same_rows(
        PupilStore(spark, home.folder).pupils(),
        awkward.sql(exchange_sql.STUDENT_UPDATES_MERGE),
    )


def test_single_row_batch_reads_only_matching_bucket(
    spark, tmp_path, drifting_students
):
    context = StreamContext(spark, str(tmp_path / "job"))
    students_df = drifting_students[0]
    student = students_df.filter("school_id = 4").first()
    write_parquet_part(tmp_path, "student_updates", 0, [])
    await_queries(
        corrections.start_student_upserts(
            stream_table(spark, str(tmp_path), "student_updates"), students_df, context
        )
    )

    [target_bucket] = (
        students_df.filter("school_id = 4")
        .select(PupilStore(spark, context.folder).bucket_of("student_id"))
        .first()
    )
    other_bucket_files = [
        path
        for path in tmp_path.glob("job/pupils/*/*/*/*.parquet")
        if path.parent.name != f"bucket={target_bucket}"
    ]
    for path in other_bucket_files:
        path.write_text("damaged on purpose, so that reading it fails the test")
    transfer_row = (
        1,
        student.student_id,
        19.0,
        90.0,
        "scientific",
        77,
        2024,
        False,
        *[datetime(2026, 1, 1)] * 2,
        None,
    )
    write_parquet_part(tmp_path, "student_updates", 1, [transfer_row])
    await_queries(
        corrections.start_student_upserts(
            stream_table(spark, str(tmp_path), "student_updates"), students_df, context
        )
    )
    actual_rows = (
        corrections.read_school_grade_stats(context)
        .filter("school_id IN (4, 77)")
        .collect()
    )
    assert len(other_bucket_files) == 7 and [tuple(row) for row in actual_rows] == [
        (77, 1, 1, 1, 19.0, 19.0, 19.0)
    ]


def test_compaction_deletes_only_old_snapshots_from_current_run(spark, tmp_path):
    previous_context, context = (
        StreamContext(spark, str(tmp_path), batches_per_compaction=1) for _ in range(2)
    )
    table = context.table("numbers", ["id"])
    table.replace(with_batch_id(spark.range(1), INITIAL_BATCH_ID))
    previous_context.compact_when_due(0, table)
    for batch_id in range(1, 5):
        table.upsert(with_batch_id(spark.range(batch_id, batch_id + 1), batch_id))
        context.compact_when_due(batch_id, table)
    assert sorted(
        int(version_dir.name[-8:]) for version_dir in tmp_path.glob("numbers/edition-*")
    ) == [1, 2, 5, 6]
    assert sorted(table.read().collect()) == [
        (0, INITIAL_BATCH_ID),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_trigger_interval_keeps_query_active_and_picks_up_new_files(
    spark, tmp_path, deliveries, awkward
):
    context = StreamContext(spark, str(tmp_path / "job"), interval="50 milliseconds")
    streams = deliveries("roster_lines")
    [query] = rosters.start_roster_ingest(next(streams), context)
    try:
        for _ in streams:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        rosters.read_ingest_counts(context), awkward.sql(feeds_sql.STREAM_ROSTER_INGEST)
    )


def test_deduplicates_before_shuffle_and_uses_rocksdb_state_store(
    spark, tmp_path, home
):
    rows = make_edge_case_tables()["newcomers"]
    write_parquet_part(tmp_path, "newcomers", 0, rows + rows[:1] * 30_000)
    [query] = newcomers.start_school_regressions(
        stream_table(spark, str(tmp_path), "newcomers"), home
    )
    await_queries([query])
    [dedupe_state] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedupe_state.customMetrics["numDroppedDuplicateRows"] < 10
    assert "rocksdbPutCount" in dedupe_state.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
