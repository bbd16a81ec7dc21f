"""Upsert streaming corrections into the student table and incrementally update per-school statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradelens.jobs.corrections import BUCKET, PupilStore, build_bucket_filter
from gradelens.plans.lineage import materialize
from gradelens.pupils import GRADE, MAJOR, SCHOOL_ID, SCIENTIFIC, STUDENT_ID
from gradelens.streaming.home import INITIAL_BATCH_ID, StreamContext, with_batch_id

_SCHOOL_STATS_TABLE = "school_figures"
_SCHOOL_BUCKET = "school_bucket"
_PARTIAL_TOTALS_KEYS = [SCHOOL_ID, BUCKET]


def start_student_upserts(
    updates_df: DataFrame, students_df: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Start upserting updates into a `PupilStore` in the job's directory, initialized from `students_df`.

    A minimum or maximum cannot be retracted from a running aggregate, so partial aggregates are stored per school
    and student bucket. Each micro-batch recomputes the affected ones in a single scan of their buckets, then merges
    them for the affected schools. Every step is idempotent, so retrying after a failure is safe.
    """
    school_keys = [SCHOOL_ID]
    store = PupilStore(context.spark, context.folder)
    stats_table = context.table(_SCHOOL_STATS_TABLE, school_keys)
    totals_table = context.table(
        "bucket_totals", _PARTIAL_TOTALS_KEYS, [_SCHOOL_BUCKET]
    )
    store.initialize(students_df)

    def with_school_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn(_SCHOOL_BUCKET, store.bucket_of(SCHOOL_ID))

    if not stats_table.exists():
        totals_table.replace(
            with_batch_id(
                with_school_bucket(_compute_bucket_totals(store.pupils(), store)),
                INITIAL_BATCH_ID,
            )
        )
        stats_table.replace(
            with_batch_id(
                _compute_school_stats(totals_table.history()), INITIAL_BATCH_ID
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_totals_df = materialize(
            with_school_bucket(
                _merge_totals(
                    store.apply_and_total(batch_df, _totals()), _PARTIAL_TOTALS_KEYS
                )
            )
        )
        totals_table.upsert(with_batch_id(updated_totals_df, batch_id))
        affected_schools_df = updated_totals_df.select(*school_keys).distinct()
        stats_df = _compute_school_stats(
            totals_table.read(build_bucket_filter(updated_totals_df, _SCHOOL_BUCKET))
        )
        stats_table.upsert(
            with_batch_id(
                stats_df.join(affected_schools_df, school_keys, "left_semi"), batch_id
            )
        )
        context.compact_when_due(batch_id, store.table, totals_table, stats_table)

    return [context.for_each_batch("corrections", updates_df, process_batch)]


def read_school_grade_stats(context: StreamContext) -> DataFrame:
    """Return grade statistics for the schools that currently have students."""
    return context.current(_SCHOOL_STATS_TABLE, [SCHOOL_ID]).filter(
        F.col("n_students").isNotNull()
    )


def _compute_bucket_totals(students_df: DataFrame, store: PupilStore) -> DataFrame:
    enrolled_df = students_df.filter(F.col(SCHOOL_ID).isNotNull())
    return enrolled_df.groupBy(
        SCHOOL_ID, store.bucket_of(STUDENT_ID).alias(BUCKET)
    ).agg(*_totals())


def _totals() -> list[Column]:
    return [
        F.count("*").alias("n_students"),
        F.count_if(F.col(MAJOR) == SCIENTIFIC).alias("n_scientific"),
        F.count(GRADE).alias("n_grades"),
        F.sum(GRADE).alias("grade_sum"),
        F.min(GRADE).alias("minimum"),
        F.max(GRADE).alias("maximum"),
    ]


def _merge_totals(totals_df: DataFrame, by: list[str]) -> DataFrame:
    """Merge partial aggregates. Totals are null for a school's emptied buckets, and for a school with only those."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("n_students", "n_scientific", "n_grades", "grade_sum")
    )
    return totals_df.groupBy(*by).agg(
        *sum_exprs, F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum")
    )


def _compute_school_stats(totals_df: DataFrame) -> DataFrame:
    stats_df = _merge_totals(totals_df, [SCHOOL_ID]).withColumn(
        "grade_sum", F.try_divide("grade_sum", "n_grades")
    )
    return stats_df.withColumnRenamed("grade_sum", "mean")
