"""Maintain a persisted copy of the student table with upserts and soft deletes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.operators.preparation import nullify_non_finite
from gradelens.plans.lineage import create_local_df, materialize
from gradelens.plans.lookup import broadcast_if_small, filter_by_keys
from gradelens.pupils import (
    MEASURES,
    BASE_STUDENT_COLUMNS,
    SCHOOL_ID,
    SCHOOL_YEAR,
    STUDENT_ID,
    UPDATE_SCHEMA,
)
from gradelens.sources import files
from gradelens.sources.keyed_table import KeyedTable, get_latest_records

BUCKET = "bucket"

_MIN_BUCKETS = 8
_PUPILS_PER_BUCKET = 4_000_000
_DATA_COLUMNS = (*BASE_STUDENT_COLUMNS, SCHOOL_ID, SCHOOL_YEAR)
_VERSION_COLUMNS = ("changed_at", "update_id")


@dataclass(frozen=True)
class PupilStore:
    """A versioned student table that keeps each student's latest update by `changed_at`, then `update_id`.

    Rows store their version and withdrawn students are retained as tombstones, so updates are idempotent and
    can be applied in any order. The table is partitioned into buckets by a hash of the student ID, and each
    update batch reads only the buckets it affects.
    """

    spark: SparkSession
    folder: str

    def initialize(self, students: DataFrame) -> None:
        """Write the initial snapshot if the table does not already exist."""
        if not self._rejected.exists():
            self._rejected.replace(
                create_local_df(self.spark, [], f"{UPDATE_SCHEMA}, reason STRING")
            )
        if not self.table.exists():
            num_buckets = max(_MIN_BUCKETS, students.count() // _PUPILS_PER_BUCKET)
            files.write_text(self.spark, f"{self.folder}/_BUCKETS", str(num_buckets))
            initial_metadata = {
                "changed_at": F.lit(None).cast("timestamp_ntz"),
                "update_id": F.lit(None).cast("bigint"),
                "withdrawn": F.lit(False),
                "origin": F.lit("kept"),
                BUCKET: self.bucket_of(STUDENT_ID),
            }
            self.table.replace(
                nullify_non_finite(
                    students.select(*_DATA_COLUMNS), MEASURES
                ).withColumns(initial_metadata)
            )

    def bucket_of(self, column: str) -> Column:
        """Return the column's hash modulo the bucket count set at initialization."""
        return F.pmod(
            F.hash(column),
            F.lit(int(files.read_text(self.spark, f"{self.folder}/_BUCKETS"))),
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert valid updates and quarantine those with a null student ID or `changed_at`."""
        latest_updates = self._accept(updates)
        self._append(
            latest_updates,
            self.table.history().filter(build_bucket_filter(latest_updates)),
        )

    def apply_and_total(
        self, updates: DataFrame, aggregations: Sequence[Column]
    ) -> DataFrame:
        """Apply updates and return partial aggregates of enrolled students for each affected `school_id` and `bucket`.

        Each pair has up to two rows for the caller to merge, or one row of null aggregates if no students remain.
        A single table scan aggregates students with no updates since the snapshot and passes the other rows through.
        """
        latest_updates = self._accept(updates)
        group_keys = [SCHOOL_ID, BUCKET]
        snapshot, changes = self.table.parts(build_bucket_filter(latest_updates))
        changed_ids = materialize(
            changes.select(STUDENT_ID)
            .union(latest_updates.select(STUDENT_ID))
            .distinct()
        )
        flagged_df = snapshot.join(
            broadcast_if_small(changed_ids.withColumn("_named", F.lit(True))),
            STUDENT_ID,
            "left",
        )
        changed_row = F.when(F.col("_named"), F.struct(*snapshot.columns)).alias("_row")
        snapshot_aggregates = materialize(
            flagged_df.filter(F.col("_named") | _is_enrolled())
            .groupBy(*group_keys, changed_row)
            .agg(*aggregations)
        )

        history = (
            snapshot_aggregates.filter(F.isnotnull("_row"))
            .select("_row.*")
            .unionByName(changes)
        )
        affected_groups = self._append(latest_updates, history)
        latest_records = get_latest_records(
            history.drop("origin").unionByName(latest_updates),
            [STUDENT_ID],
            _VERSION_COLUMNS,
        )
        changed_aggregates = (
            latest_records.filter(_is_enrolled())
            .groupBy(*group_keys)
            .agg(*aggregations)
        )
        partial_aggregates = (
            snapshot_aggregates.filter(F.isnull("_row"))
            .drop("_row")
            .unionByName(changed_aggregates)
        )
        return affected_groups.join(partial_aggregates, group_keys, "left")

    def pupils(self) -> DataFrame:
        """Return enrolled students, with an `origin` of 'kept', 'updated' or 'inserted' relative to the initial snapshot."""
        return self.table.read().filter(_is_enrolled()).select(*_DATA_COLUMNS, "origin")

    def rejected(self) -> DataFrame:
        """Return the deduplicated quarantined updates with their rejection `reason`."""
        return self._rejected.read()

    def compact(self) -> None:
        """Merge all accumulated updates into a new snapshot."""
        self.table.compact()

    @property
    def table(self) -> KeyedTable:
        """The underlying keyed table, including version columns and tombstones."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/pupils",
            [STUDENT_ID],
            _VERSION_COLUMNS,
            [BUCKET],
        )

    @property
    def _rejected(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/rejected", ["update_id"], ["sent_at"]
        )

    def _accept(self, updates: DataFrame) -> DataFrame:
        """Quarantine invalid updates and return the latest valid update for each student."""
        validated_df = updates.withColumn("reason", _rejection_reason())
        self._rejected.upsert(
            validated_df.filter(F.col("reason").isNotNull()).distinct()
        )
        valid_updates = validated_df.filter(F.col("reason").isNull()).select(
            *_DATA_COLUMNS, *_VERSION_COLUMNS, "withdrawn"
        )
        latest_updates = get_latest_records(
            nullify_non_finite(valid_updates, MEASURES), [STUDENT_ID], _VERSION_COLUMNS
        )
        return materialize(
            latest_updates.withColumn(BUCKET, self.bucket_of(STUDENT_ID))
        )

    def _append(self, latest_updates: DataFrame, history: DataFrame) -> DataFrame:
        """Upsert updates and return the affected (school, bucket) pairs. `history` must include these students' stored rows."""
        stored_df = history.select(STUDENT_ID, SCHOOL_ID, BUCKET, "origin")
        prior_versions = materialize(
            stored_df.join(
                broadcast_if_small(latest_updates.select(STUDENT_ID)),
                STUDENT_ID,
                "left_semi",
            )
        )
        origin_flags = prior_versions.groupBy(STUDENT_ID).agg(
            F.bool_or(F.col("origin") != "inserted").alias("was_there")
        )
        origin = F.when(F.col("was_there"), "updated").otherwise("inserted")
        self.table.upsert(
            latest_updates.join(origin_flags, STUDENT_ID, "left")
            .withColumn("origin", origin)
            .drop("was_there")
        )
        return (
            prior_versions.select(SCHOOL_ID, BUCKET)
            .union(latest_updates.select(SCHOOL_ID, BUCKET))
            .dropna()
            .distinct()
        )


def build_bucket_filter(df: DataFrame, bucket_col: str = BUCKET) -> Column:
    """Build a predicate matching the buckets in `df`. Values are collected as literals to enable partition pruning."""
    return F.col(bucket_col).isin(
        [row[bucket_col] for row in df.select(bucket_col).distinct().collect()]
    )


def merge_updates(students: DataFrame, updates: DataFrame, folder: str) -> PupilStore:
    """Merge updates into the student table in `folder`, initializing it from `students` on the first run."""
    store = PupilStore(students.sparkSession, folder)
    store.initialize(students)
    store.apply(updates)
    return store


def apply_updates(students: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the students that `merge_updates` would produce, without creating a store. Intended for one-off use."""
    columns = [name for name in _DATA_COLUMNS if name in students.columns]
    valid_updates = updates.filter(_rejection_reason().isNull()).select(
        *columns, *_VERSION_COLUMNS, "withdrawn"
    )
    latest_updates = materialize(
        get_latest_records(valid_updates, [STUDENT_ID], _VERSION_COLUMNS)
    )
    unchanged_df = filter_by_keys(
        students.select(*columns), latest_updates, STUDENT_ID, listed=False
    )
    upserted_df = latest_updates.filter(_is_enrolled()).select(*columns)
    return nullify_non_finite(unchanged_df.unionByName(upserted_df), MEASURES)


def _is_enrolled() -> Column:
    return ~F.col("withdrawn").eqNullSafe(True)


def _rejection_reason() -> Column:
    return F.when(F.col(STUDENT_ID).isNull(), "no_student_id").when(
        F.col("changed_at").isNull(), "no_changed_at"
    )
