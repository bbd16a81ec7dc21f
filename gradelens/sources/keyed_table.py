"""A merge-on-read Parquet table that resolves each key to its latest record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from gradelens.plans.lookup import broadcast_if_small, join_on_group_keys
from gradelens.sources import files
from gradelens.sources.editions import VersionedDirectory


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key, with nulls lowest. Hot keys are reduced map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a snapshot plus an append-only change log.

    An upsert writes only the changed rows and is idempotent, so replaying a batch is safe.
    The `partition_by` columns must be derived from the keys; reads that filter on them get partition pruning.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    version: Sequence[str]
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return self._editions.current() is not None

    def replace(self, rows: DataFrame) -> str:
        """Replace the table with a snapshot that has one row per key, and return the new version's path."""
        with self._editions.publish() as path:
            self._writer(rows).parquet(f"{path}/snapshot")
            files.write_schema(self.spark, path, rows.schema)
        return path

    def upsert(self, rows: DataFrame) -> None:
        """Append a batch of changes with one row per key."""
        self._writer(rows).mode("append").parquet(f"{self._current}/changes")

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted by `key_filter`. Only changed keys are aggregated."""
        snapshot_df, changes_df = self.parts(key_filter)
        changed_keys_df = broadcast_if_small(changes_df.select(*self.keys))
        candidates_df = join_on_group_keys(
            snapshot_df, changed_keys_df, self.keys, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = join_on_group_keys(
            snapshot_df, changed_keys_df, self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            get_latest_records(candidates_df, self.keys, self.version)
        )

    def history(self) -> DataFrame:
        """Return all rows in the current snapshot and change log, including superseded ones."""
        snapshot_df, changes_df = self.parts()
        return snapshot_df.unionByName(changes_df)

    def parts(self, key_filter: Column | None = None) -> list[DataFrame]:
        """Return the snapshot and the change log, optionally restricted by `key_filter`."""
        path = self._current
        reader = self.spark.read.schema(files.read_schema(self.spark, path))
        snapshot_df = reader.parquet(f"{path}/snapshot")
        has_changes = files.exists(self.spark, f"{path}/changes")
        changes_df = (
            reader.parquet(f"{path}/changes")
            if has_changes
            else snapshot_df.filter(F.lit(False))
        )
        return [
            df if key_filter is None else df.filter(key_filter)
            for df in (snapshot_df, changes_df)
        ]

    def compact(self) -> str:
        """Merge the change log into a new snapshot to speed up reads, and return the new version's path."""
        return self.replace(self.read())

    @property
    def _editions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.folder)

    @property
    def _current(self) -> str:
        path = self._editions.current()
        if path is None:
            raise FileNotFoundError(f"there is no table in {self.folder}")
        return path

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rebalanced_df = (
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )
        return rebalanced_df.write.partitionBy(*self.partition_by)
