"""Manage the directory that holds a streaming job's outputs, models and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradelens.plans.lineage import create_local_df
from gradelens.sources import files
from gradelens.sources.editions import VersionedDirectory, publish_parquet
from gradelens.sources.keyed_table import KeyedTable

BATCH_ID = "batch_id"
# Batch ID for rows written before the stream starts.
INITIAL_BATCH_ID = -1

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = Lock()
# Retain the previous snapshot as well, so in-flight reads can finish.
_RETAINED_SNAPSHOTS = 2


@dataclass(frozen=True)
class StreamContext:
    """Storage and trigger settings for a streaming job. Restarting with the same `folder` resumes from its checkpoints.

    With a trigger `interval` such as '1 minute', queries run until stopped. Without one, they process
    the available data and terminate.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    batches_per_compaction: int = 50
    _own_snapshots: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def fitted_once(self, name: str, fit_fn: Callable[[], DataFrame]) -> DataFrame:
        """Load the saved model, or fit and save it on the first run, so results are consistent across restarts."""
        model_dir = f"{self.folder}/{name}"
        saved_path = VersionedDirectory(self.spark, model_dir).current()
        return (
            self.spark.read.parquet(saved_path)
            if saved_path
            else publish_parquet(fit_fn(), model_dir)
        )

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        path = f"{self.folder}/{name}"
        files.write_schema(self.spark, path, stream_df.schema)
        return self._start(
            name,
            stream_df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by),
        )

    def appended(self, name: str) -> DataFrame:
        """Read the committed rows of a table written by `append`."""
        path = f"{self.folder}/{name}"
        return self.spark.read.schema(files.read_schema(self.spark, path)).parquet(path)

    def keep_current(
        self, name: str, aggregate_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a keyed table. Each micro-batch writes only the groups it changed."""
        table = self.table(name, keys)
        if not table.exists():
            table.replace(
                with_batch_id(
                    create_local_df(self.spark, [], aggregate_df.schema),
                    INITIAL_BATCH_ID,
                )
            )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(with_batch_id(batch_df, batch_id))
            self.compact_when_due(batch_id, table)

        return self._start(
            name,
            aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        )

    def current(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key from a table whose rows are tagged by `with_batch_id`."""
        return self.table(name, keys).read().drop(BATCH_ID)

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call `batch_fn` with each micro-batch and its ID. The same batch is replayed after a failure."""
        return self._start(name, stream_df.writeStream.foreachBatch(batch_fn))

    def table(
        self, name: str, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a keyed table versioned by batch ID. Its rows must be tagged by `with_batch_id`."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys, [BATCH_ID], partition_by
        )

    def compact_when_due(self, batch_id: int, *tables: KeyedTable) -> None:
        """Compact each table into a new snapshot every `batches_per_compaction` batches.

        A job may run for months, so only the most recent snapshots written by this method are retained.
        Anything that was already in the directory at startup is never deleted.
        """
        if (batch_id + 1) % self.batches_per_compaction:
            return
        for table in tables:
            snapshot_paths = self._own_snapshots.setdefault(table.folder, [])
            snapshot_paths.append(table.compact())
            if len(snapshot_paths) > _RETAINED_SNAPSHOTS:
                files.remove(self.spark, snapshot_paths.pop(0))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_progress/{name}"
        ).trigger(**trigger)
        with _use_rocksdb_state_store(self.spark):
            return writer.start()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column identifying the micro-batch that produced the rows."""
    return df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this block, as state grows with the input, unless a provider is already set."""
    with _START_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if configured_provider is None:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
