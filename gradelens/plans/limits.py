"""Size thresholds that select an execution strategy. They affect speed and memory use and are set per session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOT_GROUP_ROWS_KEY = "spark.gradelens.hotGroupRows"
BROADCAST_BYTES_KEY = "spark.gradelens.broadcastBytes"

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is hot and is never processed entirely by a single task."""
    return int(spark.conf.get(HOT_GROUP_ROWS_KEY, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a model table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost Spark cannot estimate from the input size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use every core. Call before expensive per-row work.

    Larger DataFrames, and those whose size Spark cannot estimate, are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(n_cores) if estimated_bytes < n_cores * _MIN_SPLIT_BYTES else df
    )
