"""Streaming ingestion of uploaded roster CSV lines."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradelens.jobs.rosters import FILE_ID, LOADED, REJECTED, parse_and_classify_lines
from gradelens.pupils import BASE_STUDENT_COLUMNS
from gradelens.streaming.home import StreamContext


def start_roster_ingest(
    lines: DataFrame, context: StreamContext
) -> list[StreamingQuery]:
    """Append parsed rows and quarantined lines to their partitions in one commit, for exactly-once delivery."""
    return [context.append("lines", parse_and_classify_lines(lines), ["outcome"])]


def read_ingested_lines(context: StreamContext) -> DataFrame:
    """Return all lines ingested so far, as produced by `parse_and_classify_lines`."""
    return context.appended("lines")


def read_ingest_counts(context: StreamContext) -> DataFrame:
    """Return per-file counts of loaded rows, rejected lines and loaded rows with no missing values."""
    is_complete = reduce(
        and_, (F.col(name).isNotNull() for name in BASE_STUDENT_COLUMNS)
    )
    return (
        read_ingested_lines(context)
        .groupBy(FILE_ID)
        .agg(
            F.count_if(F.col("outcome") == LOADED).alias("n_loaded"),
            F.count_if(F.col("outcome") == REJECTED).alias("n_rejected"),
            F.count_if(is_complete).alias("n_complete"),
        )
    )
