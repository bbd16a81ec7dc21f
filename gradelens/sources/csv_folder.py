"""Convert between directories of uploaded CSV files and the DataFrame of lines that `csv_lines` parses."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradelens.plans.limits import get_parallelism
from gradelens.plans.lineage import materialize, stage
from gradelens.plans.lookup import join_model
from gradelens.sources import files

_CSV_GLOB = "*.{csv,CSV,csv.gz}"
_FILE_ID_PATTERN = r"/(-?[0-9]+)\.(?i:csv)[^/]*$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the CSV files under `path` as `file`, `file_id`, `line_no` (1-based) and `line_text`.

    `file_id` is parsed from the file name, and is null for non-numeric names. Lines are delimited by LF only, and
    any byte order mark is stripped. Large files are split across tasks. Line numbers in each split are then offset
    by the line count of the preceding splits, without shuffling the lines.
    """
    raw_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB
    )
    split_columns = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("start")
    lines = stage(
        raw_df.select(
            *split_columns,
            F.monotonically_increasing_id().alias("serial"),
            F.col("value"),
        )
    )

    split_keys = ["file", "start"]
    line_count = F.col("count")
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("count"), F.min("serial").alias("first")
    )
    lines_before = (
        F.sum(line_count).over(Window.partitionBy("file").orderBy("start")) - line_count
    )
    offsets = materialize(
        split_stats.select(
            *split_keys, line_count, (lines_before + 1 - F.col("first")).alias("shift")
        )
    )
    return join_model(lines, offsets.drop("count"), split_keys, sizes=offsets).select(
        "file",
        F.regexp_extract("file", _FILE_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        (F.col("serial") + F.col("shift")).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write a DataFrame of `file_id`, `line_no` and `line_text` back to `<file_id>.csv` files, byte for byte.

    `folder` must not already contain CSV files and must be on a file system that Arrow supports. Each task streams
    its files from sorted rows, so no file has to fit in memory and task retries are idempotent.
    """
    spark = lines.sparkSession
    if files.sizes(spark, folder, "*.csv"):
        raise FileExistsError(f"{folder} already holds CSV files")
    files.make_dir(spark, folder)
    sorted_lines = lines.repartition(
        get_parallelism(spark), "file_id"
    ).sortWithinPartitions("file_id", "line_no")
    encoded_lines = sorted_lines.select(
        "file_id",
        F.concat_ws("", "line_text", F.lit("\n")).cast("binary").alias("line"),
    )
    encoded_lines.mapInArrow(
        partial(_write_files, files.to_arrow_uri(spark, folder)), "file_id BIGINT"
    ).collect()


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(folder)
    chunks = (
        (batch["file_id"][start].as_py(), batch["line"][start:end])
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file_id"]).run_ends.to_pylist()]
        )
    )
    for file_id, file_chunks in groupby(chunks, itemgetter(0)):
        with filesystem.open_output_stream(f"{root}/{file_id}.csv") as file:
            for _, chunk in file_chunks:
                file.write(b"".join(chunk.to_pylist()))
    return iter(())
