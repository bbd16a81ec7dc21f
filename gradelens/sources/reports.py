"""Read and write reports: a nested JSON summary, plus Parquet tables for its lists and chart data.

Student lists grow with the input, so the summary stores only their row counts and the tables store the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradelens.plans.concurrency import run_concurrently
from gradelens.sources import files
from gradelens.sources.editions import VersionedDirectory
from gradelens.sources.exports import drafting
from gradelens.sources.json_files import read_json, write_json

TableSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Report:
    """A single version of a report."""

    spark: SparkSession
    path: str

    def summary(self) -> DataFrame:
        return read_json(self.spark, f"{self.path}/summary")

    def table(self, name: str) -> DataFrame:
        """Read a report table, using its stored schema if available to avoid a schema inference job."""
        path = f"{self.path}/{name}"
        schema = files.read_schema_if_exists(self.spark, path)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    def table_names(self) -> list[str]:
        return [
            name
            for name in files.list_matching_names(self.spark, self.path, "[a-z]*")
            if name != "summary"
        ]

    def write_summary(self, summary_df: DataFrame) -> None:
        write_json(summary_df, f"{self.path}/summary")

    def write_tables(self, tables: Mapping[str, TableSource]) -> None:
        """Write the tables concurrently. A table that triggers Spark jobs when built can be passed as a callable."""

        def write_table(name: str, table: TableSource) -> None:
            df = table if isinstance(table, DataFrame) else table()
            path = f"{self.path}/{name}"
            df.write.parquet(path)
            files.write_schema(self.spark, path, df.schema)

        run_concurrently(
            self.spark,
            *(partial(write_table, name, table) for name, table in tables.items()),
        )


@contextmanager
def new_report(spark: SparkSession, folder: str) -> Iterator[Report]:
    """Yield an empty report and publish it as the current version if the block exits without an error."""
    with VersionedDirectory(spark, folder).publish() as path:
        yield Report(spark, path)


def write_combined_report(
    spark: SparkSession, folder: str, writers: Sequence[Callable[[str], Report]]
) -> Report:
    """Run `writers` concurrently, passing each its own output directory, and merge their rows into one report."""
    if len(writers) == 1:
        return writers[0](folder)
    with new_report(spark, folder) as report, drafting(
        spark, report.path
    ) as staging_dir:
        tasks = (
            partial(write_fn, f"{staging_dir}/{index}")
            for index, write_fn in enumerate(writers)
        )
        first_report, *other_reports = run_concurrently(spark, *tasks)
        for name in ("summary", *first_report.table_names()):
            files.move(spark, f"{first_report.path}/{name}", f"{report.path}/{name}")
            for other_report in other_reports:
                for part_file in files.list_matching_names(
                    spark, f"{other_report.path}/{name}", "part-*"
                ):
                    files.move(
                        spark,
                        f"{other_report.path}/{name}/{part_file}",
                        f"{report.path}/{name}/{part_file}",
                    )
    return report


def open_report(spark: SparkSession, folder: str) -> Report | None:
    """Return the latest published report in `folder`, or None if there is none."""
    path = VersionedDirectory(spark, folder).current()
    return Report(spark, path) if path else None
