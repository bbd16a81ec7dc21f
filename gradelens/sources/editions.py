"""Versioned output directories whose contents are replaced atomically, without deleting any files.

Each run writes a new numbered version and adds the publish marker last. Readers use the latest published
version, so they never see partial output, and a failed run leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradelens.sources import files

_VERSION_PREFIX = "edition-"
_VERSION_DIGITS = 8
_PUBLISHED = "_PUBLISHED"
_RESUME_KEY = "_RESUME_KEY"


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of numbered output versions. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def current(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        return next(
            (
                path
                for path in reversed(self._paths())
                if is_published(self.spark, path)
            ),
            None,
        )

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, which the directory's owner may delete."""
        current_path = self.current()
        return [path for path in self._paths() if current_path and path < current_path]

    @contextmanager
    def publish(
        self, resume_key: str | None = None, fresh: bool = False
    ) -> Iterator[str]:
        """Yield the path of a new version and publish it if the block exits without an error.

        If the latest version is unpublished and was started with the same `resume_key`, it is resumed instead,
        unless `fresh` is set.
        """
        paths = self._paths()
        if paths and not fresh and self._can_resume(paths[-1], resume_key):
            path = paths[-1]
        else:
            next_version = (
                int(paths[-1].rpartition(_VERSION_PREFIX)[2]) + 1 if paths else 1
            )
            path = f"{self.folder}/{_VERSION_PREFIX}{next_version:0{_VERSION_DIGITS}d}"
            if resume_key is not None:
                files.write_text(self.spark, f"{path}/{_RESUME_KEY}", resume_key)
        yield path
        files.write_text(self.spark, f"{path}/{_PUBLISHED}", "")

    def _paths(self) -> list[str]:
        names = files.list_matching_names(
            self.spark, self.folder, _VERSION_PREFIX + "[0-9]" * _VERSION_DIGITS
        )
        return [f"{self.folder}/{name}" for name in names]

    def _can_resume(self, path: str, resume_key: str | None) -> bool:
        if resume_key is None or is_published(self.spark, path):
            return False
        return files.read_text(self.spark, f"{path}/{_RESUME_KEY}") == resume_key


def is_published(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_PUBLISHED}")


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the path of a directory's current version, or `path` itself if it has no published version."""
    return VersionedDirectory(spark, path).current() or path


def publish_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Publish the DataFrame as the directory's current version and return it read back from storage."""
    with VersionedDirectory(df.sparkSession, folder).publish() as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
