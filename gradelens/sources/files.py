"""Helpers for listing directories and reading and writing small text files through the Hadoop FileSystem API."""

from __future__ import annotations

import json
from fnmatch import fnmatchcase
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_SCHEMA"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a directory that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file in a directory that matches a glob pattern, keyed and sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    entries = ((status.getPath().getName(), status) for status in statuses)
    return dict(
        sorted(
            (name, status.getLen())
            for name, status in entries
            if fnmatchcase(name, pattern)
        )
    )


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark does and return a fully qualified URI that Arrow can open on any node (s3a becomes s3)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme().replace('s3a', 's3')}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file created by this application. Raises FileExistsError if the target exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_schema(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Store a schema alongside the data, so reads skip schema inference and work on empty datasets."""
    write_text(spark, f"{folder}/{_SCHEMA_FILE}", schema.json())


def read_schema_if_exists(spark: SparkSession, folder: str) -> StructType | None:
    schema_json = read_text(spark, f"{folder}/{_SCHEMA_FILE}")
    return None if schema_json is None else StructType.fromJson(json.loads(schema_json))


def read_schema(spark: SparkSession, folder: str) -> StructType:
    schema = read_schema_if_exists(spark, folder)
    if schema is None:
        raise FileNotFoundError(f"{folder} has no stored schema")
    return schema


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
