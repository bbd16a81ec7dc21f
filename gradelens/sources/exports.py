"""Export results to a fixed path, as a flat directory of part files that any tool can read and later runs overwrite.

Rows are first written to a hidden staging directory, so a failure while computing them leaves the previous export intact.
A manifest records how many part files the library has written to a directory. Only those are ever overwritten, and none
is deleted: if an export needs fewer parts than the previous one, the trailing parts are rewritten with no rows. Other
files in the directory are not modified.

Concurrent writers are not supported. While parts are being overwritten, the manifest marks the export as incomplete and
the library's readers reject it. Spark tasks overwrite the parts through Arrow, so Arrow must support the file system.
"""

from __future__ import annotations

import json
import shutil
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from posixpath import basename, dirname
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from gradelens.plans.groups import solve_groups
from gradelens.plans.lineage import create_local_df
from gradelens.sources import files

Writer = Callable[[DataFrame, str], None]

_MANIFEST = "_MANIFEST"
_PART_DIGITS = 8
_COPY_BUFFER_BYTES = 2**23


class Manifest(NamedTuple):
    extension: str
    parts: int
    complete: bool

    @property
    def pattern(self) -> str:
        """Glob pattern that matches the part file names."""
        return f"part-{'[0-9]' * _PART_DIGITS}.{self.extension}"

    @property
    def names(self) -> list[str]:
        return [
            f"part-{index:0{_PART_DIGITS}d}.{self.extension}"
            for index in range(self.parts)
        ]


class StagedExport(NamedTuple):
    """An uncommitted export: `rows` written by `write` to the staging `path`, as files with the given extension."""

    rows: DataFrame
    write: Writer
    path: str
    extension: str


def export(rows: DataFrame, folder: str, write_fn: Writer, extension: str) -> str:
    """Stage and commit the rows as the export in `folder`, creating the directory if needed, and return its path."""
    with drafting(rows.sparkSession, folder) as staging_path:
        write_fn(rows, staging_path)
        commit_exports(
            rows.sparkSession,
            {folder: StagedExport(rows, write_fn, staging_path, extension)},
        )
    return folder


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def export_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Export the rows as Parquet and return them read back from storage."""
    spark = rows.sparkSession
    export(rows, folder, write_parquet, "parquet")
    return spark.read.schema(rows.schema).parquet(
        folder, pathGlobFilter=read_committed_manifest(spark, folder).pattern
    )


def read_committed_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    """Return the directory's manifest, or None if it has no export. Raises OSError if the last export is incomplete."""
    manifest = _read_manifest(spark, folder)
    if manifest and not manifest.complete:
        raise OSError(f"the export in {folder} is incomplete; run it again")
    return manifest


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new hidden staging path under `folder`, and delete anything written there on exit."""
    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        yield f"{staging_dir}/rows"
    finally:
        files.remove(spark, staging_dir)


def commit_exports(spark: SparkSession, drafts: Mapping[str, StagedExport]) -> None:
    """Commit each staged export to its target directory, consuming the staged files.

    Raises FileExistsError, before modifying any export, if a directory contains an export in another format or a file
    that has a part file's name but was not written by the library.
    """
    commit_plans = {
        folder: _plan_commit(spark, folder, staged) for folder, staged in drafts.items()
    }
    overwrites = []
    for folder, (manifest, sources, existing_parts) in commit_plans.items():
        _write_manifest(spark, folder, manifest)
        for name, (source, _) in sources.items():
            if name in existing_parts:
                overwrites.append(
                    {
                        "source": files.to_arrow_uri(spark, source),
                        "target": files.to_arrow_uri(spark, f"{folder}/{name}"),
                    }
                )
            else:
                files.move(spark, source, f"{folder}/{name}")
    if overwrites:
        overwrites_df = create_local_df(
            spark, overwrites, "source STRING, target STRING"
        )
        solve_groups(
            overwrites_df.withColumn("part", overwrites_df.target),
            ["part"],
            _overwrite_part,
            "done BOOLEAN",
        ).collect()

    for folder, (manifest, sources, _) in commit_plans.items():
        actual_sizes = files.sizes(spark, folder, manifest.pattern)
        if corrupt_parts := [
            name
            for name, (_, size) in sources.items()
            if actual_sizes.get(name) != size
        ]:
            raise OSError(
                f"{folder}/{corrupt_parts[0]} was not written whole; run the export again"
            )
        files.write_schema(spark, folder, drafts[folder].rows.schema)
        _write_manifest(spark, folder, manifest._replace(complete=True))


def _plan_commit(
    spark: SparkSession, folder: str, draft: StagedExport
) -> tuple[Manifest, dict[str, tuple[str, int]], set[str]]:
    """Return the new manifest, the staged path and size for each part, and the names of the existing parts."""

    def list_parts(path: str) -> list[tuple[str, int]]:
        return [
            (f"{path}/{name}", size)
            for name, size in files.sizes(spark, path, "part-*").items()
        ]

    previous_manifest = _read_manifest(spark, folder) or Manifest(
        draft.extension, 0, complete=True
    )
    if previous_manifest.extension != draft.extension:
        raise FileExistsError(
            f"{folder} holds an export of {previous_manifest.extension} files"
        )
    sources = list_parts(draft.path)
    if len(sources) < previous_manifest.parts:
        draft.write(draft.rows.limit(0), f"{draft.path}/no-rows")
        sources += list_parts(f"{draft.path}/no-rows") * (
            previous_manifest.parts - len(sources)
        )

    manifest = Manifest(draft.extension, len(sources), complete=False)
    existing_parts = set(files.sizes(spark, folder, manifest.pattern))
    if conflicts := sorted(
        existing_parts & set(manifest.names[previous_manifest.parts :])
    ):
        raise FileExistsError(
            f"{folder}/{conflicts[0]} is not part of an export, and will not be written over"
        )
    return manifest, dict(zip(manifest.names, sources)), existing_parts


def _overwrite_part(pair: Mapping[str, list[str]]) -> list[dict]:
    """Overwrite an existing part file, along with the `.crc` checksum file Hadoop keeps on local file systems."""
    (fs, source), (_, target) = (
        FileSystem.from_uri(pair[key][0]) for key in ("source", "target")
    )
    _copy_file(fs, source, target)
    source, target = (
        f"{dirname(path)}/.{basename(path)}.crc" for path in (source, target)
    )
    if fs.get_file_info(source).is_file:
        _copy_file(fs, source, target)
    return []


def _copy_file(fs: FileSystem, source: str, target: str) -> None:
    with fs.open_input_stream(source) as reader, fs.open_output_stream(
        target
    ) as writer:
        shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)


def _read_manifest(spark: SparkSession, folder: str) -> Manifest | None:
    text = files.read_text(spark, f"{folder}/{_MANIFEST}")
    return None if text is None else Manifest(**json.loads(text))


def _write_manifest(spark: SparkSession, folder: str, manifest: Manifest) -> None:
    files.write_text(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest._asdict()))
