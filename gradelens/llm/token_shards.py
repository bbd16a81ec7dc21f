"""The storage layout of binary token shards, and a sequential reader that can resume from any slot."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

MANIFEST_FILE = "manifest.json"
# A Parquet table with one row per sequence and one file per shard.
INDEX_DIR = "index"


@dataclass(frozen=True)
class ShardLayout:
    """The mapping from sequence slots to shard files.

    Slot s is stored in shard s // sequences_per_shard, at byte offset (s % sequences_per_shard) * stride. A shard is
    a raw array of token ids with NumPy dtype `id_type`, so it can also be memory-mapped.
    """

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    pad_id: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    def shard_bytes(self, shard: int) -> int:
        return (
            min(
                self.sequences_per_shard,
                self.n_sequences - shard * self.sequences_per_shard,
            )
            * self.stride
        )


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a URI or local path to a filesystem and a path within it, mapping Hadoop's `s3a` to Arrow's `s3`."""
    return FileSystem.from_uri(
        folder.replace("s3a://", "s3://", 1)
        if ":/" in folder
        else os.path.abspath(folder)
    )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def index_name(shard: int) -> str:
    return f"{INDEX_DIR}/shard-{shard:08d}.parquet"


def find_missing_shards(folder: str, layout: ShardLayout) -> list[int]:
    """Return the indices of the shards missing from the folder. Raises OSError if a shard has the wrong size."""
    fs, root = resolve_filesystem(folder)
    file_sizes = {
        info.base_name: info.size for info in fs.get_file_info(FileSelector(root))
    }
    for shard in range(layout.n_shards):
        if file_sizes.get(shard_name(shard)) not in (None, layout.shard_bytes(shard)):
            raise OSError(
                f"{folder}/{shard_name(shard)} should have {layout.shard_bytes(shard)} bytes"
            )
    return [
        shard for shard in range(layout.n_shards) if shard_name(shard) not in file_sizes
    ]


def require_shards(folder: str, layout: ShardLayout) -> None:
    if missing := find_missing_shards(folder, layout):
        raise FileNotFoundError(
            f"{folder} lacks {len(missing)} shards, the first being {shard_name(missing[0])}"
        )


def write_layout(folder: str, layout: ShardLayout) -> None:
    """Validate the shards and write the manifest, which marks the folder as complete and is required by readers."""
    require_shards(folder, layout)
    fs, root = resolve_filesystem(folder)
    with fs.open_output_stream(f"{root}/{MANIFEST_FILE}") as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())


def read_layout(folder: str) -> ShardLayout:
    fs, root = resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order. Pass `first_slot=n` to resume a run that stopped after n sequences.

    Raises OSError before yielding anything if a shard is missing or truncated, and during iteration if a sequence
    fails its checksum.
    """
    layout = read_layout(folder)
    require_shards(folder, layout)
    fs, root = resolve_filesystem(folder)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        start = slot_offset if shard == first_shard else 0
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(start * layout.stride)
            for entry in pq.read_table(f"{root}/{index_name(shard)}", filesystem=fs)[
                start:
            ].to_pylist():
                ids = np.frombuffer(file.read(layout.stride), layout.id_type)
                if zlib.crc32(ids[: entry["n_tokens"]]) != entry["ids_crc32"]:
                    raise OSError(
                        f"slot {entry['slot']} in {folder}/{shard_name(shard)} fails its checksum"
                    )
                yield ids
