from __future__ import annotations

import shutil
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from gradelens.llm import plans, queries, training_order
from gradelens.llm.feistel import permute
from gradelens.llm.token_shards import read_layout, read_sequences
from gradelens.llm.tokenizing import load_word_bpe
from gradelens.llm.training_order import write_training_order
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    get_sample_dir,
    read_sample_documents,
    add_conflicting_columns,
)
from tests.support.frames import session_settings

SMALL_SHARD_OPTIONS = {"sequence_length": 100, "sequences_per_shard": 300}


def shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()), "slot")
    return (
        shard_dir,
        write_training_order(
            docs, str(shard_dir), load_word_bpe(), **SMALL_SHARD_OPTIONS
        )
        .orderBy("slot")
        .collect(),
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, key=-3)) == list(range(size))


def test_permute_is_uncorrelated_across_keys_and_supports_large_sizes():
    indices = np.arange(10_000)
    permuted_a, permuted_b = (permute(indices, 10_000, key) for key in (0, 1))
    assert (
        np.abs(
            np.corrcoef([indices, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.04
    )
    assert permute(indices, 10**15, 0).mean() == pytest.approx(5e14, rel=0.03)


def test_shards_contain_each_document_exactly_once(written):
    shard_dir, index = written
    layout = read_layout(str(shard_dir))
    sequences = list(read_sequences(str(shard_dir)))
    assert [row.slot for row in index] == list(range(len(sequences)))
    assert list(permute([row.sequence_id for row in index], len(index), key=0)) == list(
        range(len(index))
    )
    shards = shard_bytes(shard_dir)
    assert {len(shard) for shard in shards[:-1]} == {300 * layout.stride}
    for row in index:
        assert (
            zlib.crc32(shards[row.shard][row.byte_offset :][: 2 * row.n_tokens])
            == row.ids_crc32
        )

    stream = np.concatenate(
        [sequences[row.slot] for row in sorted(index, key=lambda row: row.sequence_id)]
    )
    end_offsets = (
        np.flatnonzero(stream[: layout.n_tokens] == load_word_bpe().end_id) + 1
    )
    *doc_tokens, padding = np.split(stream, end_offsets)
    assert Counter(map(tuple, doc_tokens)) == Counter(
        map(tuple, reference_token_ids(make_edge_case_rows(), load_word_bpe()))
    )
    assert len(padding) < 100 and set(padding) <= {layout.pad_id}


@pytest.mark.parametrize("slot", [1, 299, 300, 777, 10**6])
def test_read_resumes_from_any_slot(written, slot):
    shard_dir = str(written[0])
    assert np.array_equal(
        list(read_sequences(shard_dir, slot)), list(read_sequences(shard_dir))[slot:]
    )


def test_output_is_deterministic_across_partitioning_and_task_retries(
    spark, written, tmp_path, monkeypatch
):
    write_shards = training_order._write_shards

    def fail_first_attempt(*args):
        for batch in write_shards(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("lost by the test")
            yield batch

    monkeypatch.setattr(training_order, "_write_shards", fail_first_attempt)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        docs = documents(spark, make_edge_case_rows()[::-1]).repartition(3)
        index = write_training_order(
            docs, tmp_path.as_uri(), load_word_bpe(), waves=1, **SMALL_SHARD_OPTIONS
        )
    assert (shard_bytes(tmp_path), index.orderBy("slot").collect()) == (
        shard_bytes(written[0]),
        written[1],
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [("halved", "bytes"), ("absent", "lacks"), ("altered", "checksum")],
)
def test_read_raises_on_corrupt_or_missing_shard(written, tmp_path, damage, complaint):
    shard = shard_bytes(written[0])[1]
    copy_dir = shutil.copytree(
        written[0],
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("shard-00000001.bin"),
    )
    if damage != "absent":
        (copy_dir / "shard-00000001.bin").write_bytes(
            shard[: len(shard) // 2] if damage == "halved" else shard[::-1]
        )
    with pytest.raises(OSError, match=complaint):
        list(read_sequences(str(copy_dir)))


def test_resumed_write_only_writes_missing_shards(
    spark, written, tmp_path, monkeypatch
):
    docs = documents(spark, make_edge_case_rows())
    write_wave = training_order._write_wave

    def fail_after_first_wave(stream, shard_dir, layout, shards):
        if shards[0]:
            raise InterruptedError("stopped by the test")
        return write_wave(stream, shard_dir, layout, shards)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_order, "_write_wave", fail_after_first_wave)
        write_training_order(
            docs, str(tmp_path), load_word_bpe(), **SMALL_SHARD_OPTIONS
        )
    shard_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("*.bin")}
    with pytest.raises(FileExistsError, match="other documents"):
        write_training_order(
            docs.where("doc_id != 4"),
            str(tmp_path),
            load_word_bpe(),
            **SMALL_SHARD_OPTIONS,
        )

    index = write_training_order(
        docs, str(tmp_path), load_word_bpe(), **SMALL_SHARD_OPTIONS
    )
    assert (shard_bytes(tmp_path), index.orderBy("slot").collect()) == (
        shard_bytes(written[0]),
        written[1],
    )
    assert shard_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in shard_mtimes.items()
    )


def test_tokens_are_materialized_once_unless_duplicates_cause_skew(
    spark, tmp_path, monkeypatch
):
    stage_calls = []

    def record_calls(stage_fn):
        return lambda *args, **kwargs: stage_calls.append(stage_fn) or stage_fn(
            *args, **kwargs
        )

    def count_materializations(subdir: str) -> int:
        stage_calls.clear()
        docs = (
            spark.range(900)
            .selectExpr("greatest(id, 600) AS doc_id")
            .selectExpr("*", "string(doc_id) AS text")
        )
        write_training_order(
            docs,
            str(tmp_path / subdir),
            load_word_bpe(),
            waves=1,
            **SMALL_SHARD_OPTIONS,
        )
        return len(stage_calls)

    for name in ("stage", "stage_result"):
        monkeypatch.setattr(plans, name, record_calls(getattr(plans, name)))
    assert count_materializations("direct") == 1
    monkeypatch.setattr(plans, "_LEAST_CROWD", 500)
    assert count_materializations("spread") == 2
    assert shard_bytes(tmp_path / "direct") == shard_bytes(tmp_path / "spread") != []


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    assert (
        write_training_order(
            documents(spark, []), str(tmp_path), load_word_bpe()
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_order(documents(spark, []), str(tmp_path), load_word_bpe())


def test_job_writes_all_tokens(spark):
    index = queries.training_order(spark, get_sample_dir()).toPandas()
    assert index.n_tokens.sum() == sum(
        map(len, reference_token_ids(read_sample_documents(), load_word_bpe()))
    )
    assert sorted(index.slot) == sorted(index.sequence_id) == list(range(len(index)))
