from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradelens.llm import queries, tokenizing
from gradelens.llm.bin_slack import pack_bins, solve_subset_sum
from gradelens.llm.packing import ID_TYPE, assemble_sequences, chunk_documents, pack
from gradelens.llm.tokenizing import TokenizerConfig, tokenize, load_word_bpe
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    get_sample_dir,
    read_sample_documents,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, create_df


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(items, capacity):
    selected = solve_subset_sum(sorted(set(items)), Counter(items), capacity)
    sums = (
        sum(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    )
    assert selected <= Counter(items) and sum(selected.elements()) == max(
        total for total in sums if total <= capacity
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**9)))
def test_every_item_is_packed_once_and_no_bin_overflows(histogram):
    packed = Counter()
    for length_counts, n_bins in pack_bins(histogram, 50):
        assert sum(length_counts.elements()) <= 50
        packed.update(
            {length: count * n_bins for length, count in length_counts.items()}
        )
    assert packed == histogram


def test_pack_bins_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(pattern.bins for pattern in pack_bins({3: 200, 2: 400}, 7)) == 200


@pytest.mark.parametrize("memo_bytes", [0, 2**20])
def test_per_word_encoding_matches_reference_token_ids(spark, monkeypatch, memo_bytes):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", memo_bytes)
    result = tokenize(
        documents(spark, make_edge_case_rows()), load_word_bpe(), ID_TYPE
    ).collect()
    assert [
        np.frombuffer(row.token_ids, ID_TYPE).tolist() for row in result
    ] == reference_token_ids(make_edge_case_rows(), load_word_bpe())


def test_byte_level_tokenizer_round_trips_text(spark):
    config = TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    result = tokenize(
        documents(spark, make_edge_case_rows()), config, ID_TYPE
    ).collect()
    ids = [np.frombuffer(row.token_ids, ID_TYPE)[:-1].tolist() for row in result]
    assert config.load().decode_batch(ids, skip_special_tokens=False) == [
        text or "" for _, text in make_edge_case_rows()
    ]


def test_packing_round_trips_edge_case_rows_and_is_independent_of_partitioning(spark):
    chunks_df = chunk_documents(
        add_conflicting_columns(documents(spark, make_edge_case_rows()), "piece"),
        load_word_bpe(),
        121,
    )
    packed_df = pack(add_conflicting_columns(chunks_df, "offset"), 121)
    assert_same_rows(
        packed_df,
        pack(add_conflicting_columns(chunks_df.repartition(3), "offset"), 121),
    )
    recovered = Counter()
    for row in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(row.token_ids, ID_TYPE)
        assert len(ids) <= 121
        recovered.update(zip(row.doc_ids, map(tuple, np.split(ids, row.offsets[1:]))))
    tokenized_docs = zip(
        make_edge_case_rows(),
        reference_token_ids(make_edge_case_rows(), load_word_bpe()),
    )
    expected = [
        (row[0], tuple(ids[start : start + 121]))
        for row, ids in tokenized_docs
        for start in range(0, len(ids), 121)
    ]
    assert recovered == Counter(expected)


def test_packing_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert queries.build_packing_plan(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_df(
                spark,
                "doc_id BIGINT, piece INT, length BIGINT",
                [(1, 0, 0), (2, 0, 9), (3, 0, None)],
            ),
            8,
        )


def test_sequence_packing_job_packs_all_chunks_contiguously_and_near_optimally(spark):
    result = queries.sequence_packing(spark, get_sample_dir()).toPandas()
    rows = read_sample_documents()
    expected = [
        {
            "doc_id": doc_id,
            "piece": chunk_index,
            "start": 4096 * chunk_index,
            "length": len(chunk),
            "ids_crc32": zlib.crc32(chunk),
        }
        for (doc_id, _), ids in zip(rows, reference_token_ids(rows, load_word_bpe()))
        for chunk_index, chunk in enumerate(
            np.split(np.array(ids, ID_TYPE), range(4096, len(ids), 4096))
        )
    ]
    assert_same_rows(result.drop(columns=["sequence_id", "offset"]), expected)
    for _, sequence in result.sort_values("offset").groupby("sequence_id"):
        assert (
            list(sequence.offset) == [0, *sequence.length.cumsum()][:-1]
            and sequence.length.sum() <= 4096
        )
    assert result.sequence_id.nunique() <= math.ceil(result.length.sum() / 4096) + 1
