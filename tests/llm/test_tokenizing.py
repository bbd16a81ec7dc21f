"""Tests that per-word encoding produces the same token IDs as the underlying tokenizer. All texts are synthetic."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa

from gradelens.llm import word_memo
from gradelens.llm.tokenizing import tokenize, load_word_bpe
from gradelens.llm.word_memo import ID_LIST_TYPE, WordCache
from tests.support.frames import create_df, session_settings

FRAGMENTS = [
    *string.punctuation,
    *(
        "Word",
        "word",
        "WORD",
        "I",
        "J",
        "s",
        "ll",
        "'S",
        "'re",
        "7",
        "42",
        "É",
        "ß",
        "Σ",
        "İ",
        "中",
        "😀",
    ),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "endoftext|>"),
    *(
        " ",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
        "\xa0",
        "\u0307",
        "\u030c",
        "\u0338",
    ),
]


def test_matches_tokenizer_on_mixed_case_punctuation_combining_marks_and_special_tokens(
    spark,
):
    rng = random.Random(1)
    config = load_word_bpe()
    id_type = np.dtype("<u4")
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [f"{letter} A{letter}, {letter}b." for letter in map(chr, range(0x500))]
    docs = create_df(
        spark, "doc_id BIGINT, text STRING", list(enumerate(texts))
    ).coalesce(2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        rows = tokenize(docs, config, id_type).orderBy("doc_id").collect()
    expected = [
        [*encoded.ids, config.end_id]
        for encoded in config.load().encode_batch(texts, add_special_tokens=False)
    ]
    assert [np.frombuffer(row.token_ids, id_type).tolist() for row in rows] == expected


def test_batch_without_words_yields_only_end_tokens(spark):
    docs = create_df(
        spark, "doc_id BIGINT, text STRING", [(1, None), (2, ""), (3, " \n")]
    ).coalesce(1)
    assert [
        row.token_ids
        for row in tokenize(docs, load_word_bpe(), np.dtype("<u2")).collect()
    ] == [b"\x01\x00"] * 3


def add_missing_words(cache: WordCache, words: list[str]) -> list[str]:
    """Add uncached words to the cache, using their UTF-8 bytes as token IDs, and return those words."""
    hit_indices, ids = cache.recall(pa.array(words, pa.string()))
    hits = [words[i] for i in hit_indices]
    assert ids.to_pylist() == [list(word.encode()) for word in hits]
    misses = [word for word in words if word not in hits]
    cache.add(
        pa.array(misses, pa.string()),
        pa.array([list(word.encode()) for word in misses], ID_LIST_TYPE),
    )
    return misses


def test_full_cache_accepts_new_words_and_retains_recently_used_ones():
    cache = WordCache(9000)
    common_words = [f"c{i}" for i in range(20)]
    for batch_index in range(60):
        rare_words = [f"{batch_index}é{i}" for i in range(30)]
        misses = add_missing_words(
            cache, rare_words + common_words * (batch_index >= 30)
        )
        assert misses == rare_words + common_words * (batch_index == 30)


def test_cache_handles_hash_collisions_and_skips_oversized_words(monkeypatch):
    monkeypatch.setattr(word_memo, "_hashes", lambda words: np.full(len(words), -7))
    cache, long_word = WordCache(300), "x" * 1000
    assert add_missing_words(cache, ["a", long_word]) == ["a", long_word]
    assert add_missing_words(cache, ["b", "a", long_word]) == ["b", long_word]
