"""Encode text as token ids with a pretrained tokenizer."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from gradelens.llm.word_memo import ID_LIST_TYPE, WordCache
from gradelens.llm.words import (
    Words,
    bounds_of,
    split_lengths,
    pack_arrays,
    split_words,
    rebatch_by_text_size,
)

_MEMO_BYTES = 64 * 2**20
_WORDS_PER_CALL = 500
_SEPARATOR = "~"
_BYTE_LEVEL_SPACE = "Ġ"
# Latin-1 letters. None is a combining character, and their lowercase mappings do not depend on context.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a `tokenizers` file and the end-of-document token id.

    Set `by_word` for a byte-level tokenizer that drops whitespace and passes each run of letters to its model in
    lowercase, so that a text's ids are the concatenation of its words' ids. Each worker then encodes a word once and
    caches the result, regardless of case and trailing punctuation, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def narrowest_type(self) -> np.dtype:
        """Return little-endian uint16 if every token id fits in it, otherwise little-endian uint32."""
        return np.dtype(
            "<u2"
            if max(self.end_id, *self.load().get_vocab().values()) < 2**16
            else "<u4"
        )


def load_word_bpe(folder: str | None = None) -> TokenizerConfig:
    """Return the config for the 49,408-token BPE with end-of-word markers in `folder` (default: $TOKENIZER_DIR)."""
    return TokenizerConfig(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        by_word=True,
    )


def tokenize(
    docs_df: DataFrame,
    encoding: TokenizerConfig,
    id_type: np.dtype,
    piece_length: int | None = None,
) -> DataFrame:
    """Tokenize documents into rows of `doc_id`, `piece` and `token_ids` (the raw bytes of an `id_type` array).

    Each document produces one row, piece 0, unless `piece_length` is set to split its ids into pieces of that length.
    An empty or null text produces only the end-of-document id.
    """
    # Workers keep their copy of a broadcast variable between tasks, so the word cache is reused across tasks.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        (encoding.load(), WordCache(_MEMO_BYTES))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, cache = broadcast_state.value
        for chunk in rebatch_by_text_size(batches):
            texts = chunk["text"].fill_null("")
            ids = (
                _encode_by_word(tokenizer, cache, texts)
                if encoding.by_word
                else _encode(tokenizer, texts.to_pylist())
            )
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(
                ids.values.to_numpy().astype(id_type), offsets[1:], encoding.end_id
            )
            row_indices, pieces, lengths = split_lengths(
                np.diff(offsets) + 1, piece_length or len(ids_with_eos)
            )
            token_ids = pack_arrays(ids_with_eos, bounds_of(lengths))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": pieces,
                    "token_ids": token_ids,
                }
            )

    text_df = docs_df.select("doc_id", "text")
    return text_df.mapInArrow(
        encode_batches,
        StructType([text_df.schema[0]])
        .add("piece", "integer")
        .add("token_ids", "binary"),
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array([_ids(tokenizer, text) for text in texts], ID_LIST_TYPE)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _encode_by_word(
    tokenizer: Tokenizer, cache: WordCache, texts: pa.Array
) -> pa.ListArray:
    words = split_words(texts)
    parts = split_words(_normalize_words(words.distinct))
    return _concat_word_ids(
        _concat_word_ids(_encode_with_cache(tokenizer, cache, parts.distinct), parts),
        words,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off their trailing punctuation, leaving other words unchanged.

    For example, `Word,` becomes `word ,`, so that all variants of a word share cache entries.
    """
    stripped = pc.ascii_rtrim(words, string.punctuation)
    normalized = pc.binary_join_element_wise(
        pc.utf8_lower(stripped), pc.utf8_ltrim(words, _LETTERS), " "
    )
    return pc.if_else(_is_alphabetic(stripped), normalized, words)


def _is_alphabetic(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$")


def _build_letters_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Wrap the same model for normalized alphabetic words, skipping the costly normalization and regex splitting."""
    letters_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [byte_level, pre_tokenizers.CharDelimiterSplit(_BYTE_LEVEL_SPACE)]
    )
    return letters_tokenizer


def _concat_word_ids(ids: pa.ListArray, words: Words) -> pa.ListArray:
    """Build each text's token ids by concatenating those of its words. `ids` has one entry per distinct word."""
    ordered_ids = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(words.bounds), ordered_ids.values
    )


def _encode_with_cache(
    tokenizer: Tokenizer, cache: WordCache, words: pa.Array
) -> pa.ListArray:
    """Return the token ids of each word, encoding only the cache misses and adding them to `cache`."""
    hits, cached_ids = cache.recall(words)
    result_indices = np.full(len(words), -1)
    result_indices[hits] = np.arange(len(hits))

    misses = np.flatnonzero(result_indices < 0)
    all_ids = [cached_ids]
    is_alpha = _is_alphabetic(words.take(misses)).to_numpy(zero_copy_only=False)
    for encoder, indices in (
        (_build_letters_tokenizer(tokenizer), misses[is_alpha]),
        (tokenizer, misses[~is_alpha]),
    ):
        if len(indices):
            result_indices[indices] = sum(map(len, all_ids)) + np.arange(len(indices))
            new_words = words.take(indices)
            batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
            all_ids.append(
                pa.concat_arrays(
                    [_encode_word_batch(encoder, batch) for batch in batches]
                )
            )
            cache.add(new_words, all_ids[-1])
    return pa.concat_arrays(all_ids).take(result_indices)


def _encode_word_batch(tokenizer: Tokenizer, words: tuple[str, ...]) -> pa.ListArray:
    """Encode words in a single tokenizer call by appending a separator to each.

    Falls back to one call per word if the separator is not a single token or a word's ids contain the separator id.
    """
    ids = _ids(tokenizer, f" {_SEPARATOR} ".join([*words, ""]))
    separator_ids = _ids(tokenizer, _SEPARATOR)
    separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(separator_positions) != len(words):
        return _encode(tokenizer, list(words))
    offsets = np.concatenate([[0], separator_positions - np.arange(len(words))]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))
