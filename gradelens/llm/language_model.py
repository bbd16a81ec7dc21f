"""Score text naturalness with a hidden Markov language model trained on the corpus itself.

Each word in the training texts has its own emission counts, stored in a distributed `Vocabulary`. Reading or writing
that table is expensive, so the early iterations, which only need to differentiate the states, use hashed word classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelens.llm.hidden_markov import (
    WINDOW,
    HmmParameters,
    expected_counts,
    init_parameters,
    log10_likelihoods,
    reestimate,
    smooth_and_normalize,
)
from gradelens.llm.plans import releasing_shuffles, store, materialize_result
from gradelens.llm.token_blocks import (
    WORD_TYPE,
    TokenBlock,
    TokenBlockTable,
    iter_blocks,
    encode,
)
from gradelens.llm.vocabulary import (
    SHARD_SCHEMA,
    Sharding,
    WordCounts,
    Vocabulary,
    merge_word_counts,
    map_blocks_with_counts,
)
from gradelens.plans.groups import union_all

PSEUDO_COUNT = 0.5

# Markov chain counts are not tied to any word, so they are aggregated under a reserved shard ID.
_CHAIN_SHARD_ID = -1
# Blocks are joined with the vocabulary in a few waves, so only one wave's shuffle files are on disk at a time.
_MOST_WAVES, _SHARDS_PER_WAVE = 3, 4


@dataclass(frozen=True)
class TrainingConfig:
    """Baum-Welch training settings. Each iteration is a full pass over the training texts, without truncation.

    The last `word_iterations` estimate per-word emissions; earlier iterations estimate emissions for hashed word
    `classes`. Expected counts are summed as doubles and stored with the given `precision`. `window`, `block_bytes` (of
    text) and `words_in_memory` limit per-task memory and affect the result only through rounding.
    """

    states: int = 16
    iterations: int = 5
    word_iterations: int = 1
    classes: int = 2**14
    window: int = WINDOW
    block_bytes: int = 2**24
    words_in_memory: int = 2**18
    precision: str = "<f4"
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.word_iterations <= self.iterations:
            raise ValueError(
                "at least one iteration, and at most all, must estimate the words' own emissions"
            )


class ChainParameters(NamedTuple):
    """Model parameters whose size is independent of the vocabulary.

    `total` is the smoothed token count, and `state_shares` is each state's fraction of it.
    """

    initial: np.ndarray
    transitions: np.ndarray
    state_shares: np.ndarray
    total: float

    def parameters(self, word_counts: WordCounts) -> HmmParameters:
        """Build the HMM parameters for a subset of the vocabulary.

        Additive smoothing adds PSEUDO_COUNT to every word and to a single out-of-vocabulary token.
        """
        emissions = word_counts.by_state / (self.state_shares * self.total)
        emissions += PSEUDO_COUNT / self.total
        return HmmParameters(self.initial, self.transitions, emissions.T)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: ChainParameters


def train_and_score(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train with Baum-Welch on the documents that are not `held_out`, then score all documents as in `score_texts`.

    The scores include a `held_out` column, with null treated as false. Duplicate rows are counted separately. If the
    training set is empty, every word is out of vocabulary and every score is 0.
    """
    blocks = encode(
        docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"),
        config.block_bytes,
    )
    model = _train_baum_welch(blocks, config)
    return model, _score_blocks(blocks, model)


def score_texts(
    docs: DataFrame, model: LanguageModel, block_bytes: int = TrainingConfig.block_bytes
) -> DataFrame:
    """Return one row per document with its `doc_id` and `score`, the log10 probability of its full text.

    `n_tokens` counts the words plus an end-of-text token, so it is 1 for an empty or null text. `n_known` counts the
    tokens seen in training. `base_score` is the log10 probability under a smoothed unigram model of the `train_tokens`.
    """
    return _score_blocks(encode(docs.select("doc_id", "text"), block_bytes), model)


def _train_baum_welch(blocks: TokenBlockTable, config: TrainingConfig) -> LanguageModel:
    spark = blocks.rows.sparkSession
    window = config.window
    class_params = init_parameters(
        np.full(config.classes, 1 / config.classes), config.states, config.seed
    )
    for _ in range(config.iterations - config.word_iterations):
        class_params = _run_class_em_iteration(blocks, class_params, window)

    n_shards = max(1, math.ceil(blocks.n_entries / config.words_in_memory))
    sharding = Sharding(
        n_shards, config.words_in_memory, config.states, np.dtype(config.precision)
    )

    def count_with_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield _compute_expected_word_counts(
                block,
                class_params,
                sharding,
                window,
                _assign_word_classes(block, class_params),
            )

    def run_word_iterations(iterations: int) -> DataFrame:
        if iterations == 1:
            return _accumulate_counts(
                blocks,
                lambda wave: wave.rows.mapInArrow(count_with_classes, SHARD_SCHEMA),
                sharding,
            )
        prev_model = _build_model(
            materialize_result(
                spark, partial(run_word_iterations, iterations - 1), large_rows=True
            ),
            sharding,
        )
        chain = prev_model.chain

        def count_with_words(
            block: TokenBlock, word_counts: WordCounts
        ) -> pa.RecordBatch:
            return _compute_expected_word_counts(
                block, chain.parameters(word_counts), sharding, window
            )

        return _accumulate_counts(
            blocks,
            lambda wave: map_blocks_with_counts(
                wave, prev_model.vocabulary, count_with_words, SHARD_SCHEMA
            ),
            sharding,
        )

    return _build_model(
        materialize_result(
            spark, partial(run_word_iterations, config.word_iterations), large_rows=True
        ),
        sharding,
    )


def _assign_word_classes(block: TokenBlock, class_params: HmmParameters) -> np.ndarray:
    return (block.words % class_params.emissions.shape[1]).astype(np.int32)


def _run_class_em_iteration(
    blocks: TokenBlockTable, class_params: HmmParameters, window: int
) -> HmmParameters:
    """Run one EM iteration over word classes and return the re-estimated parameters.

    Each task computes expected event counts per state, ordered as: start, transition to each state, emission of each
    class.
    """
    state_cols = [f"state_{state}" for state in range(len(class_params.initial))]

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_counts = np.zeros_like(np.column_stack(class_params))
        for block in iter_blocks(batches):
            train_block = block.without("held_out")
            task_counts += np.column_stack(
                expected_counts(
                    class_params,
                    _assign_word_classes(train_block, class_params)[train_block.codes],
                    train_block.lengths,
                    window,
                )
            )
        nonzero_events = np.flatnonzero(task_counts.any(axis=0))
        yield pa.record_batch(
            {"event": nonzero_events}
            | {name: row[nonzero_events] for name, row in zip(state_cols, task_counts)}
        )

    partial_counts = blocks.rows.mapInArrow(
        count_events,
        ", ".join(["event bigint", *(f"{name} double" for name in state_cols)]),
    )
    with releasing_shuffles(partial_counts.sparkSession):
        events, *sums = (
            partial_counts.groupBy("event").sum(*state_cols).toArrow().columns
        )
    count_matrix = np.zeros_like(np.column_stack(class_params))
    count_matrix[:, events.to_numpy()] = [column.to_numpy() for column in sums]
    counts = HmmParameters(
        count_matrix[:, 0], *np.hsplit(count_matrix[:, 1:], [len(state_cols)])
    )
    return reestimate(counts, smooth_and_normalize(counts.emissions.sum(axis=0)))


def _compute_expected_word_counts(
    block: TokenBlock,
    parameters: HmmParameters,
    sharding: Sharding,
    window: int,
    classes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Return the block's expected counts as shard rows. The chain shard has per-state token, start and transition counts."""
    train_block = block.without("held_out")
    counts = expected_counts(
        parameters, train_block.codes, train_block.lengths, window, classes
    )
    word_counts = WordCounts(
        train_block.words,
        np.bincount(train_block.codes, minlength=len(train_block.words)),
        counts.emissions.T,
    )
    events = np.vstack(
        [counts.emissions.sum(axis=1), counts.initial, counts.transitions]
    )
    chain_counts = WordCounts(
        np.arange(len(events), dtype=WORD_TYPE),
        np.full(len(events), len(train_block.codes)),
        events,
    )
    nonzero_counts = word_counts.take(np.flatnonzero(word_counts.counts))
    return pa.concat_batches(
        [sharding.rows(nonzero_counts), sharding.rows(chain_counts, _CHAIN_SHARD_ID)]
    )


def _split_into_waves(
    blocks: TokenBlockTable, sharding: Sharding
) -> list[TokenBlockTable]:
    return blocks.split(
        min(
            _MOST_WAVES,
            1 + blocks.n_entries // (_SHARDS_PER_WAVE * sharding.words_in_memory),
        )
    )


def _accumulate_counts(
    blocks: TokenBlockTable,
    count_fn: Callable[[TokenBlockTable], DataFrame],
    sharding: Sharding,
) -> DataFrame:
    """Merge each wave's counts into the materialized total of the previous waves, which is then released."""

    def sum_waves(waves: list[TokenBlockTable]) -> DataFrame:
        counts_df = count_fn(waves[-1])
        if len(waves) > 1:
            counts_df = counts_df.unionByName(
                materialize_result(
                    counts_df.sparkSession,
                    partial(sum_waves, waves[:-1]),
                    large_rows=True,
                )
            )
        return merge_word_counts(counts_df, sharding)

    return sum_waves(_split_into_waves(blocks, sharding))


def _build_model(counts_df: DataFrame, sharding: Sharding) -> LanguageModel:
    chain_counts, _ = sharding.unpack(
        counts_df.filter(F.col("shard") == _CHAIN_SHARD_ID).toArrow()
    )
    events = chain_counts.of(np.arange(2 + sharding.states, dtype=WORD_TYPE))
    token_counts, start_counts, *transition_counts = events.by_state.astype(float)
    word_shards = counts_df.filter(F.col("shard") != _CHAIN_SHARD_ID)
    word_bytes = word_shards.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    vocabulary = Vocabulary(
        word_shards, sharding, int(events.counts[0]), word_bytes // WORD_TYPE.itemsize
    )
    state_shares = np.where(
        token_counts > 0, token_counts / max(vocabulary.n_tokens, 1), 1.0
    )
    total = vocabulary.n_tokens + PSEUDO_COUNT * (vocabulary.n_distinct + 1)
    return LanguageModel(
        vocabulary,
        ChainParameters(
            smooth_and_normalize(start_counts),
            smooth_and_normalize(np.array(transition_counts)),
            state_shares,
            total,
        ),
    )


def _score_blocks(blocks: TokenBlockTable, model: LanguageModel) -> DataFrame:
    chain = model.chain
    vocabulary = model.vocabulary
    train_tokens = model.vocabulary.n_tokens

    def score_block(block: TokenBlock, word_counts: WordCounts) -> pa.RecordBatch:
        starts = np.cumsum(block.lengths) - block.lengths
        score_columns = {
            "n_known": np.add.reduceat(
                (word_counts.counts > 0)[block.codes], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), train_tokens),
            "base_score": np.add.reduceat(
                np.log10((word_counts.counts + PSEUDO_COUNT) / chain.total)[
                    block.codes
                ],
                starts,
            ),
            "score": log10_likelihoods(
                chain.parameters(word_counts), block.codes, block.lengths
            ),
        }
        return pa.record_batch(
            dict(zip(block.documents.column_names, block.documents.columns))
            | score_columns
        )

    score_schema = StructType.fromDDL(
        "n_known bigint, train_tokens bigint, base_score double, score double"
    )
    schema = StructType(
        [*blocks.rows.schema["documents"].dataType.elementType, *score_schema]
    )
    waves = _split_into_waves(blocks, vocabulary.sharding)
    return union_all(
        store(map_blocks_with_counts(wave, vocabulary, score_block, schema))
        for wave in waves
    )
