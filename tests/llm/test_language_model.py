from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelens.llm import hidden_markov, queries
from gradelens.llm.documents import in_fold
from gradelens.llm.hidden_markov import (
    HmmParameters,
    expected_counts,
    init_parameters,
    log10_likelihoods,
    reestimate,
)
from gradelens.llm.language_model import TrainingConfig, score_texts, train_and_score
from gradelens.llm.token_blocks import END, hash_words
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_documents,
    add_conflicting_columns,
    words_of,
)
from tests.support.frames import assert_same_rows, get_single_row, to_records

SEQUENCES = [[0, 3], [2], [1, 1, 0, 3, 2], [3, 0, 0]]


def reference_lm_scores(rows) -> list[dict]:
    tokens = [[*words_of(ascii_lower(text)), None] for _, text in rows]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    n_tokens = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": n_tokens,
            "base_score": sum(
                math.log10((counts[token] + 0.5) / (n_tokens + (len(counts) + 1) / 2))
                for token in doc_tokens
            ),
        }
        for (doc_id, _), doc_tokens, is_held_out in zip(rows, tokens, held_out)
    ]


def get_path_parameter_indices(path: np.ndarray, sequence: list[int]) -> tuple:
    """Return a state path's indices into the initial, transition and emission tables."""
    return path[0], (path[:-1], path[1:]), (path, sequence)


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    model = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    likelihoods = []
    counts = HmmParameters(*map(np.zeros_like, model))
    for sequence in SEQUENCES:
        paths = [np.array(path) for path in product(range(3), repeat=len(sequence))]
        path_probs = [
            math.prod(
                table[indices].prod()
                for table, indices in zip(
                    model, get_path_parameter_indices(path, sequence)
                )
            )
            for path in paths
        ]
        likelihoods.append(sum(path_probs))
        for path, prob in zip(paths, path_probs):
            for table, indices in zip(
                counts, get_path_parameter_indices(path, sequence)
            ):
                np.add.at(table, indices, prob / likelihoods[-1])

    symbols = np.concatenate(SEQUENCES)
    lengths = np.array([len(sequence) for sequence in SEQUENCES])
    assert log10_likelihoods(model, symbols, lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    for actual, table in zip(expected_counts(model, symbols, lengths), counts):
        assert actual == pytest.approx(table)


def reference_baum_welch_step(
    model: HmmParameters, sequences
) -> tuple[list[float], HmmParameters]:
    """Return each sequence's log10 likelihood and the expected counts, computed token by token without windowing."""
    likelihoods = []
    counts = HmmParameters(*map(np.zeros_like, model))
    for sequence in sequences:
        emission_probs = model.emissions.T[sequence]
        forward = []
        scales = []
        for step_probs in emission_probs:
            joint = step_probs * (
                forward[-1] @ model.transitions if forward else model.initial
            )
            scales.append(joint.sum())
            forward.append(joint / joint.sum())
        backward = np.ones(len(model.initial))
        for step in reversed(range(len(sequence))):
            counts.emissions[:, sequence[step]] += forward[step] * backward
            if step:
                transition_weights = (
                    model.transitions * emission_probs[step] * backward / scales[step]
                )
                counts.transitions[:] += forward[step - 1][:, None] * transition_weights
                backward = transition_weights.sum(axis=1)
        counts.initial[:] += forward[0] * backward
        likelihoods.append(np.log10(scales).sum())
    return likelihoods, counts


@pytest.mark.parametrize("window", [1, 3, 40, 512])
def test_likelihoods_and_counts_are_independent_of_window_size(window, monkeypatch):
    monkeypatch.setattr("gradelens.llm.hidden_markov._TOKENS_AT_ONCE", 300)
    rng = np.random.default_rng(1)
    lengths = np.array([700, 1, 49, 1203, 16, 17])
    model = HmmParameters(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 50, 3)
    )
    sequences = [rng.integers(50, size=length) for length in lengths]
    likelihoods, counts = reference_baum_welch_step(model, sequences)
    assert log10_likelihoods(
        model, np.concatenate(sequences), lengths, window
    ) == pytest.approx(likelihoods, rel=1e-12)
    for actual, expected in zip(
        expected_counts(model, np.concatenate(sequences), lengths, window), counts
    ):
        assert actual == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("states", [1, 2, 5, 16])
def test_symbols_in_same_class_are_counted_separately(states):
    rng = np.random.default_rng(3)
    lengths = np.array([2500, 1, 300, 40])
    tied_model = init_parameters(np.full(6, 1 / 6), states, seed=0)
    classes = rng.integers(6, size=80)
    sequences = [rng.integers(79, size=length, dtype=np.int32) for length in lengths]
    _, counts = reference_baum_welch_step(
        tied_model._replace(emissions=tied_model.emissions[:, classes]), sequences
    )
    for actual, expected in zip(
        expected_counts(tied_model, np.concatenate(sequences), lengths, 100, classes),
        counts,
    ):
        assert actual == pytest.approx(expected, rel=1e-10)


def reference_train_hmm(
    hashes: np.ndarray, sequences: list[np.ndarray], training: TrainingConfig
) -> HmmParameters:
    """Run Baum-Welch on word classes, then on words. The last emission column is for out-of-vocabulary words."""
    classes = (hashes % training.classes).astype(int)
    model = init_parameters(
        np.full(training.classes, 1 / training.classes), training.states, training.seed
    )
    for _ in range(training.iterations - training.word_iterations):
        _, counts = reference_baum_welch_step(
            model, [classes[sequence] for sequence in sequences]
        )
        class_counts = counts.emissions.sum(axis=0) + 0.1
        model = reestimate(counts, class_counts / class_counts.sum())
    model = model._replace(emissions=model.emissions[:, [*classes, 0]])
    for _ in range(training.word_iterations):
        _, (initial, transitions, emissions) = reference_baum_welch_step(
            model, sequences
        )
        smoothed = (
            initial + 0.1,
            transitions + 0.1,
            emissions + 0.5 * emissions.sum(axis=1, keepdims=True) / emissions.sum(),
        )
        model = HmmParameters(
            *(table / table.sum(axis=-1, keepdims=True) for table in smoothed)
        )
    return model


@pytest.mark.parametrize(
    ("training", "tolerance"),
    [
        (
            TrainingConfig(
                3,
                2,
                word_iterations=2,
                window=4,
                block_bytes=500,
                words_in_memory=8,
                precision="<f8",
            ),
            1e-9,
        ),
        (TrainingConfig(3, 2, classes=7), 1e-6),
    ],
    ids=["words alone, in many small shards", "classes first, in single precision"],
)
def test_distributed_training_matches_reference_baum_welch(spark, training, tolerance):
    rows = [
        (doc_id, generate_text(doc_id, n_words, vocabulary=30))
        for doc_id, n_words in enumerate([0, 5, 90, 400, 33])
    ]
    rows += [
        (5, "words seen once"),
        (6, f"unseen {generate_text(6, 20, vocabulary=30)} words"),
    ]
    model, scores = train_and_score(
        documents(spark, rows).repartition(3), F.col("doc_id") == 6, training
    )
    tokens = [
        hash_words(word.encode() for word in (*words_of(text), END)) for _, text in rows
    ]
    hashes = np.unique(np.concatenate(tokens[:-1]))
    code_by_hash = {word_hash: code for code, word_hash in enumerate(hashes)}
    sequences = [
        np.array(
            [code_by_hash.get(word_hash, len(code_by_hash)) for word_hash in doc_tokens]
        )
        for doc_tokens in tokens
    ]
    expected = reference_train_hmm(hashes, sequences[:-1], training)

    word_counts, shard_offsets = model.vocabulary.sharding.unpack(
        model.vocabulary.rows.toArrow().sort_by("shard")
    )
    assert (
        list(word_counts.words) == list(hashes)
        and np.diff(shard_offsets).max() <= training.words_in_memory
    )
    actual = model.chain.parameters(
        word_counts.of(np.append(hashes, hash_words([b"unseen"])))
    )
    assert all(
        np.allclose(actual_table, expected_table, rtol=tolerance, atol=0)
        for actual_table, expected_table in zip(actual, expected)
    )
    assert list(scores.toPandas().sort_values("doc_id").score) == pytest.approx(
        reference_baum_welch_step(expected, sequences)[0]
    )


def test_long_sequence_is_scored_in_batched_windows():
    frequencies = np.arange(1, 9) / 36
    symbols = np.random.default_rng(2).integers(8, size=500_000)
    unigram_model = init_parameters(frequencies, 16, seed=0)._replace(
        emissions=np.tile(frequencies, (16, 1))
    )
    batches = hidden_markov._iter_window_batches(
        unigram_model, symbols, np.array([500_000]), 512
    )
    assert [batch.lengths.max() for batch in batches] == [512, 512]
    [actual] = log10_likelihoods(unigram_model, symbols, np.array([500_000]))
    assert actual == pytest.approx(np.log10(frequencies[symbols]).sum())


def test_each_iteration_increases_training_likelihood():
    rng = np.random.default_rng(0)
    frequencies = np.full(8, 1 / 8)
    lengths = np.full(40, 100)
    symbols = np.concatenate(
        [rng.integers(4, size=100) + 4 * (i % 2) for i in range(40)]
    )
    model = init_parameters(frequencies, 3, seed=0)
    likelihoods = []
    for _ in range(5):
        likelihoods.append(log10_likelihoods(model, symbols, lengths).sum())
        model = reestimate(expected_counts(model, symbols, lengths), frequencies)
    assert all(before < after for before, after in pairwise(likelihoods))
    assert likelihoods[-1] == pytest.approx(4000 * math.log10(1 / 4), rel=0.02)


def test_edge_case_scores_are_independent_of_partitioning_and_shard_size(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "held_out", "block", "n_tokens"
    )
    results = [
        train_and_score(
            df,
            in_fold(1, 5),
            TrainingConfig(3, 1, words_in_memory=max_words, precision="<f8"),
        )[1]
        for df, max_words in ((docs, 10**6), (docs.repartition(3), 100))
    ]
    assert_same_rows(*results)
    assert_same_rows(
        results[1].drop("score"), reference_lm_scores(make_edge_case_rows())
    )
    assert all(-math.inf < row["score"] < 0 for row in to_records(results[1]))


def test_model_scores_contiguous_languages_above_interleaved(spark):
    rng = random.Random(0)
    languages = [[f"{letter}{i}" for i in range(20)] for letter in "xy"]
    rows = [
        (doc_id, " ".join(rng.choices(languages[doc_id % 2], k=80)))
        for doc_id in range(200)
    ]
    model, _ = train_and_score(
        documents(spark, rows), F.lit(False), TrainingConfig(states=4, iterations=3)
    )
    contiguous = [*languages[0], *languages[1]]
    interleaved = [word for pair in zip(*languages) for word in pair]
    eval_docs = documents(
        spark, [(1, " ".join(contiguous)), (2, " ".join(interleaved))]
    )
    contiguous_row, interleaved_row = (
        score_texts(eval_docs, model).orderBy("doc_id").collect()
    )
    assert contiguous_row.base_score == pytest.approx(interleaved_row.base_score)
    assert contiguous_row.score > interleaved_row.score + 10


def test_scores_corpus_larger_than_training_set_with_replicated_shards(spark):
    training = TrainingConfig(2, 1, words_in_memory=40)
    model, train_scores = train_and_score(
        documents(spark, [(0, generate_text(0, 60, vocabulary=30))]),
        F.lit(False),
        training,
    )
    large_corpus = documents(
        spark, [(doc_id, generate_text(0, 60, vocabulary=30)) for doc_id in range(50)]
    )
    assert model.vocabulary.sharding.shards == 1
    assert list(
        score_texts(large_corpus, model, block_bytes=1).toPandas().score
    ) == pytest.approx([train_scores.first().score] * 50)


def test_handles_empty_training_set(spark):
    training = TrainingConfig(states=2, iterations=1)
    assert train_and_score(documents(spark, []), F.lit(False), training)[1].count() == 0
    row = get_single_row(
        train_and_score(documents(spark, [(1, "two words")]), F.lit(True), training)[1]
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (
        0,
        0,
        pytest.approx(0),
    )
    assert row["score"] == pytest.approx(0)


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(spark):
    scores = queries.language_model_scores(spark, get_sample_dir()).toPandas()
    assert_same_rows(
        scores.drop(columns="score"), reference_lm_scores(read_sample_documents())
    )
    held_out = scores[scores.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9
