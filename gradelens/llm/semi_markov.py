"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over given candidate segments.

A line is segmented into labelled entities and single tokens outside any entity. The score of a segmentation is the
sum of its entity scores and the transition scores between adjacent labels. The last label, OUTSIDE_LABEL, has a score
of 0 and a self-transition score of 0. A line implicitly starts after an outside token and ends with one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE_LABEL = -1

_LEARNING_RATE = 0.4
_ADAGRAD_INITIAL_ACCUMULATOR = 0.3


class SemiMarkovCRF(NamedTuple):
    """Model parameters: `weights[hashed feature, entity label]` and `transitions[from label, to label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, n_labels: int) -> SemiMarkovCRF:
        return cls(
            np.zeros((n_features, n_labels), np.float32),
            np.zeros((n_labels + 1, n_labels + 1), np.float32),
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score matrix with one row per segment and one column per entity label."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def least_scores(self) -> np.ndarray:
        """Return the per-label score an entity must exceed to beat OUTSIDE_LABEL, given best-case adjacent labels."""
        max_incoming = (self.transitions - self.transitions[:, [OUTSIDE_LABEL]]).max(
            axis=0
        )
        max_outgoing = (self.transitions - self.transitions[[OUTSIDE_LABEL]]).max(
            axis=1
        )
        return -(max_incoming + max_outgoing)[:OUTSIDE_LABEL]


class Entity(NamedTuple):
    first: int
    stop: int
    label: int
    score: float


class TrainingBatch(NamedTuple):
    """Labelled lines: each token's `line`, and each segment's span, `features` and gold label (or OUTSIDE_LABEL)."""

    line: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    features: np.ndarray
    labels: np.ndarray


def viterbi_decode(
    candidates: Sequence[Entity], transitions: Sequence[Sequence[float]]
) -> list[Entity]:
    """Return the entities in the highest-scoring segmentation of one line, visiting only candidate boundaries."""
    candidates_by_start = defaultdict(list)
    paths_by_stop = defaultdict(list)
    for entity in candidates:
        candidates_by_start[entity.first].append(entity)

    def extend_best_path(paths: list[tuple], label: int) -> tuple[float, tuple | None]:
        return max(
            (
                (score + transitions[prev][label], backptr)
                for score, prev, backptr in paths
            ),
            key=lambda x: x[0],
        )

    # A path is a tuple of (score, last label, linked list of entities).
    outside_path = 0.0, OUTSIDE_LABEL, None
    for position in sorted(
        {*candidates_by_start, *(entity.stop for entity in candidates)}
    ):
        paths = [outside_path, *paths_by_stop.pop(position, [])]
        for entity in candidates_by_start[position]:
            score, backptr = extend_best_path(paths, entity.label)
            paths_by_stop[entity.stop].append(
                (score + entity.score, entity.label, (entity, backptr))
            )
        score, backptr = extend_best_path(paths, OUTSIDE_LABEL)
        outside_path = score, OUTSIDE_LABEL, backptr

    entities, backptr = [], outside_path[2]
    while backptr:
        entity, backptr = backptr
        entities.append(entity)
    return entities[::-1]


def compute_marginals(
    line_ids: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (segment, label) pair and the expected count of each transition.

    Runs forward-backward in log space, vectorized across lines by token position. At each token, `alpha_prev` and
    `alpha_next` sum over all prefixes, indexed by the previous and the next label respectively. `beta_prev` and
    `beta_next` do the same for suffixes.
    """
    tokens = np.arange(len(line_ids))
    pos = tokens - np.searchsorted(line_ids, line_ids)
    eol = np.searchsorted(line_ids, line_ids, side="right") - 1
    alpha_prev, alpha_next, beta_next, beta_prev = np.full(
        (4, len(line_ids), len(transitions)), -np.inf
    )
    steps = [
        (tokens[pos == step], np.flatnonzero(pos[first] == step))
        for step in range(pos.max() + 1)
    ]
    for step, (t, seg) in enumerate(steps):
        alpha_prev[t, OUTSIDE_LABEL] = alpha_next[t - 1, OUTSIDE_LABEL] if step else 0
        alpha_next[t] = _logsumexp(alpha_prev[t, :, None] + transitions, axis=1)
        path_scores = alpha_next[first[seg], :OUTSIDE_LABEL] + scores[seg]
        alpha_prev[stop[seg], :OUTSIDE_LABEL] = np.logaddexp(
            alpha_prev[stop[seg], :OUTSIDE_LABEL], path_scores
        )
    for t, seg in reversed(steps):
        beta_next[t, OUTSIDE_LABEL] = np.where(
            t == eol[t], 0, beta_prev[np.minimum(t + 1, eol[t]), OUTSIDE_LABEL]
        )
        starts, offsets = np.unique(first[seg], return_index=True)
        beta_next[starts, :OUTSIDE_LABEL] = np.logaddexp.reduceat(
            scores[seg] + beta_prev[stop[seg], :OUTSIDE_LABEL], offsets
        )
        beta_prev[t] = _logsumexp(beta_next[t, None, :] + transitions, axis=2)

    log_z = alpha_next[eol, OUTSIDE_LABEL, None]
    marginals = np.exp(
        (alpha_next - log_z)[first, :OUTSIDE_LABEL]
        + scores
        + beta_prev[stop, :OUTSIDE_LABEL]
    )
    return marginals, np.exp(
        (alpha_prev - log_z)[:, :, None] + transitions + beta_next[:, None, :]
    ).sum(axis=0)


def train_crf(
    model: SemiMarkovCRF, batches: Sequence[TrainingBatch], epochs: int
) -> SemiMarkovCRF:
    """Return a copy of the model trained with AdaGrad to maximize the conditional log-likelihood of the batches."""
    model = SemiMarkovCRF(*(param.copy() for param in model))
    accumulators = SemiMarkovCRF(
        *(np.full_like(param, _ADAGRAD_INITIAL_ACCUMULATOR) for param in model)
    )
    for batch in [*batches] * epochs:
        active_features, gradients = _compute_gradient(model, batch)
        for param, accumulator, rows, gradient in zip(
            model, accumulators, (active_features, slice(None)), gradients
        ):
            accumulator[rows] += gradient**2
            param[rows] += _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return model


def _compute_gradient(
    model: SemiMarkovCRF, batch: TrainingBatch
) -> tuple[np.ndarray, SemiMarkovCRF]:
    """Return the active feature ids and the gradient (observed minus expected counts) for them and the transitions."""
    line_ids, first, stop, features, labels = batch
    marginals, expected_transitions = compute_marginals(
        line_ids, first, stop, model.scores(features), model.transitions
    )
    gold = np.flatnonzero(labels != OUTSIDE_LABEL)
    residuals = -marginals
    residuals[gold, labels[gold]] += 1
    active_features, codes = np.unique(features, return_inverse=True)
    weight_grads = [
        np.bincount(codes.ravel(), np.tile(col, len(features)), len(active_features))
        for col in residuals.T
    ]

    (prev_labels, next_labels), transition_grads = (
        np.full((2, len(line_ids)), OUTSIDE_LABEL),
        -expected_transitions,
    )
    prev_labels[stop[gold]] = next_labels[first[gold]] = labels[gold]
    np.add.at(transition_grads, (prev_labels, next_labels), 1)
    transition_grads[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    return active_features, SemiMarkovCRF(
        np.column_stack(weight_grads), transition_grads
    )


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    max_value = log_values.max(axis=axis, keepdims=True)
    return np.log(np.exp(log_values - max_value).sum(axis=axis)) + max_value.squeeze(
        axis
    )
