"""Batched forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are concatenated in `symbols`. Sorting them by descending length makes the active sequences at any time step
a prefix, so each step is one matrix product. Probabilities are renormalized every few steps to prevent underflow at
any sequence length.

Very long sequences are split into windows that are processed together. Products of the windows' transfer matrices
propagate the forward and backward vectors across window boundaries, so results match those of the unsplit sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gradelens.llm.words import bounds_of, split_lengths, iter_chunk_slices

WINDOW = 512

_SMOOTHING = 0.1
# Transfer matrices cost more per token than vectors, so sequences of up to this many windows are not split.
_MAX_UNSPLIT_WINDOWS = 16
# Large batches amortize per-step overhead for long windows; the window cap keeps a step over short ones in cache.
_TOKENS_AT_ONCE, _WINDOWS_AT_ONCE = 2**19, 2**9
_TOKENS_PER_COUNT_BATCH = 2**11
_MATRIX_BATCH_SIZE = 128
_STEPS_PER_RESCALING = 8


class HmmParameters(NamedTuple):
    """HMM probabilities, or the expected counts used to estimate them. Rows are indexed by state."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class _WindowBatch(NamedTuple):
    """A batch of windows, each with its `sequence` index, its span in the symbol array and two boundary vectors.

    `entering` is the distribution of the window's first state given all preceding symbols. `following` is proportional
    to the probability of all subsequent symbols, given the first state after the window.
    """

    sequence: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entering: np.ndarray
    following: np.ndarray


class _ForwardStep(NamedTuple):
    """The active windows' symbols (`seen`), forward probabilities (`belief`) and scaling `factors`, if rescaled."""

    seen: np.ndarray
    belief: np.ndarray
    factors: np.ndarray | None


def init_parameters(frequencies: np.ndarray, n_states: int, seed: int) -> HmmParameters:
    """Initialize a model with high self-transition probabilities and emissions randomly perturbed from `frequencies`."""
    noise = np.random.default_rng(seed).lognormal(
        sigma=1.0, size=(n_states, len(frequencies))
    )
    return HmmParameters(
        np.full(n_states, 1 / n_states),
        0.98 * np.eye(n_states) + 0.02 / n_states,
        _normalize_rows(frequencies * noise),
    )


def reestimate(counts: HmmParameters, frequencies: np.ndarray) -> HmmParameters:
    """Estimate probabilities from expected counts (the M-step), smoothed so that no sequence has zero probability."""
    emissions = smooth_and_normalize(counts.emissions, len(frequencies) * frequencies)
    return HmmParameters(
        smooth_and_normalize(counts.initial),
        smooth_and_normalize(counts.transitions),
        emissions,
    )


def smooth_and_normalize(
    counts: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Apply additive smoothing scaled by `weights`, then normalize each row to sum to 1."""
    return _normalize_rows(counts + _SMOOTHING * weights)


def log10_likelihoods(
    model: HmmParameters,
    symbols: np.ndarray,
    lengths: np.ndarray,
    window_size: int = WINDOW,
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    model, beliefs, totals = (
        _to_symbol_major(model),
        _allocate_workspace(model, lengths, window_size),
        np.zeros(len(lengths)),
    )
    for windows in _iter_window_batches(model, symbols, lengths, window_size):
        steps = _forward(
            model, symbols.take(_time_major_indices(windows)), windows, beliefs
        )
        last_rows = bounds_of(_count_active_windows(windows.lengths))[
            windows.lengths - 1
        ] + np.arange(len(windows.lengths))
        log_probs = np.log10(beliefs[last_rows].sum(axis=1))
        for _, _, scale_factors in steps[::_STEPS_PER_RESCALING]:
            log_probs[: len(scale_factors)] -= np.log10(scale_factors[:, 0])
        np.add.at(totals, windows.sequence, log_probs)
    return totals


def expected_counts(
    model: HmmParameters,
    symbols: np.ndarray,
    lengths: np.ndarray,
    window_size: int = WINDOW,
    classes: np.ndarray | None = None,
) -> HmmParameters:
    """Compute expected initial-state, transition and emission counts (the Baum-Welch E-step).

    If `classes` is given, the model emits `classes[symbol]` instead of each symbol, but emissions are counted by symbol.
    """
    model, beliefs, n_states = (
        _to_symbol_major(model),
        _allocate_workspace(model, lengths, window_size),
        len(model.initial),
    )
    observations, n_symbols = (
        (symbols, model.emissions.shape[1])
        if classes is None
        else (classes[symbols], len(classes))
    )
    initial_counts = np.zeros(n_states)
    transition_counts = np.zeros((n_states, n_states))
    emission_counts = np.zeros((n_symbols, n_states))
    for windows in _iter_window_batches(model, observations, lengths, window_size):
        indices = _time_major_indices(windows)
        steps = _forward(model, observations.take(indices), windows, beliefs)
        transition_counts += _backward(model, windows, steps)
        initial_counts += windows.is_first @ steps[0].belief
        _scatter_add_rows(
            emission_counts, symbols.take(indices), beliefs[: len(indices)]
        )
    return HmmParameters(initial_counts, transition_counts, emission_counts.T)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to the given rows of `table` in place.

    `np.add.at` is only fast on flat arrays and its cost is per index, so pairs of floats are viewed as one complex value.
    """
    if table.shape[1] % 2 == 0:
        table = table.view(complex)
        values = values.view(complex)
    width, flat_table = table.shape[1], table.ravel()
    col_indices = np.tile(np.arange(width), _TOKENS_PER_COUNT_BATCH)
    for start in range(0, len(row_indices), _TOKENS_PER_COUNT_BATCH):
        batch = slice(start, start + _TOKENS_PER_COUNT_BATCH)
        flat_indices = (row_indices[batch] * np.intp(width)).repeat(width)
        flat_indices += col_indices[: len(flat_indices)]
        np.add.at(flat_table, flat_indices, values[batch].ravel())


def _to_symbol_major(model: HmmParameters) -> HmmParameters:
    """Return the model with each symbol's emission probabilities contiguous in memory."""
    return model._replace(emissions=np.asfortranarray(model.emissions))


def _allocate_workspace(
    model: HmmParameters, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Allocate one row per token of the largest batch. All batches reuse the buffer to avoid first-touch page faults."""
    return np.empty(
        (
            min(lengths.sum(), _TOKENS_AT_ONCE + _MAX_UNSPLIT_WINDOWS * window_size),
            len(model.initial),
        )
    )


def _iter_window_batches(
    model: HmmParameters, symbols: np.ndarray, lengths: np.ndarray, window_size: int
) -> Iterator[_WindowBatch]:
    """Yield all windows, longest first, in batches that fit in memory."""
    seq_ids, window_ids, sizes = split_lengths(lengths, window_size)
    is_split = (lengths > _MAX_UNSPLIT_WINDOWS * window_size)[seq_ids]
    keep_mask = is_split | (window_ids == 0)
    sizes = np.where(is_split, sizes, lengths[seq_ids])[keep_mask]
    seq_ids = seq_ids[keep_mask]
    is_first = window_ids[keep_mask] == 0
    starts = bounds_of(sizes)[:-1]
    is_last = np.roll(is_first, -1)
    split_indices = np.flatnonzero(is_split[keep_mask])

    entering = np.tile(model.initial, (len(sizes), 1))
    following = np.ones((len(sizes), len(model.initial)))
    transfers = dict(
        zip(
            split_indices,
            _transfer_matrices(
                model, symbols, starts[split_indices], sizes[split_indices]
            ),
        )
    )
    for i in split_indices[~is_first[split_indices]]:
        entering[i] = _normalize_rows(entering[i - 1] @ transfers[i - 1])
    for i in split_indices[~is_last[split_indices]][::-1]:
        following[i] = _normalize_rows(transfers[i + 1] @ following[i + 1])

    order = np.argsort(-sizes, kind="stable")
    fields = (seq_ids, starts, sizes, is_first, is_last, entering, following)
    for batch in iter_chunk_slices(
        np.maximum(sizes[order], _TOKENS_AT_ONCE // _WINDOWS_AT_ONCE), _TOKENS_AT_ONCE
    ):
        yield _WindowBatch(*(field[order[batch]] for field in fields))


def _transfer_matrices(
    model: HmmParameters, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each window's matrix of P(window symbols, next state | first state), up to a scale factor."""
    n_states = len(model.initial)
    order = np.argsort(-lengths, kind="stable")
    matrices = np.empty((len(starts), n_states, n_states))
    for batch_start in range(0, len(order), _MATRIX_BATCH_SIZE):
        batch = order[batch_start : batch_start + _MATRIX_BATCH_SIZE]
        products = np.tile(np.eye(n_states), (len(batch), 1, 1))
        for step, n_active in enumerate(_count_active_windows(lengths[batch])):
            weighted = (
                products[:n_active]
                * model.emissions.T[symbols[starts[batch[:n_active]] + step], None]
            )
            np.matmul(
                weighted.reshape(-1, n_states),
                model.transitions,
                out=products[:n_active].reshape(-1, n_states),
            )
            if step % _STEPS_PER_RESCALING == 0:
                products *= 1 / products.sum(axis=(1, 2), keepdims=True)
        matrices[batch] = products
    return matrices


def _count_active_windows(lengths: np.ndarray) -> list[int]:
    """Return the number of active windows at each time step."""
    return (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()


def _time_major_indices(windows: _WindowBatch) -> np.ndarray:
    """Return the indices of the windows' symbols, ordered by time step and then by window."""
    active_counts = np.array(_count_active_windows(windows.lengths))
    offsets = bounds_of(active_counts)
    window_indices = np.arange(offsets[-1]) - offsets[:-1].repeat(active_counts)
    return windows.starts.take(window_indices) + np.arange(len(active_counts)).repeat(
        active_counts
    )


def _forward(
    model: HmmParameters,
    symbols: np.ndarray,
    windows: _WindowBatch,
    beliefs: np.ndarray,
) -> list[_ForwardStep]:
    """Fill `beliefs` with scaled forward probabilities. `symbols` must be ordered by `_time_major_indices`."""
    steps = []
    offset = 0
    predicted = windows.entering
    emissions = model.emissions.T
    symbols = symbols.astype(np.intp)
    ones = np.ones((len(model.initial), 1))
    for step, n_active in enumerate(_count_active_windows(windows.lengths)):
        observed = symbols[offset : offset + n_active]
        belief = beliefs[offset : offset + n_active]
        scale_factors = None
        # Use mode="clip" because `take` buffers its output in the default mode.
        emissions.take(observed, axis=0, out=belief, mode="clip")
        belief *= predicted[:n_active]
        if step % _STEPS_PER_RESCALING == 0:
            scale_factors = 1 / belief.dot(ones)
            belief *= scale_factors
        predicted = belief.dot(model.transitions)
        offset = offset + n_active
        steps.append(_ForwardStep(observed, belief, scale_factors))
    return steps


def _backward(
    model: HmmParameters, windows: _WindowBatch, steps: list[_ForwardStep]
) -> np.ndarray:
    """Convert the forward probabilities to state posteriors in place and return the expected transition counts."""
    pair_sums = np.zeros_like(model.transitions)
    weighted_beta = np.empty((0, len(model.initial)))
    emissions = model.emissions.T
    transitions_t = model.transitions.T.copy()
    for observed, belief, scale_factors in reversed(steps):
        n_continuing = len(weighted_beta)
        pair_sums += belief[:n_continuing].T.dot(weighted_beta)
        if n_continuing < len(observed):
            ending = slice(n_continuing, len(observed))
            following = windows.following[ending]
            following = following / (belief[ending] * following.dot(transitions_t)).sum(
                axis=1, keepdims=True
            )
            pair_sums += (belief[ending].T * ~windows.is_last[ending]).dot(following)
            weighted_beta = np.concatenate([weighted_beta, following])
        beta = weighted_beta.dot(transitions_t)
        belief *= beta
        weighted_beta = emissions.take(observed, axis=0, mode="clip")
        weighted_beta *= beta
        if scale_factors is not None:
            weighted_beta *= scale_factors
    return pair_sums * model.transitions


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
