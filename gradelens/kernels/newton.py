"""Newton's method for logistic regression with a ridge (L2) penalty."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np

from gradelens.kernels.fitting import FitCoroutine, AggregationRequest, run_fit

# Maps coefficients of shape (n_models, n_coefficients) to each model's log loss, gradient and Hessian.
DerivativesFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 200
# Convergence is quadratic: after a step this small the remaining error is about its square.
_STEP_TOLERANCE = 1e-5


def minimize_log_loss(
    derivatives_fn: DerivativesFn, n_models: int, n_coefficients: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize log loss plus half the sum of squared weights for a batch of models.

    Each model's first coefficient is the unpenalized intercept. Returns the coefficients and the
    minimized objective values.
    """
    return run_fit(_newton_steps(n_models, n_coefficients), derivatives_fn)


def fit_from_aggregates(
    extract_examples: Callable[[Any], tuple[np.ndarray, ...]], n_features: int
) -> FitCoroutine:
    """Fit one model like `minimize_log_loss`, as a coroutine whose requests can be computed per batch and summed.

    `extract_examples` returns the features, labels and weights of a batch of rows. The result lists the coefficients
    followed by the minimized objective value; it is empty unless both classes are present.
    """
    n_coefficients = n_features + 1

    def aggregate_batch(coefficients: np.ndarray, rows: Any) -> np.ndarray:
        features, labels, weights = extract_examples(rows)
        derivatives = make_derivatives_fn(features, labels, weights)(coefficients)
        return np.concatenate(
            [np.bincount(labels, weights, 2), *derivatives], axis=None
        )

    solver, derivatives = _newton_steps(1, n_coefficients), None
    while True:
        try:
            request = AggregationRequest(
                partial(aggregate_batch, solver.send(derivatives))
            )
        except StopIteration as stop:
            return np.concatenate(stop.value, axis=None).tolist()
        sums = yield request
        if sums is None or not sums[:2].all():
            return []
        derivatives = (
            sums[2:3],
            sums[None, 3 : 3 + n_coefficients],
            sums[3 + n_coefficients :].reshape(1, n_coefficients, n_coefficients),
        )


def make_derivatives_fn(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray | int = 1
) -> DerivativesFn:
    """Build the `DerivativesFn` for a single model on in-memory rows, treating `weights` as frequency weights."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])

    def compute_derivatives(
        coefficients: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margins = design_matrix @ coefficients[0]
        softplus = np.logaddexp(0, margins)
        probabilities = np.exp(margins - softplus)
        loss = (weights * (softplus - labels * margins)).sum()
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
        )
        return (
            loss[None],
            (weights * (probabilities - labels) @ design_matrix)[None],
            hessian[None],
        )

    return compute_derivatives


def _newton_steps(n_models: int, n_coefficients: int) -> FitCoroutine:
    """Run Newton iterations, yielding coefficients and receiving the loss, gradient and Hessian at that point."""
    penalty_mask = np.arange(n_coefficients) > 0
    coefficients, step = np.zeros((2, n_models, n_coefficients))
    best_loss = np.full(n_models, np.inf)
    for iteration in range(_MAX_STEPS):
        loss, gradient, hessian = yield coefficients
        loss = loss + 0.5 * coefficients**2 @ penalty_mask
        gradient = gradient + coefficients * penalty_mask
        newton_step = np.linalg.solve(
            hessian + np.diag(penalty_mask + 1e-12), gradient[..., None]
        )[..., 0]
        if iteration == 0:
            newton_step *= _initial_step_scale(gradient, hessian, newton_step)
        # Backtrack by half a step for models whose loss increased.
        overshot = (loss > best_loss * (1 + 1e-9))[:, None]
        step = np.where(overshot, step / 2, newton_step)
        coefficients = coefficients + np.where(overshot, step, -step)
        best_loss = np.minimum(best_loss, loss)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return coefficients, loss - 0.5 * (gradient * step).sum(axis=1)
    raise ArithmeticError(f"the logistic fit did not converge in {_MAX_STEPS} steps")


def _initial_step_scale(
    gradient: np.ndarray, hessian: np.ndarray, newton_step: np.ndarray
) -> np.ndarray:
    """Return a scale factor for the first step from zero, a least-squares fit that undershoots the optimum.

    Dividing that step by its unexplained variance fraction gives the linear discriminant, which saves about two passes.
    """
    n_rows = 4 * hessian[:, 0, :1]
    explained_fraction = (gradient * newton_step).sum(axis=1, keepdims=True) / n_rows
    return 1 / np.maximum(1 - explained_fraction, 0.4)
