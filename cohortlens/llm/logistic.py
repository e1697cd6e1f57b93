"""Logistic regression on a bounded table of weighted feature sets."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from cohortlens.llm.batches import lengths_to_offsets

_LBFGS_HISTORY_SIZE = 12


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimise a convex ``objective`` that returns its value and gradient, using L-BFGS (Nocedal, 1980)."""
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= 1e-7 * value:
            break
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def fit_logistic(
    feature_sets: Sequence[Sequence[str]],
    positive_weights: np.ndarray,
    total_weights: np.ndarray,
    ridge: float,
    max_iter: int = 100,
) -> dict[str, float]:
    """Fit an L2-regularised logistic regression and return the coefficient of each feature.

    The coefficients of a feature set sum to its log-odds. Each feature set must be non-empty; ``total_weights`` holds
    its total sample weight and ``positive_weights`` the weight of its positive samples. ``ridge`` must be positive.
    """
    feature_index: dict[str, int] = {}
    column_indices = np.array(
        [
            feature_index.setdefault(name, len(feature_index))
            for features in feature_sets
            for name in features
        ],
        int,
    )
    if not feature_index:
        return {}
    row_lengths = np.array([len(features) for features in feature_sets])
    row_offsets = lengths_to_offsets(row_lengths)[:-1]
    # Diagonal preconditioning, so that rare and common features converge at similar rates.
    scales = 1 / np.sqrt(
        ridge + np.bincount(column_indices, total_weights.repeat(row_lengths)) / 400
    )

    def compute_loss_and_gradient(scaled_coefs: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = scaled_coefs * scales
        logits = np.add.reduceat(coefs[column_indices], row_offsets)
        softplus = np.logaddexp(0, logits)
        residuals = total_weights * np.exp(logits - softplus) - positive_weights
        gradient = (
            np.bincount(column_indices, residuals.repeat(row_lengths)) + ridge * coefs
        )
        return (
            total_weights * softplus - positive_weights * logits
        ).sum() + ridge * coefs @ coefs / 2, gradient * scales

    return dict(
        zip(
            feature_index,
            (
                _minimise(compute_loss_and_gradient, len(feature_index), max_iter)
                * scales
            ).tolist(),
        )
    )
