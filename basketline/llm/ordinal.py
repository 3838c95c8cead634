"""Cumulative-link (proportional odds) regression on sparse features.

A row with score s = x @ w exceeds grade k with probability sigmoid(s - threshold[k]). The weights
are shared across grades, and the thresholds are increasing.
"""

from __future__ import annotations

import warnings
from typing import NamedTuple

import numpy as np

MAX_STEPS = 20_000
TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative weights and the thresholds that maximize the penalized likelihood.

    ``grades`` must be consecutive integers starting at 0. Uses accelerated projected gradient
    descent with diagonal preconditioning, backtracking line search and restarts. Warns if the
    optimization does not converge.
    """
    n_rows, n_weights = features.shape
    counts = np.bincount(grades)
    if len(counts) < 2:
        return np.zeros(n_weights), np.zeros(0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weights]
        cutpoints = np.r_[-np.inf, params[n_weights:], np.inf]
        scores = features.times(weights)
        upper = _sigmoid(cutpoints[grades + 1] - scores)
        lower = _sigmoid(cutpoints[grades] - scores)
        likelihood = upper - lower
        if likelihood.min() <= 0:
            return np.inf, params
        d_upper = upper * (1 - upper) / likelihood
        d_lower = lower * (1 - lower) / likelihood
        weight_grad = features.column_sums(d_upper - d_lower) + lasso + ridge * weights
        cutpoint_grad = (
            np.bincount(grades, d_lower)[1:] - np.bincount(grades, d_upper)[:-1]
        )
        penalty = lasso * weights.sum() + ridge * weights @ weights / 2
        return penalty - np.log(likelihood).sum(), np.r_[weight_grad, cutpoint_grad]

    cum_counts = np.cumsum(counts)[:-1]
    initial_params = np.r_[
        np.zeros(n_weights), np.log(cum_counts / (n_rows - cum_counts))
    ]
    squared_norms = np.bincount(features.columns, features.values**2, n_weights)
    curvature = np.r_[squared_norms + ridge, np.minimum(counts[1:], counts[:-1])]
    lower_bounds = np.r_[np.zeros(n_weights), np.full(len(cum_counts), -np.inf)]
    solution = _minimize(objective, initial_params, curvature, lower_bounds)
    return solution[:n_weights], solution[n_weights:]


def _minimize(
    objective, params: np.ndarray, curvature: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    lookahead = params
    loss = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        lookahead_loss, gradient = objective(lookahead)
        new_loss = np.inf
        while np.isfinite(lookahead_loss):
            delta = (
                np.maximum(lookahead - step_size * gradient / curvature, lower_bounds)
                - lookahead
            )
            new_loss = objective(lookahead + delta)[0]
            predicted_change = gradient @ delta + curvature @ delta**2 / (2 * step_size)
            if new_loss <= lookahead_loss + predicted_change + TOLERANCE:
                break
            step_size /= 2
        if new_loss > loss - TOLERANCE * max(new_loss, 1):
            if momentum_steps == 0:
                return params
            lookahead, momentum_steps = params, 0
            continue
        prev_params = params
        params = lookahead + delta
        loss = new_loss
        momentum_steps = momentum_steps + 1
        step_size = step_size * 1.1
        lookahead = np.maximum(
            params + (params - prev_params) * momentum_steps / (momentum_steps + 3),
            lower_bounds,
        )
    warnings.warn(
        f"The ordinal model did not converge in {MAX_STEPS} steps.", stacklevel=3
    )
    return params
