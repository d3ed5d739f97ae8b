"""In-memory logistic regression with an L2 penalty, fitted with the Newton conjugate gradient (Newton-CG) method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

PENALTY = 1.0
# Log odds assigned to a class that is absent from the training data.
_MIN_LOG_ODDS = -12.0
_NEWTON_STEPS, _GRADIENT_STEPS = 30, 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs`` by conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        squared_error = residual @ residual
        if squared_error <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_error * direction
    return solution


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a binary classifier on the rows selected by ``train_mask`` and return its weights and bias."""
    if len(set(labels[train_mask].tolist())) < 2:
        return np.zeros(features.shape[1]), (
            -_MIN_LOG_ODDS if labels[train_mask].any() else _MIN_LOG_ODDS
        )
    # The bias is stored as the last weight and has almost no penalty.
    penalty = np.append(np.full(features.shape[1], PENALTY), 1e-3)

    def forward(weights: np.ndarray) -> np.ndarray:
        return features @ weights[:-1].astype(features.dtype) + weights[-1]

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.append(errors.astype(features.dtype) @ features, errors.sum())

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * forward(weights)) @ train_mask
            + penalty @ weights**2 / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(forward(weights))
        curvature = train_mask * probabilities * (1 - probabilities)
        gradient = backward(train_mask * (probabilities - labels)) + penalty * weights
        return _solve_linear_system(
            lambda vector: backward(curvature * forward(vector)) + penalty * vector,
            -gradient,
        )

    weights = np.zeros(len(penalty))
    prev_loss = compute_loss(weights)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= 1e-3 * prev_loss:
            break
        prev_loss = new_loss
    return weights[:-1], float(weights[-1])
