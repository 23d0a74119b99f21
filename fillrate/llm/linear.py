"""Lightweight convex solvers for fitting classifiers on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LinearMap = Callable[[np.ndarray], np.ndarray]

_NEWTON_STEPS = 25
_CONJUGATE_GRADIENT_STEPS = 40
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_svm(
    matvec: LinearMap, rmatvec: LinearMap, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear support vector machine with squared hinge loss and return its weights.

    Minimises ``|w|^2 + sum(cost * max(0, 1 - sign * margin)^2)`` with a truncated Newton method.
    The feature matrix ``X`` is accessed only through ``matvec`` (``X @ v``) and ``rmatvec``
    (``X.T @ v``), so it may be sparse or factored.
    """
    weights, margins = np.zeros_like(rmatvec(costs)), np.zeros(len(signs))

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - signs * margins, 0) ** 2

    for _ in range(_NEWTON_STEPS):
        active_costs = costs * (signs * margins < 1)
        gradient = weights + rmatvec(active_costs * (margins - signs))
        step = _solve_conjugate_gradient(
            lambda vector: vector + rmatvec(active_costs * matvec(vector)), -gradient
        )
        margin_step, prev_loss = matvec(step), loss(weights, margins)
        candidates = (
            (weights + step / 2**n, margins + margin_step / 2**n) for n in range(12)
        )
        weights, margins = min(candidates, key=lambda candidate: loss(*candidate))
        if prev_loss - loss(weights, margins) <= _TOLERANCE * prev_loss:
            break
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.5
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on a few dense features and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + penalty * weights
        hessian = (
            features.T
            * np.maximum(probabilities * (1 - probabilities), 1e-4)
            @ features
        )
        weights -= np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
    return weights


def _solve_conjugate_gradient(matvec: LinearMap, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = rhs @ rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if error <= _TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ residual, error
        direction = residual + error / prev_error * direction
    return solution
