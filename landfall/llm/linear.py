"""Newton's method for linear classifiers with a few hundred features. Labels are 0 or 1."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a support vector machine with squared hinge loss and return its weights and bias.

    Each step solves a least-squares problem over the rows inside the margin, until that active set
    is stable (Chapelle, "Training a support vector machine in the primal", Neural Computation,
    2007).
    """
    x = _add_intercept(features)
    signs = 2.0 * labels - 1

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - signs * (x @ weights), 0) ** 2

    weights = np.zeros(x.shape[1])
    for _ in range(_MAX_ITERATIONS):
        active = signs * (x @ weights) < 1
        support = x[active]
        weighted = support.T * costs[active]
        target = np.linalg.solve(
            np.eye(len(weights)) + weighted @ support, weighted @ signs[active]
        )
        if np.allclose(target, weights):
            break
        weights = min(
            (weights + (target - weights) / 2**k for k in range(6)), key=objective
        )
    return weights[:-1], weights[-1]


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with a standard normal prior and return its weights and bias."""
    x = _add_intercept(features)
    weights = np.zeros(x.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(x @ weights)
        hessian = np.eye(len(weights)) + (x.T * costs * probs * (1 - probs)) @ x
        weights -= np.linalg.solve(hessian, weights + x.T @ (costs * (probs - labels)))
    return weights[:-1], weights[-1]
