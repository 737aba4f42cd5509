"""Small linear classifiers, trained on a bounded sample in one process."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(slope, x: np.ndarray, steepest: float, rounds: int) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on weights and an offset.

    `slope` gives the loss's derivative for each row's score.
    """
    step = 1 / (steepest * (np.einsum("ij,ij->", x, x) / len(x) + 1))
    weights = before = np.zeros(x.shape[1] + 1, np.float64)
    for t in range(rounds):
        ahead = weights + t / (t + 3) * (weights - before)
        rate = slope(x @ ahead[:-1].astype(x.dtype) + ahead[-1]) / len(x)
        gradient = np.r_[rate.astype(x.dtype) @ x, rate.sum()] + 1e-4 * np.r_[ahead[:-1], 0]
        before, weights = weights, ahead - step * gradient
    return weights[:-1], weights[-1]


def support_vectors(x: np.ndarray, positive: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss; both classes weigh the same."""
    side = np.where(positive, 1.0, -1.0)
    weight = len(side) / 2 / np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    return _descend(lambda score: -2 * weight * side * np.maximum(0, 1 - side * score), x, 2 * weight.max(), rounds)


def logistic(x: np.ndarray, positive: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression; without rows to learn from, nothing is likely."""
    if not len(x):
        return np.zeros(x.shape[1]), -30.0
    return _descend(lambda score: sigmoid(score) - positive, x, 0.25, rounds)
