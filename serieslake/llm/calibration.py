"""Calibrate probabilities and decision thresholds from labelled examples."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Fit weighted logistic regression coefficients. The L2 penalty `ridge` keeps them finite."""
    coefficients = np.zeros(features.shape[1])
    penalty = ridge * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold in [0, 1] with the lowest error cost, where a false positive costs 1."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    # Raising the threshold past a score adds false negatives and removes false positives.
    cost_deltas = np.bincount(
        inverse, np.where(labels, false_negative_cost, -1.0), len(unique_scores)
    )
    best_idx = int(np.argmin(np.concatenate([[0], np.cumsum(cost_deltas)])))
    return float(
        np.concatenate([[0], unique_scores, [1]])[best_idx : best_idx + 2].mean()
    )
