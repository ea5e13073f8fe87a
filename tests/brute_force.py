"""Brute-force reference implementations used to verify the distributed operators."""

import math
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Return the fraction of positive-negative pairs that are ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the mean precision, using each positive example's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
            or [0]
        )
    )


def mean_ranks(values: Sequence[float]) -> np.ndarray:
    values = np.asarray(values)
    return np.array(
        [np.sum(values < value) + (np.sum(values == value) + 1) / 2 for value in values]
    )


def fit_isotonic_regression(scores: Sequence[float], labels: Sequence[int]) -> Callable:
    """Fit a non-decreasing least-squares function using the max-min formula over all intervals of distinct scores."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_counts = np.concatenate([[0], np.cumsum(np.bincount(knot_indices))])
    cum_sums = np.concatenate(
        [[0], np.cumsum(np.bincount(knot_indices, weights=labels))]
    )
    fitted = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (cum_sums[start + 1 :] - cum_sums[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return lambda values: np.interp(values, knots, fitted)


def shapley_values(
    value_fn: Callable[[frozenset], float], num_players: int
) -> list[float]:
    """Return each player's weighted marginal contribution over all coalitions of the other players."""
    values = [0.0] * num_players
    for player in range(num_players):
        others = [other for other in range(num_players) if other != player]
        for size in range(num_players):
            for coalition in map(frozenset, combinations(others, size)):
                contribution = value_fn(coalition | {player}) - value_fn(coalition)
                values[player] += contribution / (
                    num_players * math.comb(num_players - 1, size)
                )
    return values


def student_t_two_sided(t: float, dof: float) -> float:
    """Return the two-sided p-value: twice the tail area beyond ``t``, integrated numerically over 1 / x."""
    steps = 400_000
    x = abs(t) / ((np.arange(steps) + 0.5) / steps)
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    density = np.exp(log_norm - (dof + 1) / 2 * np.log1p(x * x / dof))
    return float(2 * np.mean(density * x * x / abs(t)))


def fit_ridge_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the coefficients that minimise mean log loss plus half the L2 penalty term, using Newton's method."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [l2_penalty] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + ridge @ weights
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights[1:]
