"""Brute-force reference implementations, intended for a few hundred in-memory rows."""

from fractions import Fraction
from functools import cache

import numpy as np


@cache
def digamma(n: int) -> float:
    return sum(1 / i for i in range(1, n)) - np.euler_gamma


def mutual_information(values: list, labels: list) -> float:
    """Compute the k-NN estimate from all pairwise distances. Exact for integers and fractions."""
    rows = [
        (value, label)
        for value, label in zip(values, labels)
        if labels.count(label) > 1
    ]
    total = 0.0
    for value, label in rows:
        distances = sorted(
            abs(value - other) for other, other_label in rows if other_label == label
        )
        k = min(3, len(distances) - 1)
        n_within_radius = sum(abs(value - other) < distances[k] for other, _ in rows)
        total += digamma(k) - digamma(len(distances)) - digamma(n_within_radius)
    return max(0.0, digamma(len(rows)) + total / len(rows))


def mean_mutual_information(
    values: np.ndarray, labels: np.ndarray, n_draws: int = 4
) -> float:
    """Average the mutual information estimate over several draws of tie-breaking jitter."""
    jittered = values + np.random.default_rng(0).normal(
        scale=1e-8, size=(n_draws, len(values))
    )
    return np.mean(
        [mutual_information(draw, labels.tolist()) for draw in jittered.tolist()]
    )


def naive_bayes_log_odds(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    scores = []
    for label in (0, 1):
        mean = x[y == label].mean(axis=0)
        variance = x[y == label].var(axis=0) + 1e-9 * x.var(axis=0).max()
        deviance = np.log(2 * np.pi * variance) + (x_test - mean) ** 2 / variance
        scores.append(np.log(np.mean(y == label)) - deviance.sum(axis=1) / 2)
    return scores[1] - scores[0]


def split_impurities(x: np.ndarray, y: np.ndarray) -> list[tuple[Fraction, int, float]]:
    """Return the weighted Gini impurity, column and threshold of every candidate split."""
    splits = []
    for column, values in enumerate(x.T):
        distinct = np.unique(values)
        for lower, upper in zip(distinct, distinct[1:]):
            if upper - lower > 1e-7:
                splits.append(
                    (gini_impurity(y, values <= lower), column, (lower + upper) / 2)
                )
    return splits


def gini_impurity(y: np.ndarray, left_mask: np.ndarray) -> Fraction:
    child_counts = [
        (int(y[mask].sum()), int(mask.sum())) for mask in (left_mask, ~left_mask)
    ]
    return sum(
        Fraction(2 * positives * (size - positives), size * len(y))
        for positives, size in child_counts
    )


def tree(
    x: np.ndarray, y: np.ndarray, depth: int = 2, node_id: int = 1
) -> dict[int, tuple]:
    """Fit a decision tree and return (column, threshold, rows, positives, label) by node ID."""
    node_stats = (len(y), int(y.sum()), int(2 * y.sum() > len(y)))
    splits = split_impurities(x, y) if depth and 0 < y.sum() < len(y) else []
    if not splits:
        return {node_id: (None, None, *node_stats)}
    _, column, threshold = min(splits)
    left_mask = x[:, column] <= threshold
    return {
        node_id: (column, threshold, *node_stats),
        **tree(x[left_mask], y[left_mask], depth - 1, 2 * node_id),
        **tree(x[~left_mask], y[~left_mask], depth - 1, 2 * node_id + 1),
    }


def predict_tree(nodes: dict[int, tuple], x_test: np.ndarray) -> np.ndarray:
    def predict_row(row: np.ndarray, node_id: int = 1) -> int:
        column, threshold, *_, prediction = nodes[node_id]
        return (
            prediction
            if column is None
            else predict_row(row, 2 * node_id + (row[column] > threshold))
        )

    return np.array([predict_row(row) for row in x_test])


def svm_objective(x: np.ndarray, y: np.ndarray, weights, cost: float = 1.0) -> float:
    margins = (2 * y - 1) * (with_intercept(x) @ weights)
    return np.sum(np.square(weights[1:])) / 2 + cost * np.maximum(0, 1 - margins).sum()


def svm_lower_bound(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> float:
    """Bound the primal objective from below, using a dual-feasible point from a barrier method."""
    signs = 2.0 * y - 1
    signed_x = (x - x.mean(axis=0)) * signs[:, None]
    class_sizes = np.where(y == 1, y.sum(), len(y) - y.sum())
    alpha = cost * class_sizes.min() / class_sizes / 2
    for barrier in cost * np.geomspace(1, 1e-9, 120):
        gradient = (
            signed_x @ (alpha @ signed_x)
            - 1
            - barrier / alpha
            + barrier / (cost - alpha)
        )
        hessian = signed_x @ signed_x.T + np.diag(
            barrier / alpha**2 + barrier / (cost - alpha) ** 2
        )
        newton_step, correction = np.linalg.solve(
            hessian, np.column_stack([-gradient, signs])
        ).T
        step = newton_step - correction * (signs @ newton_step) / (signs @ correction)
        overshoot = np.maximum(-step / alpha, step / (cost - alpha)).max()
        alpha = alpha + step / max(1, overshoot / 0.9)
    alpha_sums = np.bincount(y, alpha)
    alpha = alpha * alpha_sums.min() / alpha_sums[y]
    assert abs(alpha @ signs) < 1e-6 and 0 <= alpha.min() and alpha.max() <= cost
    return alpha.sum() - np.sum((alpha @ signed_x) ** 2) / 2


def with_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def standardize(x: np.ndarray, x_train: np.ndarray) -> np.ndarray:
    std = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    return (x - x_train.mean(axis=0)) / std


def predict_probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(weights[0] + x @ weights[1:], -700)))


def log_loss_gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    residuals = predict_probabilities(x, weights) - y
    return np.append(residuals.sum(), residuals @ x)


def descent(
    x: np.ndarray,
    y: np.ndarray,
    learning_rate: float = 0.1,
    growth: float = 0.75,
    limit: int = 5001,
    shortest: float = 1e-7,
) -> tuple[np.ndarray, int]:
    """Run gradient descent and return the final weights and the number of iterations."""
    weights = np.zeros(x.shape[1] + 1)
    for iteration in range(1, limit + 1):
        step = (
            learning_rate
            * (log_loss_gradient(x, y, weights) - growth * weights)
            / len(y)
        )
        weights = weights - step
        if step @ step < shortest**2:
            return weights, iteration
    return weights, limit


def metrics(y_true: np.ndarray, y_pred: np.ndarray) -> tuple:
    """Return tn, fp, fn, tp, accuracy and F1."""
    tn, fp, fn, tp = np.bincount(2 * y_true + y_pred, minlength=4).tolist()
    return tn, fp, fn, tp, (tn + tp) / len(y_true), 2 * tp / max(2 * tp + fp + fn, 1)
