"""Logistic regression on sparse rows, small enough to fit on the driver.

The rows come from a bounded sample of labelled documents, so their size does not follow the
corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SparseRows:
    """Rows of (feature, value) pairs: row i holds the entries ``starts[i]:starts[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, features: list[np.ndarray], values: list[np.ndarray]) -> SparseRows:
        starts = np.concatenate([[0], np.cumsum([len(x) for x in features], dtype=np.int64)])
        join = lambda parts, kind: np.concatenate([*parts, []]).astype(kind)
        return cls(join(features, np.int32), join(values, np.float32), starts.astype(np.int64))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.features] * self.values, dtype=np.float64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def sum_by_feature(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        spread = np.repeat(row_values, np.diff(self.starts))
        return np.bincount(self.features, spread * self.values, n_features)


def fit_logistic(rows: SparseRows, targets: np.ndarray, n_features: int, penalty: float = 1e-4,
                 steps: int = 150, rate: float = 0.5, prior: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and intercept that fit soft ``targets`` (0 to 1), by full-batch Adam steps.

    Without rows, or with targets all alike, the weights are zero and the intercept is the
    log-odds of the mean target, smoothed by one row of value ``prior``.
    """
    weights = np.zeros(n_features)
    mean = (targets.sum() + prior) / (len(targets) + 1.0)
    bias = float(np.log(mean / (1 - mean)))
    if len(rows) == 0 or np.ptp(targets) == 0:
        return weights, bias
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(rows.dot(weights) + bias) - targets) / len(targets)
        slope = np.append(rows.sum_by_feature(error, n_features) + penalty * weights, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        move = rate / np.sqrt(step) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return weights, bias


def fit_calibration(scores: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds on rows not used for fitting (Platt scaling)."""
    if len(scores) == 0 or np.ptp(targets) == 0:
        return 1.0, 0.0
    high, low = (targets.sum() + 1) / (targets.sum() + 2), 1 / ((1 - targets).sum() + 2)
    soft, beta = np.where(targets > 0.5, high, low), np.array([1.0, 0.0])
    x = np.column_stack([scores, np.ones(len(scores))])
    for _ in range(50):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (p - soft))
        beta = beta - np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-8:
            break
    return float(max(beta[0], 1e-3)), float(beta[1])
