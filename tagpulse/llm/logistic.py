"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, target: np.ndarray, penalty: float = 1e-3, intercept: bool = True) -> np.ndarray:
    """Weights, the intercept last, that minimise the mean log loss plus ``penalty`` times the squared weights.

    Targets are probabilities from 0 to 1. Without rows, all weights are 0. Newton steps, halved where they
    overshoot, are taken until the loss stops falling. Rows are read in blocks, which bounds the memory.
    """
    width, n = rows.shape[1] + 1, max(len(rows), 1)
    weights = np.zeros(width)
    ridge = np.full(width, 2 * penalty)
    ridge[-1] = 1e-9

    def raw(at: np.ndarray) -> np.ndarray:
        return rows @ at[:-1].astype(rows.dtype) + at[-1] * intercept

    def loss(at: np.ndarray) -> float:
        x = raw(at).astype(np.float64)
        return float((np.logaddexp(0, x) - target * x).sum() / n + ridge @ np.square(at) / 2)

    least = loss(weights)
    while True:
        p = 1 / (1 + np.exp(-np.clip(raw(weights).astype(np.float64), -35, 35)))
        slope, bend = ridge * weights, np.diag(ridge + 1e-9)
        for at in range(0, len(rows), 2048):
            part = slice(at, at + 2048)
            x = np.column_stack([rows[part], np.full(len(rows[part]), float(intercept))]).astype(np.float64)
            slope += x.T @ (p[part] - target[part]) / n
            bend += (x * (p[part] * (1 - p[part]))[:, None]).T @ x / n
        step = np.linalg.solve(bend, slope)
        tried = next((t for t in (weights - step / 2 ** k for k in range(12)) if loss(t) < least - 1e-9), None)
        if tried is None:
            return weights
        weights, least = tried, loss(tried)
