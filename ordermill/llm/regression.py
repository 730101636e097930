"""Logistic regression for bounded training samples."""

from __future__ import annotations

import numpy as np


def logistic(design: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps."""
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - p) - penalty * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights
