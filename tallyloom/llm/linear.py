"""Small linear models in numpy, for training on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        return (x - self.mean) / self.scale @ self.weights + self.bias


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3, steps: int = 200
) -> Logistic:
    """Fit by accelerated gradient descent; ``weight`` counts a row more or less than once."""
    weight = np.ones(len(y)) if weight is None else weight
    weight = weight / weight.sum()
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - mean) / scale
    # The largest eigenvalue of the features' covariance bounds the curvature.
    v = np.ones(z.shape[1])
    for _ in range(20):
        v = z.T @ (weight * (z @ v))
        norm = float(np.linalg.norm(v)) or 1.0
        v /= norm
    rate = 1 / (0.25 * (norm + 1) + penalty)
    w, b, momentum_w, momentum_b = np.zeros(z.shape[1]), 0.0, np.zeros(z.shape[1]), 0.0
    for step in range(steps):
        error = weight * (sigmoid(z @ momentum_w + momentum_b) - y)
        new_w = momentum_w - rate * (z.T @ error + penalty * momentum_w)
        new_b = momentum_b - rate * error.sum()
        keep = step / (step + 3)
        momentum_w, momentum_b = new_w + keep * (new_w - w), new_b + keep * (new_b - b)
        w, b = new_w, new_b
    return Logistic(mean, scale, w, float(b))
