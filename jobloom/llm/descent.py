"""Gradient descent utilities shared by the model-based operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a flat weight array in place."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one update with learning rate `rate`."""
        self._steps += 1
        # The 1e-25 terms stop the moment estimates from decaying into slow subnormal floats when
        # the gradient stays at zero.
        self._mean += 0.1 * (gradient + 1e-25 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-25 - self._square)
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= rate * self._mean / (np.sqrt(self._square) + 1e-8)


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    rate: float,
) -> np.ndarray:
    """Return the weights after `num_steps` Adam steps, decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(np.float64)
    optimizer = Adam(weights)
    for step in range(num_steps):
        optimizer.step(gradient_fn(weights), rate * (1 - step / num_steps))
    return weights
