"""Adam optimizer (Kingma and Ba, 2015) for the small networks trained in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """Adam optimizer that updates named weight arrays in place."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], damping: float = 1e-8
    ) -> None:
        self._weights = weights
        self._damping = damping
        self._steps = 0
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected Adam update using the given gradients."""
        self._steps += 1
        learning_rate *= (1 - _MEMORY**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        for name, gradient in gradients.items():
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            weights = self._weights[name]
            exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
            exp_avg_sq += (1 - _MEMORY) * (gradient * gradient - exp_avg_sq)
            weights -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + self._damping)
