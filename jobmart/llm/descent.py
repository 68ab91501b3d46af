"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Iterable, Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba). Updates `weights` in place."""

    def __init__(
        self, weights: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._state = [
            (weight, np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]
        self._momentum = beta1
        self._memory = beta2
        self._steps = 0

    def step(self, gradients: Iterable[np.ndarray], learning_rate: float) -> None:
        """Apply one update, changing each weight by at most roughly `learning_rate`."""
        self._steps += 1
        step_size = (
            learning_rate
            * np.sqrt(1 - self._memory**self._steps)
            / (1 - self._momentum**self._steps)
        )
        for (weight, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - self._momentum) * (gradient - first_moment)
            second_moment += (1 - self._memory) * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
