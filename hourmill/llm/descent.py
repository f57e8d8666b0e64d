"""Gradient descent for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    n_steps: int,
    learning_rate: float,
    constraint_fn: Callable[[np.ndarray], None] | None = None,
) -> np.ndarray:
    """Run Adam (Kingma and Ba) from zero weights, decaying the learning rate linearly to zero."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - (step - 1) / n_steps) * direction
        if constraint_fn:
            constraint_fn(weights)
    return weights
