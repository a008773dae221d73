"""Gradient descent for the small NumPy models in this package."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_FIRST_STEP = 0.2
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.99


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping parameters from below at ``floor``."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * gradient**2
        )
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-9)
        )
        params = np.maximum(
            params - _FIRST_STEP * (1 - step / (steps + 1)) * direction, floor
        )
    return params
