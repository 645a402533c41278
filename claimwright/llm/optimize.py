"""L-BFGS optimisation for the small models' smooth convex loss functions."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 8
_TOLERANCE = 1e-8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from recent steps and gradient differences (two-loop recursion)."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    steps: int = 100,
) -> np.ndarray:
    """Run L-BFGS from zero and return the final weights. ``objective`` returns the loss and its gradient."""
    weights = np.zeros(num_weights)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(steps):
        step = _compute_search_direction(gradient, history)
        while True:
            if -(gradient @ step) <= _TOLERANCE * max(abs(loss), 1.0):
                return weights
            new_loss, new_gradient = objective(weights + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights
