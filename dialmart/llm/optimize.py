"""Numerical optimization for small models trained on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps a parameter vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Return the parameters that minimize the loss, using L-BFGS with a backtracking line search.

    Stops when a step improves the loss by at most ``tolerance * max(loss, 1)``. The loss must be
    non-negative.
    """
    params = initial_params
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    if not np.isfinite(loss):
        raise ValueError("the loss is not finite at the starting point")
    while True:
        step = -_newton_direction(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        if loss - next_loss <= tolerance * max(loss, 1):
            return params + step
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
