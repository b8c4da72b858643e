"""L-BFGS (Liu and Nocedal, 1989) for minimising a smooth objective that costs one table scan per evaluation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4
CONVERGENCE_WINDOW = 5


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton direction from recent steps and gradient differences using the two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_evaluations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``objective`` starting from ``x0`` and return the best point found.

    Stops early once the relative loss improvement over ``CONVERGENCE_WINDOW`` steps falls below ``tolerance``.
    """
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=HISTORY_SIZE)
    losses = [loss]
    step = _lbfgs_direction(gradient, history)
    for _ in range(max_evaluations - 1):
        new_loss, new_gradient = objective(x + step)
        if not new_loss <= loss + SUFFICIENT_DECREASE * gradient @ step:
            step = step / 3
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        else:
            history.clear()
        x = x + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
        if (
            len(losses) > CONVERGENCE_WINDOW
            and losses[-1 - CONVERGENCE_WINDOW] - loss < tolerance * loss
        ):
            break
        step = _lbfgs_direction(gradient, history)
    return x
