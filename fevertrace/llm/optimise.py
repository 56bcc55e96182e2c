"""The sigmoid function and an L-BFGS minimiser for fitting logistic models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
LBFGS_HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKING_STEPS = 40


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-score))`` without overflow."""
    return np.exp(-np.logaddexp(0, -scores))


def minimise(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS on an objective function that returns its value and gradient.

    Stops when the relative decrease in the objective falls below ``tolerance``.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_two_loop_recursion(gradient, history)
        for _ in range(MAX_BACKTRACKING_STEPS):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + SUFFICIENT_DECREASE * _deterministic_dot(
                gradient, step
            ):
                break
            step = step / 2
        else:
            return point
        grad_diff = new_gradient - gradient
        decrease = value - new_value
        if (curvature := _deterministic_dot(step, grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
        point = point + step
        value = new_value
        gradient = new_gradient
        if decrease <= tolerance * abs(value):
            break
    return point


def _two_loop_recursion(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from the step history."""
    if not history:
        return gradient / max(np.sqrt(_deterministic_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_deterministic_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / _deterministic_dot(grad_diff, grad_diff)
    for step, grad_diff, curvature in history:
        direction += (
            alphas.pop() - _deterministic_dot(grad_diff, direction) / curvature
        ) * step
    return direction


def _deterministic_dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product that, unlike BLAS, does not depend on the thread count."""
    return float(np.einsum("i,i", a, b))
