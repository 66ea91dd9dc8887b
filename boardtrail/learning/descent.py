"""Distributed L-BFGS that keeps the model weights on the executors.

Each search direction is a linear combination of the *basis*: the gradient and the last few steps and gradient
differences. Computing it needs only the inner products of those vectors, whose count is independent of model size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD

LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE = 0.9


@dataclass(frozen=True)
class OptimizerState:
    """The weight ``shards``, ``loss`` and basis inner ``products`` (Gram matrix) of one iterate.

    The basis is the gradient followed by (step, gradient difference) pairs, newest first.
    """

    shards: RDD
    loss: float
    products: np.ndarray


# Advances a state by a linear combination of its leading basis vectors, discarding the remaining ones.
StepFunction = Callable[[OptimizerState, np.ndarray], OptimizerState]


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def minimize(
    initial_state: OptimizerState, step_fn: StepFunction, steps: int, tolerance: float
) -> OptimizerState:
    """Run up to ``steps`` iterations, until the gradient norm or loss improvement meets the relative ``tolerance``."""
    state, losses = initial_state, [np.inf]
    for iteration in range(steps):
        gradient_norm = np.sqrt(state.products[0, 0])
        improvement = max(losses[-_LOSS_HISTORY_SIZE:]) - state.loss
        if (
            gradient_norm <= max(tolerance * state.loss, 1e-8)
            or improvement <= tolerance * initial_state.loss
        ):
            break
        step_length = 1.0 if iteration else 1 / gradient_norm
        for direction in (_compute_search_direction(state.products), -np.ones(1)):
            if next_state := _line_search(state, step_fn, direction, step_length):
                break
        else:
            break
        state = next_state
        losses.append(state.loss)
    return state


def _compute_search_direction(products: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis coefficients using the L-BFGS two-loop recursion."""
    direction, alphas = -np.eye(len(products))[0], {}
    for i in range(1, len(products), 2):
        alphas[i] = products[i] @ direction / products[i, i + 1]
        direction[i + 1] -= alphas[i]
    if alphas:
        direction *= products[1, 2] / products[2, 2]
    for i, alpha in reversed(alphas.items()):
        direction[i] += alpha - products[i + 1] @ direction / products[i, i + 1]
    return direction


def _line_search(
    state: OptimizerState,
    step_fn: StepFunction,
    direction: np.ndarray,
    step_length: float,
) -> OptimizerState | None:
    """Return a state along ``direction`` that satisfies the strong Wolfe conditions, or None if none is found.

    The step length grows until such a point is bracketed between the ``best`` and ``bound`` trials.
    """
    slope = state.products[0, : len(direction)] @ direction
    best = _LineSearchTrial(0.0, state.loss, slope)
    bound = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and slope < 0 and np.isfinite(step_length):
        candidate = step_fn(state, step_length * direction)
        trial = _LineSearchTrial(
            step_length, candidate.loss, candidate.products[0, 1] / step_length
        )
        was_unbracketed = bound is None
        if (
            trial.loss > state.loss + _SUFFICIENT_DECREASE * step_length * slope
            or trial.loss >= best.loss
        ):
            bound = trial
        elif abs(trial.slope) <= -_CURVATURE * slope:
            return candidate
        else:
            has_overshot = (
                trial.slope * (1 if was_unbracketed else bound.length - best.length)
                >= 0
            )
            best, bound = trial, best if has_overshot else bound
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if was_unbracketed and bound else trials_left - 1
        )
        step_length = (
            _cubic_minimum(*sorted((best, bound))) if bound else 1.5 * step_length
        )
    return None


def _cubic_minimum(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolating two trials, clipped to the middle 80% of their interval."""
    interval_width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / interval_width
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    fraction_from_right = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - interval_width * np.clip(fraction_from_right, 0.1, 0.9)
