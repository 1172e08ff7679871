"""Fit logistic regressions with different L2 penalties in shared passes over the stored slots.

MLlib's solver fits one penalty at a time, and converts, scales and caches the data again for each. Here one Spark job
per pass aggregates the losses and gradients of all models, and nothing is cached. The optimizer is L-BFGS with a strong
Wolfe line search (Nocedal and Wright, algorithms 7.4, 3.5 and 3.6) and MLlib's constants, so the models match MLlib's.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reviewmill.config import TrainingParams
from reviewmill.functions.slots import compute_count_moments, compute_log_loss_sums
from reviewmill.operators.features import SlotWeights

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_MAX_LINE_SEARCH_STEPS = 10
_DECREASE, _CURVATURE = 1e-4, 0.9

# An optimizer coroutine yields each point to evaluate and receives the objective value and gradient at that point.
_OptimizerCoroutine = Generator[np.ndarray, tuple[float, np.ndarray], object]


class OptimizationResult(NamedTuple):
    coefficients: np.ndarray
    intercept: float
    objective_history: list[float]


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def fit_jointly(
    train_df: DataFrame,
    idf: SlotWeights,
    n_rows: int,
    n_positive: int,
    param_grid: Sequence[TrainingParams],
) -> list[OptimizationResult]:
    """Fit one model per parameter set on rows of ``label_idx`` and packed ``slots``. Both classes must be present."""
    sums, sums_of_squares = compute_count_moments(train_df, idf.num_features, idf.slots)
    mean = sums / n_rows
    std = np.sqrt(np.maximum(sums_of_squares - sums * mean, 0) / (n_rows - 1))
    # Standardization cancels out a feature's IDF, unless the IDF is 0.
    has_variance = (std > 0) & (idf.values > 0)
    inv_std = np.divide(1, std, out=np.zeros(len(mean)), where=has_variance)

    def unstandardize(point: np.ndarray) -> np.ndarray:
        weights = point[:-1] * inv_std
        return np.append(weights, point[-1] - weights @ mean)

    initial_point = np.append(
        np.zeros(len(mean)), math.log(n_positive / (n_rows - n_positive))
    )
    optimizers = [
        _minimize_lbfgs(initial_point, params.max_iter) for params in param_grid
    ]
    pending_points = {
        index: next(optimizer) for index, optimizer in enumerate(optimizers)
    }
    solutions = {}
    while pending_points:
        totals = compute_log_loss_sums(
            train_df,
            idf.num_features,
            idf.slots,
            np.array(list(map(unstandardize, pending_points.values()))),
        )
        for (index, point), batch_means in zip(
            list(pending_points.items()), totals / n_rows
        ):
            reg_param, weights, (residual, loss) = (
                param_grid[index].reg_param,
                point[:-1],
                batch_means[-2:],
            )
            gradient = np.append(
                (batch_means[:-2] - residual * mean) * inv_std + reg_param * weights,
                residual,
            )
            try:
                pending_points[index] = optimizers[index].send(
                    (float(loss + reg_param / 2 * weights @ weights), gradient)
                )
            except StopIteration as stop:
                optimum, history = unstandardize(stop.value[0]), stop.value[1]
                solutions[index] = OptimizationResult(
                    optimum[:-1] / np.where(has_variance, idf.values, 1),
                    float(optimum[-1]),
                    history,
                )
                del pending_points[index]
    return [solutions[index] for index in range(len(param_grid))]


def _minimize_lbfgs(point: np.ndarray, max_iter: int) -> _OptimizerCoroutine:
    """Run L-BFGS and return the final point and the objective history, which starts with the initial value."""
    value, gradient = yield point
    history = [value]
    corrections = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while len(history) <= max_iter and np.linalg.norm(gradient) > max(
        _TOLERANCE * value, 1e-8
    ):
        direction = _compute_search_direction(gradient, corrections)
        initial_step = 1 / np.linalg.norm(direction) if len(history) == 1 else 1.0
        accepted = yield from _line_search(
            point,
            direction,
            _LineSearchPoint(0, value, gradient @ direction, gradient),
            initial_step,
        )
        if accepted:
            corrections.append(
                (accepted.step * direction, accepted.gradient - gradient)
            )
            point = point + accepted.step * direction
            value = accepted.value
            gradient = accepted.gradient
            history.append(value)
            if max(history[-20:]) - value <= _TOLERANCE * history[0]:
                break
        elif corrections:
            corrections.clear()
        else:
            break
    return point, history


def _compute_search_direction(
    gradient: np.ndarray, corrections: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction from recent point and gradient deltas using the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(corrections):
        alphas.append(point_delta @ direction / (point_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if corrections:
        point_delta, grad_delta = corrections[-1]
        direction *= point_delta @ grad_delta / (grad_delta @ grad_delta)
    for (point_delta, grad_delta), alpha in zip(corrections, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (point_delta @ grad_delta)
        ) * point_delta
    return direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, origin: _LineSearchPoint, step: float
) -> _OptimizerCoroutine:
    """Return a trial point that satisfies the strong Wolfe conditions, or None if the search fails."""
    low = origin
    high = None
    remaining_trials = _MAX_LINE_SEARCH_STEPS
    while remaining_trials and origin.slope < 0:
        value, gradient = yield point + step * direction
        trial = _LineSearchPoint(step, value, gradient @ direction, gradient)
        was_unbracketed = high is None
        if value > origin.value + _DECREASE * step * origin.slope or value >= low.value:
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(origin.slope):
            return trial
        else:
            overshot_minimum = (
                trial.slope * (1 if was_unbracketed else high.step - low.step) >= 0
            )
            low, high = trial, low if overshot_minimum else high
        remaining_trials = (
            _MAX_LINE_SEARCH_STEPS if was_unbracketed and high else remaining_trials - 1
        )
        step = (
            _interpolate_cubic_step(
                *sorted([low, high], key=lambda endpoint: endpoint.step)
            )
            if high
            else 1.5 * step
        )
    return None


def _interpolate_cubic_step(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant of two trial points, clamped away from both endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.step - width * min(max(fraction, 0.1), 0.9)
