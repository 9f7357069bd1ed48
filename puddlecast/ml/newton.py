"""Newton's method for softmax regression.

With at most 18 parameters the Hessian is tiny and additive across partitions, so Spark can aggregate it for many
models at once, and about ten passes suffice. MLlib fits one model at a time in about fifty passes, and a single
outlier in the unscaled totals makes it stop well short of the optimum.
"""

from collections.abc import Generator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_ITERATIONS = 1_000

# Tolerances on the decrease in the objective: effectively zero, and within the rounding error of summation.
_NEGLIGIBLE, _NOISE = 1e-18, 1e-9
_MAX_STALLED_STEPS = 8
_MAX_BISECTIONS = 60


class SearchPosition(NamedTuple):
    """``parameters`` has one row per class (intercept, then weights). ``axes`` stacks basis vectors of that shape."""

    parameters: np.ndarray
    axes: np.ndarray


class _EvaluatedPoint(NamedTuple):
    parameters: np.ndarray
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray


def as_matrix(table: pa.Table | pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """Return ``columns`` as a float64 matrix of shape (rows, columns)."""
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(float)


def log_probabilities(parameters: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the log-softmax of the class scores, with shape (rows, classes)."""
    logits = parameters[:, 1:] @ features.T + parameters[:, :1]
    logits -= logits.max(axis=0)
    return (logits - np.log(np.exp(logits).sum(axis=0))).T


def compute_total_loss(
    parameters: np.ndarray, features: np.ndarray, votes: np.ndarray
) -> float:
    """Return the negative log-likelihood summed over all votes."""
    return -(votes * log_probabilities(parameters, features)).sum()


def compute_loss_derivatives(
    position: SearchPosition, features: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    """Return the summed log-loss, gradient and Hessian in the ``axes`` basis as one vector, additive across rows."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    log_probs = log_probabilities(position.parameters, features)
    probs = np.exp(log_probs)
    report_counts = votes.sum(axis=1)
    gradient = hessian = 0
    # Summing over class pairs avoids 1 - p, which suffers catastrophic cancellation when p is close to 1.
    for i, j in combinations(range(votes.shape[1]), 2):
        margin_jacobian = design_matrix @ (position.axes[i] - position.axes[j])
        gradient += (
            votes[:, j] * probs[:, i] - votes[:, i] * probs[:, j]
        ) @ margin_jacobian
        hessian += (
            margin_jacobian.T * (report_counts * probs[:, i] * probs[:, j])
        ) @ margin_jacobian
    return np.concatenate([[-(votes * log_probs).sum()], gradient, hessian.ravel()])


class NewtonSearch:
    """Newton optimiser for one model. Call :meth:`advance` with the derivatives at ``position`` until ``done``.

    The objective is summed log-loss plus ``penalty / 2`` times the squared weights. With two classes the lower is fixed
    at zero; with more, the intercepts sum to zero. ``parameters`` is the best solution so far and attains ``objective``.

    An outlier makes the Hessian so ill-conditioned that rounding error would dominate the low-curvature directions.
    The axes are therefore whitened after every step, so that the curvature is the same along each.
    """

    def __init__(self, classes: int, features: int, penalty: float = 1.0):
        self.parameters = np.zeros((classes, 1 + features))
        self.objective = np.inf
        self.done = self.converged = False
        contrasts = np.eye(classes)[:, 1:] - (1 / classes if classes > 2 else 0)
        axes = np.kron(contrasts, np.eye(1 + features)).reshape(
            classes, 1 + features, -1
        )
        self.position = SearchPosition(self.parameters, axes)
        self._penalty = penalty
        self._steps = self._descend()
        next(self._steps)

    def advance(self, derivatives: np.ndarray) -> None:
        """Consume :func:`compute_loss_derivatives` at the current ``position`` and pick the next point to evaluate."""
        parameters, axes = self.position
        num_axes = axes.shape[-1]
        weights = parameters[:, 1:].ravel()
        weight_axes = axes[:, 1:].reshape(-1, num_axes)
        point = _EvaluatedPoint(
            parameters,
            objective=derivatives[0] + self._penalty * weights @ weights / 2,
            gradient=derivatives[1 : 1 + num_axes]
            + self._penalty * weights @ weight_axes,
            hessian=derivatives[1 + num_axes :].reshape(num_axes, num_axes)
            + self._penalty * weight_axes.T @ weight_axes,
        )
        try:
            self.position = self._steps.send(point)
        except StopIteration as stop:
            self.done, self.converged = True, stop.value

    def _descend(self) -> Generator[SearchPosition, _EvaluatedPoint, bool]:
        current, min_decrement, stalled_steps = (yield self.position), np.inf, 0
        for _ in range(MAX_ITERATIONS):
            self.parameters, self.objective = current.parameters, current.objective
            if not np.isfinite(current.hessian).all():
                break
            whitening = _compute_whitening_matrix(current.hessian)
            axes = self.position.axes @ whitening
            direction = -current.gradient @ whitening
            decrement = direction @ direction
            tolerance = _NOISE * (1 + current.objective)
            if decrement < tolerance:
                stalled_steps = stalled_steps + (decrement > min_decrement / 2)
                min_decrement = min(decrement, min_decrement)
            else:
                stalled_steps, min_decrement = 0, decrement
            if decrement <= _NEGLIGIBLE or stalled_steps == _MAX_STALLED_STEPS:
                return True
            if (
                current := (
                    yield from _line_search(current, axes, direction, tolerance)
                )
            ) is None:
                return decrement < tolerance
        return False


def _compute_whitening_matrix(hessian: np.ndarray) -> np.ndarray:
    """Return the change of basis that maps ``hessian`` to the identity, clipping eigenvalues lost to rounding."""
    scale = np.diag(hessian).clip(1e-30) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(hessian * np.outer(scale, scale))
    return scale[:, None] * eigenvectors * eigenvalues.clip(1e-14) ** -0.5


def _line_search(
    start: _EvaluatedPoint, axes: np.ndarray, direction: np.ndarray, tolerance: float
) -> Generator[SearchPosition, _EvaluatedPoint, _EvaluatedPoint | None]:
    """Take the full step or, if it overshoots, bisect until the slope flattens. Return None if no step improves."""
    lower = 0.0
    upper = 1.0
    step_size = 1.0
    best = None
    for _ in range(_MAX_BISECTIONS):
        point = yield SearchPosition(
            start.parameters + step_size * axes @ direction, axes
        )
        slope_ratio = -point.gradient @ direction / (direction @ direction)
        if not (point.objective <= start.objective + tolerance and slope_ratio >= -0.9):
            upper = step_size
        elif step_size == 1 or slope_ratio <= 0.9:
            return point
        else:
            lower = step_size
            best = point if point.objective < start.objective - tolerance else best
        step_size = (lower + upper) / 2
    return best
