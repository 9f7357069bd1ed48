"""Softmax regression independent of the library, in 80-digit arithmetic so outliers cannot cause precision loss."""

from decimal import Decimal, localcontext

import numpy as np

_to_decimal = np.frompyfunc(Decimal, 1, 1)


def solve_exact_optimum(
    features: np.ndarray, class_counts: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the zero-gradient parameters and their objective. The optimum is unique, so independent of ``initial``."""
    with localcontext(prec=80, Emin=-(10**17)):
        design, class_counts = _to_decimal(
            np.column_stack([np.ones(len(features)), features])
        ), _to_decimal(class_counts.astype(float))
        parameters = _to_decimal(initial)
        # Hold the first class's intercept fixed, or all of its parameters in the binary case.
        free = slice(design.shape[1] if len(initial) == 2 else 1, None)
        for _ in range(500):
            objective, gradient, hessian = _derivatives(
                parameters, design, class_counts
            )
            if abs(gradient[free]).max() < 1e-20:
                return parameters.astype(float), float(objective)
            step = _to_decimal(np.zeros(initial.size))
            step[free] = _solve(hessian[free, free], gradient[free])
            while (
                _objective(
                    parameters - step.reshape(initial.shape), design, class_counts
                )[0]
                > objective
            ):
                step /= 2
            parameters = parameters - step.reshape(initial.shape)
    raise AssertionError("the exact fit did not converge")


def _objective(parameters, design, class_counts):
    logits = design @ parameters.T
    logits -= logits.max(axis=1, keepdims=True)
    log_probs = logits - np.frompyfunc(Decimal.ln, 1, 1)(
        np.exp(logits).sum(axis=1, keepdims=True)
    )
    return (parameters[:, 1:] ** 2).sum() / 2 - (
        class_counts * log_probs
    ).sum(), np.exp(log_probs)


def _derivatives(parameters, design, class_counts):
    objective, probs = _objective(parameters, design, class_counts)
    penalty_mask = _to_decimal(
        np.tile(np.arange(design.shape[1]) > 0, len(parameters)).astype(float)
    )
    report_counts = class_counts.sum(axis=1, keepdims=True)
    gradient = (
        (report_counts * probs - class_counts).T @ design
    ).ravel() + penalty_mask * parameters.ravel()
    hessian = np.diag(penalty_mask)
    for row, row_probs, count in zip(design, probs, report_counts, strict=True):
        hessian = hessian + np.kron(
            count * (np.diag(row_probs) - np.outer(row_probs, row_probs)),
            np.outer(row, row),
        )
    return objective, gradient, hessian


def _solve(matrix, vector):
    augmented = np.column_stack([matrix, vector])
    for pivot in range(len(augmented)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, -1]
