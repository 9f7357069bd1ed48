"""A generalised additive model with pairwise interactions (GA2M; Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum of values from lookup tables indexed by quantile bin: one table per feature and one for each
of a few feature pairs. Each table can be plotted, which makes the model's scores interpretable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_L2_PENALTY = 1.0
_TREE_DEPTH = 2


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted GA2M. ``edges`` holds each feature's bin edges; ``tables`` maps each term to its lookup table."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 32,
    n_pairs: int = 6,
    n_rounds: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit a GA2M by cyclic boosting of shallow trees, first on single features and then on the highest-gain pairs.

    Round-robin updates with a low learning rate spread the effect across correlated features. With no training rows,
    every probability is 0.5.
    """
    quantiles = np.linspace(0, 1, n_bins + 1)[1:-1]
    edges = [
        np.unique(np.quantile(column, quantiles)) if len(column) else column
        for column in features.T
    ]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def build_histograms(
        term: tuple[int, ...],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's cell in the term's table, and the log-likelihood gradient and negated Hessian per cell."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = _sigmoid(log_odds)
        sums = (
            np.bincount(cells, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        )
        return cells, *(per_cell.reshape(shape) for per_cell in sums)

    def boost(terms: Sequence[tuple[int, ...]]) -> None:
        for _ in range(n_rounds):
            for term in terms:
                cells, gradients, hessians = build_histograms(term)
                step = learning_rate * _fit_tree(gradients, hessians, _TREE_DEPTH)
                tables[term] = tables.get(term, 0) + step
                log_odds[:] += step.ravel()[cells]

    def compute_interaction_gain(pair: tuple[int, int]) -> float:
        return _find_best_quadrant_split(*build_histograms(pair)[1:])[0]

    boost([(feature,) for feature in range(len(edges))])
    boost(
        sorted(
            combinations(range(len(edges)), 2),
            key=compute_interaction_gain,
            reverse=True,
        )[:n_pairs]
    )
    return AdditiveModel(intercept, edges, tables)


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T, strict=True)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gain(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    return gradients**2 / (hessians + _L2_PENALTY)


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of ``depth`` levels and return each cell's Newton step. A pair is split once on each feature."""
    steps = np.full(gradients.shape, gradients.sum() / (hessians.sum() + _L2_PENALTY))
    if depth == 0 or gradients.size < 2:
        return steps
    if gradients.ndim == 2:
        axis_slices = [
            (slice(split + 1), slice(split + 1, None))
            for split in _find_best_quadrant_split(gradients, hessians)[1]
        ]
        leaves = [
            (rows, columns) for rows in axis_slices[0] for columns in axis_slices[1]
        ]
        depth = 0
    else:
        left_sums = gradients.cumsum()[:-1], hessians.cumsum()[:-1]
        split = (
            np.argmax(
                _gain(*left_sums)
                + _gain(gradients.sum() - left_sums[0], hessians.sum() - left_sums[1])
            )
            + 1
        )
        leaves = [slice(split), slice(split, None)]
        depth = depth - 1
    for leaf in leaves:
        steps[leaf] = _fit_tree(gradients[leaf], hessians[leaf], depth)
    return steps


def _find_best_quadrant_split(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, tuple[int, int]]:
    """Return the gain of the best four-quadrant split, and the last row and column of its top-left quadrant."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                histogram.sum() - top - left + top_left,
            ]
        )

    gains = _gain(sum_quadrants(gradients), sum_quadrants(hessians)).sum(axis=0)
    return gains.max(), np.unravel_index(gains.argmax(), gains.shape)
