"""Fit multiple models in shared passes over a DataFrame.

In each pass the tasks sum the derivatives of every model that has not yet converged, and only those sums are collected.
"""

from collections.abc import Hashable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from puddlecast.ml.newton import (
    NewtonSearch,
    SearchPosition,
    as_matrix,
    compute_loss_derivatives,
    compute_total_loss,
)
from puddlecast.operators.features import FEATURES
from puddlecast.operators.observations import VOTE_COLUMNS


class Trial(NamedTuple):
    """One model to fit: the ``part`` values to train and test on, its features, and one vote column per class."""

    train_parts: list[int]
    test_part: int | None = None
    features: tuple[str, ...] = FEATURES
    votes: tuple[str, ...] = VOTE_COLUMNS
    penalty: float = 1.0


class TrialResult(NamedTuple):
    """``parameters`` has one row per class (intercept, then weights). ``test_loss`` is a sum, not a mean."""

    parameters: np.ndarray
    objective: float
    test_loss: float


def fit_trials(
    examples_df: DataFrame, trials: Mapping[Hashable, Trial]
) -> dict[Hashable, TrialResult]:
    """Fit every trial to convergence, or raise. ``examples_df`` is scanned once per pass, so checkpoint it first."""
    searches = {
        name: NewtonSearch(len(trial.votes), len(trial.features), trial.penalty)
        for name, trial in trials.items()
    }
    results = {}
    while active_names := [
        name for name, search in searches.items() if not search.done
    ]:
        sums = _aggregate_trial_sums(
            examples_df,
            [(trials[name], searches[name].position) for name in active_names],
        )
        for name, trial_sums in zip(active_names, sums, strict=True):
            search, candidate_params = (
                searches[name],
                searches[name].position.parameters,
            )
            search.advance(trial_sums[1:])
            if search.done and not search.converged:
                raise ArithmeticError(
                    f"The fit of {name} found no optimum; look for absurd totals in the history"
                )
            if search.parameters is candidate_params:
                results[name] = TrialResult(
                    candidate_params, float(search.objective), trial_sums[0]
                )
    return results


def _aggregate_trial_sums(
    examples_df: DataFrame, points: list[tuple[Trial, SearchPosition]]
) -> list[np.ndarray]:
    """Run one pass over the data and return each trial's test loss followed by its training derivatives."""
    partition_sums_df = examples_df.mapInArrow(
        partial(_compute_partition_sums, points), "trial bigint, sums array<double>"
    )
    totals = dict(
        partition_sums_df.groupBy("trial")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return [totals[trial_index].toArray() for trial_index in range(len(points))]


def _compute_partition_sums(
    points: list[tuple[Trial, SearchPosition]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        parts = batch["part"].to_numpy()
        for trial_index, (trial, position) in enumerate(points):
            features = as_matrix(batch, trial.features)
            votes = as_matrix(batch, trial.votes)
            train_mask = np.isin(parts, trial.train_parts)
            test_mask = parts == trial.test_part
            test_loss = compute_total_loss(
                position.parameters, features[test_mask], votes[test_mask]
            )
            derivatives = compute_loss_derivatives(
                position, features[train_mask], votes[train_mask]
            )
            sums[trial_index] = sums.get(trial_index, 0) + np.append(
                test_loss, derivatives
            )
    for trial_index, values in sums.items():
        yield pa.record_batch({"trial": [trial_index], "sums": [values]})
