"""Experiments that fit and evaluate many three-class models on train/test splits of the labelled days.

All models in an experiment share the same passes over the data. ``days`` should be checkpointed.
"""

from collections.abc import Hashable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, unix_date

from puddlecast.functions.times import to_month_key, format_month_key
from puddlecast.ml.passes import Trial, fit_trials
from puddlecast.operators.features import FEATURES
from puddlecast.operators.observations import VOTE_COLUMNS
from puddlecast.sources.tables import create_small_dataframe

PENALTIES = (1, 1_000, 1_000_000)


def cross_validate(
    days: DataFrame, penalties: tuple[int, ...] = PENALTIES, n_folds: int = 5
) -> DataFrame:
    """Compute held-out log-loss per penalty and fold. The loss is null if the training folds are missing a class.

    Folds consist of whole weeks to limit leakage, because neighbouring days share most of their rainfall history.
    """
    split_df, votes = _split(
        days, pmod(floor(unix_date("rain_date") / 7), lit(n_folds))
    )
    train_folds = {fold: [other for other in votes if other != fold] for fold in votes}
    trials = {
        (penalty, fold): Trial(train_folds[fold], fold, penalty=penalty)
        for penalty in penalties
        for fold in votes
        if _sum_votes(votes, train_folds[fold]).all()
    }
    losses = _compute_test_losses(split_df, votes, trials)
    rows = [
        (penalty, fold, votes[fold].sum(), losses.get((penalty, fold)))
        for penalty in penalties
        for fold in votes
    ]
    return create_small_dataframe(
        days.sparkSession,
        rows,
        "penalty int, fold_no int, test_rows bigint, log_loss double",
    )


def best_penalty(cv_results: DataFrame) -> DataFrame:
    """Return the penalty with the lowest mean log-loss across all test rows in the :func:`cross_validate` results."""
    mean_loss = F.sum(col("log_loss") * col("test_rows")) / F.sum("test_rows")
    loss_by_penalty = (
        cv_results.dropna(subset="log_loss")
        .groupBy("penalty")
        .agg(mean_loss.alias("log_loss"))
    )
    return loss_by_penalty.orderBy("log_loss", "penalty").limit(1)


def validate_walk_forward(days: DataFrame) -> DataFrame:
    """Compute each month's log-loss for a model trained on all earlier months, provided they contain every class."""
    split_df, votes = _split(days, to_month_key(col("rain_date")))
    train_months = {
        month: [other for other in votes if other < month] for month in votes
    }
    trials = {
        month: Trial(history, month)
        for month, history in train_months.items()
        if _sum_votes(votes, history).all()
    }
    rows = [
        (month, _sum_votes(votes, train_months[month]).sum(), votes[month].sum(), loss)
        for month, loss in _compute_test_losses(split_df, votes, trials).items()
    ]
    schema = "rain_month int, training_rows bigint, test_rows bigint, log_loss double"
    return create_small_dataframe(days.sparkSession, rows, schema).withColumn(
        "rain_month", format_month_key(col("rain_month"))
    )


def ablate_features(days: DataFrame, test_start_date: date) -> DataFrame:
    """Compute log-loss from ``test_start_date`` onwards, with all features and with each one left out in turn."""
    split_df, votes = _split(days, col("rain_date") >= test_start_date)
    train_votes = _sum_votes(votes, [0])
    test_votes = _sum_votes(votes, [1])
    if not train_votes.all():
        raise ValueError(f"The reports before {test_start_date} lack a class")
    if not test_votes.any():
        raise ValueError(f"There are no reports to test on from {test_start_date}")
    trials = {
        left_out: Trial([0], 1, tuple(name for name in FEATURES if name != left_out))
        for left_out in ("none", *FEATURES)
    }
    rows = [
        (name, train_votes.sum(), test_votes.sum(), loss)
        for name, loss in _compute_test_losses(split_df, votes, trials).items()
    ]
    schema = "left_out string, training_rows bigint, test_rows bigint, log_loss double"
    return create_small_dataframe(days.sparkSession, rows, schema)


def _split(
    days: DataFrame, split_key: Column
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Return the days with the low-cardinality ``split_key`` as ``part``, and each split's vote counts per class."""
    split_df = days.select(
        split_key.cast("int").alias("part"), *FEATURES, *VOTE_COLUMNS
    )
    return split_df, {
        split_id: np.array(votes)
        for split_id, *votes in sorted(
            split_df.groupBy("part").sum(*VOTE_COLUMNS).collect()
        )
    }


def _sum_votes(votes: Mapping[int, np.ndarray], split_ids: list[int]) -> np.ndarray:
    return sum(
        (votes[split_id] for split_id in split_ids if split_id in votes),
        np.zeros(len(VOTE_COLUMNS), int),
    )


def _compute_test_losses(
    split_df: DataFrame,
    votes: Mapping[int, np.ndarray],
    trials: Mapping[Hashable, Trial],
) -> dict[Hashable, float]:
    """Fit every trial and return its mean log-loss on its test split."""
    fit_results = fit_trials(split_df, trials)
    return {
        name: fit_results[name].test_loss / votes[trial.test_part].sum()
        for name, trial in trials.items()
    }
