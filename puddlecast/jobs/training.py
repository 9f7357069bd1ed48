"""Training jobs. Each takes the history and observations as tables or paths, and fails if either is missing."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from puddlecast.ml import challenger, evaluation, experiments, station_models
from puddlecast.ml.linear_model import LIVE_MODEL_NAME
from puddlecast.ml.training import CONDITION_CLASSES, validate_features, fit_classifier
from puddlecast.operators.features import FEATURES
from puddlecast.operators.observations import (
    filter_invalid_reports,
    labelled_days,
    total_votes,
    filter_valid_reports,
)
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.session import checkpoint_dataframe, run_concurrently
from puddlecast.sources.inputs import Source, read_observations, read_series
from puddlecast.sources.store import Store

log = logging.getLogger(__name__)


def prepare_training_days(
    spark: SparkSession, history: Source, observations: Source
) -> DataFrame:
    """Return the labelled days, checkpointed because training makes many passes over them."""
    series = read_series(spark, history)
    return checkpoint_dataframe(
        labelled_days(
            series, filter_valid_reports(read_observations(spark, observations, series))
        )
    )


def train_model(
    spark: SparkSession,
    history: Source,
    observations: Source,
    model_path: str,
    quarantine_path: str | None = None,
    *,
    features: Sequence[str] = FEATURES,
    classes: Mapping[int, Sequence[str]] = CONDITION_CLASSES,
    name: str = LIVE_MODEL_NAME,
) -> DataFrame:
    """Fit the classifier on all labelled reports, overwrite the saved model, and return the reloaded model table."""
    validate_features(features)
    series = read_series(spark, history)
    reports = read_observations(spark, observations, series)

    def fit_and_save() -> DataFrame:
        fit = fit_classifier(
            checkpoint_dataframe(labelled_days(series, filter_valid_reports(reports))),
            features,
            classes,
        )
        log.info(
            "Fitted model %s on %s with reports per class %s",
            name,
            list(features),
            fit.class_rows,
        )
        return Store(spark, model_path).replace(fit.to_table(spark, name))

    def quarantine_invalid_reports() -> None:
        if quarantine_path:
            Store(spark, quarantine_path).replace(filter_invalid_reports(reports))

    return run_concurrently(spark, fit_and_save, quarantine_invalid_reports)[0]


def train_per_station(
    spark: SparkSession,
    history: Source,
    observations: Source,
    models_path: str,
    skipped_path: str,
) -> DataFrame:
    """Fit and save one model per station, record the skipped stations, and return the stored models."""
    days_df = prepare_training_days(spark, history, observations)
    models_df = Store(spark, models_path).replace(
        station_models.fit_station_models(days_df)
    )
    Store(spark, skipped_path).replace(
        station_models.find_stations_without_model(days_df, models_df)
    )
    return models_df


def tune_penalty(
    spark: SparkSession, history: Source, observations: Source, report_path: str
) -> DataFrame:
    """Cross-validate the regularisation strengths, write the best to ``report_path``, and return each fit's loss."""
    fold_losses_df = experiments.cross_validate(
        prepare_training_days(spark, history, observations)
    )
    Store(spark, report_path).replace(experiments.best_penalty(fold_losses_df))
    return fold_losses_df


def evaluate_holdout(
    spark: SparkSession, history: Source, observations: Source, test_from: date
) -> DataFrame:
    """Train on the reports before ``test_from``, and return precision and recall per class on the rest."""
    train_df, test_df = split_by_date(
        prepare_training_days(spark, history, observations), test_from
    )
    return evaluation.precision_and_recall(test_df, fit_classifier(train_df).model)


def train_challenger(
    spark: SparkSession,
    history: Source,
    observations: Source,
    model_path: str,
    report_path: str,
    test_from: date,
) -> DataFrame:
    """Fit and save a random forest on the reports before ``test_from``, and return its holdout probabilities.

    Its holdout log loss is written to ``report_path``, along with that of a linear model trained on the same reports.
    """
    train_df, test_df = split_by_date(
        prepare_training_days(spark, history, observations), test_from
    )
    linear_fit, forest = run_concurrently(
        spark, lambda: fit_classifier(train_df), lambda: challenger.fit_forest(train_df)
    )
    scored_df = challenger.with_forest_probabilities(test_df, forest)
    forest_loss = evaluation.log_loss(scored_df).withColumn("model", lit("forest"))
    linear_loss = evaluation.log_loss(
        evaluation.with_probabilities(test_df, linear_fit.model)
    )
    run_concurrently(
        spark,
        lambda: Store(spark, model_path).replace_files(forest.save),
        lambda: Store(spark, report_path).replace(
            forest_loss.union(linear_loss.withColumn("model", lit("linear")))
        ),
    )
    return scored_df.select(
        *STATION_DAY_KEY,
        total_votes().alias("test_rows"),
        *evaluation.PROBABILITY_COLUMNS,
    )


def split_by_date(days_df: DataFrame, test_from: date) -> tuple[DataFrame, DataFrame]:
    """Split the days into a training set (before ``test_from``) and a test set (on or after it)."""
    is_test = col("rain_date") >= test_from
    return days_df.filter(~is_test), days_df.filter(is_test)
