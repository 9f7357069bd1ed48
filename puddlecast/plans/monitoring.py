"""Monitoring queries for model performance and feature distributions."""

from pyspark.sql import DataFrame, SparkSession

from puddlecast.ml import evaluation, monitoring
from puddlecast.ml.linear_model import load_models
from puddlecast.operators.observations import join_reports_to_features
from puddlecast.plans.inputs import Inputs


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the live model's predictions against runners' observations."""
    inputs = Inputs(spark, data_dir)
    return evaluation.confusion_matrix(inputs.labelled_days(), inputs.live_model())


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly accuracy of each saved model, using that model's features and classes."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_monthly_accuracy(
        inputs.labelled_days(), load_models(inputs.table("model_weights"))
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live model's predicted probabilities with the observed frequency of each condition."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_calibration(inputs.labelled_days(), inputs.live_model())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's feature drift relative to the training distribution."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_monthly_drift(inputs.series(), inputs.reports())


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the rolling rainfall features for each observed condition."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compute_quantiles_by_class(
        join_reports_to_features(inputs.series(), inputs.reports())
    )


def morning_prediction_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the 06:00 prediction, based on partial-day data, differs from the full-day prediction."""
    inputs = Inputs(spark, data_dir)
    return monitoring.compare_partial_day_predictions(
        inputs.series(), inputs.readings(), inputs.live_model()
    )
