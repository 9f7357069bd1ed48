"""Plans for training the classifier and its variants, and for running model experiments."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from puddlecast.functions.labels import decode_label
from puddlecast.jobs import releasing, training
from puddlecast.ml import experiments
from puddlecast.ml.evaluation import PROBABILITY_COLUMNS, with_probabilities
from puddlecast.ml.linear_model import load_model
from puddlecast.ml.station_models import predict_per_station
from puddlecast.ml.training import BINARY_CLASSES
from puddlecast.operators.features import WINDOWS, latest_features
from puddlecast.plans.inputs import LAST_MONTH_START, RUN_TIME, Inputs
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.session import unique_run_dir


def _parameter_columns() -> list[Column]:
    weights = [
        col("weights")[index].alias(f"weight_{window_size}d")
        for index, window_size in enumerate(WINDOWS)
    ]
    return [col("intercept"), *weights]


def train_and_save_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the condition classifier on all labelled reports, save and reload it, and return one row per class."""
    paths = Inputs(spark, data_dir).training_paths()
    output_dir = output or unique_run_dir(spark, "training")
    model_df = training.train_model(
        spark, *paths, f"{output_dir}/model", f"{output_dir}/quarantine"
    )
    label = decode_label(col("class_code")).alias("class_label")
    return model_df.select(
        "class_code", label, *_parameter_columns(), "training_rows", "objective"
    )


def train_puddle_detector(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a binary classifier, and return its coefficients for the log-odds that a track has puddles."""
    paths = Inputs(spark, data_dir).training_paths()
    model_path = output or unique_run_dir(spark, "puddle-detector")
    model_df = training.train_model(
        spark, *paths, model_path, classes=BINARY_CLASSES, name="puddle_detector"
    )
    positive_df = model_df.filter(col("class_code") == 1)
    return positive_df.select(
        *_parameter_columns(),
        "training_rows",
        col("class_rows").alias("positive_rows"),
        "objective",
    )


def train_subset_and_predict(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ("rain_7d", "rain_1d"),
    output: str | None = None,
) -> DataFrame:
    """Train and save a model on a feature subset, and return each track's current class probabilities."""
    inputs = Inputs(spark, data_dir)
    model_path = output or unique_run_dir(spark, "subset-model")
    model = load_model(
        training.train_model(
            spark, *inputs.training_paths(), model_path, features=features
        )
    )
    scored_df = with_probabilities(latest_features(inputs.series()), model)
    return scored_df.select(
        *STATION_DAY_KEY, *PROBABILITY_COLUMNS, model.prediction().alias("prediction")
    )


def train_station_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a classifier per track, since tracks drain differently. Return one row per station and class."""
    paths = Inputs(spark, data_dir).training_paths()
    output_dir = output or unique_run_dir(spark, "station-models")
    models_df = training.train_per_station(
        spark, *paths, f"{output_dir}/models", f"{output_dir}/skipped"
    )
    return models_df.select(
        "station_id", "class_code", *_parameter_columns(), "training_rows", "objective"
    )


def predict_with_station_models(
    spark: SparkSession,
    data_dir: str,
    fewest_reports: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Predict each track's current condition with its own saved model, or the live model if it has too few reports."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "station-models")
    models_df = training.train_per_station(
        spark, *inputs.training_paths(), f"{output_dir}/models", f"{output_dir}/skipped"
    )
    return predict_per_station(
        latest_features(inputs.series()),
        models_df,
        inputs.live_model().prediction(),
        fewest_reports,
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, test_from: date = LAST_MONTH_START
) -> DataFrame:
    """Train on reports before ``test_from`` and return precision and recall per condition on the holdout set."""
    return training.evaluate_holdout(
        spark, *Inputs(spark, data_dir).training_paths(), test_from
    )


def cross_validate_penalty(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation loss of three regularisation strengths over five week-grouped folds, and report the best."""
    report_path = output or unique_run_dir(spark, "best-penalty")
    return training.tune_penalty(
        spark, *Inputs(spark, data_dir).training_paths(), report_path
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, returning each month's loss for a model trained on all earlier data."""
    return experiments.validate_walk_forward(
        training.prepare_training_days(spark, *Inputs(spark, data_dir).training_paths())
    )


def feature_window_ablation(
    spark: SparkSession, data_dir: str, test_from: date = LAST_MONTH_START
) -> DataFrame:
    """Retrain without each rainfall window in turn and return the test loss, to show which windows matter."""
    training_df = training.prepare_training_days(
        spark, *Inputs(spark, data_dir).training_paths()
    )
    return experiments.ablate_features(training_df, test_from)


def nonlinear_challenger(
    spark: SparkSession,
    data_dir: str,
    test_from: date = LAST_MONTH_START,
    output: str | None = None,
) -> DataFrame:
    """Train and save a random forest, and return its class probabilities for the labelled days in the test period."""
    paths = Inputs(spark, data_dir).training_paths()
    output_dir = output or unique_run_dir(spark, "challenger")
    return training.train_challenger(
        spark, *paths, f"{output_dir}/model", f"{output_dir}/losses", test_from
    )


def train_and_publish_from_csv(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Train directly on the archived CSV files, then store, publish and return each track's prediction."""
    file_tables = map(
        Inputs(spark, data_dir).table, ("history_files", "observation_files")
    )
    predictions_df = releasing.train_and_publish(
        spark, *file_tables, output or unique_run_dir(spark, "csv-release"), run_time
    )
    return predictions_df.select(
        *STATION_DAY_KEY,
        "rain_7d",
        *PROBABILITY_COLUMNS,
        "prediction_label",
        "training_rows",
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    test_from: date = LAST_MONTH_START,
    output: str | None = None,
) -> DataFrame:
    """Compare the live model with a retrained candidate on recent reports. Return both losses and which is now live."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "promotion")
    decision_df = releasing.retrain_and_promote(
        spark,
        *inputs.training_paths(),
        inputs.model_store(output_dir),
        output_dir,
        test_from,
    )
    return decision_df.drop("test_from")
