"""Rainfall features, runners' reports, and the training sets that join them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from puddlecast.jobs.feature_table import build_feature_table, refresh_feature_table
from puddlecast.operators import features, observations, trailing
from puddlecast.operators.refresh_windows import resolve_refresh_window
from puddlecast.plans.inputs import TODAY, Inputs
from puddlecast.session import unique_run_dir
from puddlecast.sources.store import Store


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's five rolling rainfall sums for every stored day."""
    return features.with_features(Inputs(spark, data_dir).series())


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY, output: str | None = None
) -> DataFrame:
    """Build a feature table, refresh it incrementally from the last week's readings and return the rewritten rows."""
    inputs = Inputs(spark, data_dir)
    path = output or unique_run_dir(spark, "features")
    build_feature_table(inputs.series(), path)
    return refresh_feature_table(
        inputs.table("gauge_readings"), path, *resolve_refresh_window(today=today)
    ).drop("rainfall_mm")


def calendar_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling rainfall over calendar days, including missing dates, to cross-check the row-based features."""
    return features.compute_calendar_features(Inputs(spark, data_dir).series())


def wetness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a wetness index with 20% daily exponential decay over each station's full history."""
    return features.wetness(Inputs(spark, data_dir).series())


def trailing_24h_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and closing trailing 24-hour rainfall per station and day from individual readings."""
    return trailing.compute_trailing_24h_peaks(Inputs(spark, data_dir).readings())


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's report with its parsed timestamp, target class and validation status."""
    return observations.parse_reports(
        Inputs(spark, data_dir).table("track_observations")
    )


def training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join valid reports to features on station and date, and quarantine invalid reports."""
    inputs = Inputs(spark, data_dir)
    quarantine = Store(spark, output or unique_run_dir(spark, "invalid-observations"))
    quarantine.replace(
        observations.filter_invalid_reports(inputs.table("track_observations"))
    )
    return observations.join_reports_to_features(inputs.series(), inputs.reports())


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports with point-in-time features that only use rainfall up to the report time."""
    inputs = Inputs(spark, data_dir)
    return trailing.with_point_in_time_rainfall(inputs.readings(), inputs.reports())


def observation_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's reports that are usable for training, and the excluded reports by reason."""
    inputs = Inputs(spark, data_dir)
    return observations.count_report_matches(
        inputs.series(), inputs.table("track_observations")
    )


def observation_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus condition and the runners' agreement rate per track and day."""
    return observations.compute_daily_consensus(Inputs(spark, data_dir).reports())


def drying_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's wet episodes with the time from the first wet report to the next dry report."""
    return observations.find_wet_episodes(Inputs(spark, data_dir).reports())
