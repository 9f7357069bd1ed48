"""Streaming jobs that each run until all available files in the data directory have been processed."""

from pyspark.sql import DataFrame, SparkSession

from puddlecast.plans.inputs import Inputs
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.session import unique_run_dir
from puddlecast.sources.history import open_daily_store
from puddlecast.streaming.activity import RainEventStream, SilenceStream
from puddlecast.streaming.conditions import ConditionStream
from puddlecast.streaming.history import HistoryStream
from puddlecast.streaming.labels import (
    AccuracyStream,
    LabelledDayStream,
    union_readings_and_reports,
)
from puddlecast.streaming.totals import CorrectedTotalsStream, DailyTotalsStream


def stream_refresh_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the stream of landed fetches into the history and return it with each day's source fetch ID."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "history-stream")
    return HistoryStream(spark, output_dir, inputs.history_store(output_dir)).catch_up(
        inputs.stream("landed_fetches")
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the readings stream into daily totals, accepting readings up to seven days late."""
    stream_df = Inputs(spark, data_dir).stream("gauge_readings")
    return DailyTotalsStream(
        spark, output or unique_run_dir(spark, "totals-stream")
    ).catch_up(stream_df)


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the readings stream into daily totals, deduplicating resends and applying corrections."""
    stream_df = Inputs(spark, data_dir).stream("gauge_readings")
    return CorrectedTotalsStream(
        spark, output or unique_run_dir(spark, "corrected-stream")
    ).catch_up(stream_df)


def stream_current_condition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each track's predicted condition as readings arrive, rather than once each morning."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "condition-stream")
    return ConditionStream(
        spark, output_dir, inputs.live_model().prediction()
    ).catch_up(inputs.stream("gauge_readings"))


def stream_rain_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the readings stream into rain events with a start time, end time and total rainfall."""
    stream_df = Inputs(spark, data_dir).stream("gauge_readings")
    return RainEventStream(
        spark, output or unique_run_dir(spark, "event-stream")
    ).catch_up(stream_df)


def stream_silent_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open an alert when a station stops sending readings, and close it when the station resumes."""
    stream_df = Inputs(spark, data_dir).stream("gauge_readings")
    return SilenceStream(
        spark, output or unique_run_dir(spark, "silence-stream")
    ).catch_up(stream_df)


def stream_observation_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the live model's accuracy per date as runners' reports arrive."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "accuracy-stream")
    prediction_store = open_daily_store(spark, f"{output_dir}/predictions")
    prediction_store.replace(
        inputs.scored_days()
        .dropna(subset="rainfall_mm")
        .select(*STATION_DAY_KEY, "prediction")
    )
    return AccuracyStream(spark, output_dir, prediction_store.path).catch_up(
        inputs.stream("track_observations")
    )


def stream_labelled_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine the readings and observations streams into daily report counts per class, with the day's rainfall."""
    inputs = Inputs(spark, data_dir)
    stream_df = union_readings_and_reports(
        inputs.stream("gauge_readings"), inputs.stream("track_observations")
    )
    return LabelledDayStream(
        spark, output or unique_run_dir(spark, "labelled-stream")
    ).catch_up(stream_df)
