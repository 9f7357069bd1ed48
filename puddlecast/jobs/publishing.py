"""Predict and publish track conditions. Published output is replaced only once the new version is complete."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from puddlecast.jobs.refresh import merge_fetches
from puddlecast.ml.linear_model import LIVE_MODEL_NAME, load_model, with_prediction
from puddlecast.ml.onnx_model import predict_with_onnx, read_onnx_file
from puddlecast.operators.features import latest_features
from puddlecast.operators.series import repartition_by_station
from puddlecast.operators.site_index import index_pages, build_site_entries
from puddlecast.operators.status import status_reports
from puddlecast.operators.status_page import status_page_path, render_status_pages
from puddlecast.schemas import STATION_DAY_KEY, TABLE_SCHEMAS
from puddlecast.session import checkpoint_dataframe
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.inputs import Source, read_series
from puddlecast.sources.pages import write_pages
from puddlecast.sources.publication import publish, publish_json
from puddlecast.sources.store import Store
from puddlecast.sources.tables import empty_table, create_small_dataframe
from puddlecast.streaming.history import HistoryStream

# Default label, colour and advice for each condition, used when no styles table is given.
STYLES = (
    ("Dry", "#22c55e", "All lanes should be clear."),
    ("Some puddles", "#f59e0b", "Expect standing water in places."),
    ("Lots puddles", "#ef4444", "Expect most lanes to be under water."),
)


def load_prediction_column(
    spark: SparkSession, model_path: str, name: str = LIVE_MODEL_NAME
) -> Column:
    """Load a model from a coefficients table or an ``.onnx`` file and return its prediction column."""
    if model_path.endswith(".onnx"):
        return predict_with_onnx(read_onnx_file(spark, model_path))
    return load_model(Store(spark, model_path).read(), name).prediction()


def predict_conditions(
    spark: SparkSession, model_path: str, history: Source, name: str = LIVE_MODEL_NAME
) -> DataFrame:
    """Return each station's latest day with its features and prediction. Requires a model and some history."""
    prediction = load_prediction_column(spark, model_path, name)
    return with_prediction(latest_features(read_series(spark, history)), prediction)


def publish_reports(
    spark: SparkSession,
    model_path: str,
    history: Source,
    styles_path: str | None,
    output_path: str,
    run_time: datetime,
) -> DataFrame:
    """Publish one JSON status record per station and return the published records."""
    return publish_json(
        _build_status_reports(spark, model_path, history, styles_path, run_time),
        output_path,
    )


def publish_site(
    spark: SparkSession,
    model_path: str,
    history: Source,
    styles_path: str | None,
    output_path: str,
    run_time: datetime,
    stations_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish a status page per station and an ``index.html`` for navigation. Returns the pages and index entries.

    The index uses the names and areas in the stations table at ``stations_path``; without one it lists station ids.
    """
    stations = (
        Store(spark, stations_path).read()
        if stations_path
        else empty_table(spark, TABLE_SCHEMAS["stations"])
    )
    reports = checkpoint_dataframe(
        _build_status_reports(spark, model_path, history, styles_path, run_time)
    )
    pages = render_status_pages(reports)
    entries = build_site_entries(reports, stations)
    files = pages.select(status_page_path().alias("page_path"), "html").unionByName(
        index_pages(entries)
    )
    publish(spark, output_path, partial(write_pages, files))
    return pages, entries


def morning_run(
    fetches: DataFrame,
    model_path: str,
    history_path: str,
    quarantine_path: str,
    output_path: str,
    run_time: datetime,
) -> DataFrame:
    """Merge landed fetches into the history, then publish each station's new and previous predicted condition.

    If ``fetches`` is a file stream, only files not yet merged into this history by a morning run are read.
    A failed stage aborts the run. Rerunning with the same ``run_time`` resumes it: a committed merge is not
    repeated, and the previous conditions still come from the pre-merge history.
    """
    spark = fetches.sparkSession
    prediction = load_prediction_column(spark, model_path)
    history = HistoryStore(spark, history_path)
    tag = f"morning-run-{run_time.isoformat()}"
    previous_features = latest_features(
        repartition_by_station(history.series_before(tag))
    )
    previous_predictions = previous_features.select(
        "station_id", prediction.alias("previous_prediction")
    )
    if fetches.isStreaming:
        HistoryStream(
            spark, f"{history_path}/_morning-run", history_path, quarantine_path, tag
        ).catch_up(fetches)
    else:
        merge_fetches(fetches, history_path, quarantine_path, tag)
    current_features = latest_features(read_series(spark, history_path))
    current_predictions = current_features.select(
        *STATION_DAY_KEY, "rain_7d", prediction.alias("prediction")
    )
    return publish_json(
        current_predictions.join(previous_predictions, "station_id", "left"),
        output_path,
    )


def _build_status_reports(
    spark: SparkSession,
    model_path: str,
    history: Source,
    styles_path: str | None,
    run_time: datetime,
) -> DataFrame:
    styles = (
        Store(spark, styles_path).read()
        if styles_path
        else create_small_dataframe(spark, STYLES, TABLE_SCHEMAS["condition_styles"])
    )
    return status_reports(
        read_series(spark, history),
        load_prediction_column(spark, model_path),
        styles,
        run_time,
    )
