"""Predicted track conditions: scoring, publishing and summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from puddlecast.jobs import publishing
from puddlecast.ml.linear_model import with_prediction
from puddlecast.ml.onnx_model import predict_with_onnx
from puddlecast.operators import summaries
from puddlecast.operators.features import with_features
from puddlecast.operators.status import build_rainfall_bars
from puddlecast.plans.inputs import RUN_TIME, Inputs
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.session import unique_run_dir

_REPORT_TABLES = ("model_weights", "rainfall_history", "condition_styles")


def predict_current_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's condition on its latest stored day using the live model."""
    inputs = Inputs(spark, data_dir)
    return publishing.predict_conditions(
        spark, inputs.path("model_weights"), inputs.path("rainfall_history")
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored day with the live model."""
    return (
        Inputs(spark, data_dir)
        .scored_days()
        .select(*STATION_DAY_KEY, "prediction", "prediction_label")
    )


def score_onnx_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored day with the ONNX export of the live model."""
    inputs = Inputs(spark, data_dir)
    scored = with_prediction(
        with_features(inputs.series()), predict_with_onnx(inputs.table("model_files"))
    )
    return scored.select(*STATION_DAY_KEY, "rain_7d", "prediction", "prediction_label")


def recent_rainfall_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's bar chart data: each station's latest seven days, scaled to their maximum and formatted."""
    return build_rainfall_bars(Inputs(spark, data_dir).series())


def publish_status_report(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish each track's status as JSON and return the records without the nested ``recent`` column."""
    paths = map(Inputs(spark, data_dir).path, _REPORT_TABLES)
    output_dir = output or unique_run_dir(spark, "status-report")
    return publishing.publish_reports(spark, *paths, output_dir, run_time).drop(
        "recent"
    )


def render_status_pages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish the static site and return each track's status page."""
    paths = map(Inputs(spark, data_dir).path, _REPORT_TABLES)
    return publishing.publish_site(
        spark, *paths, output or unique_run_dir(spark, "site"), run_time
    )[0]


def publish_site_index(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish the static site and return its index entries, which link to each track's status page by area."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "site")
    return publishing.publish_site(
        spark,
        *map(inputs.path, _REPORT_TABLES),
        output_dir,
        run_time,
        inputs.path("stations"),
    )[1]


def daily_update_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline end to end and return each track's condition before and after merging new fetches."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "morning-run")
    return publishing.morning_run(
        inputs.fetches(),
        model_path=inputs.path("model_weights"),
        history_path=inputs.history_store(output_dir),
        quarantine_path=f"{output_dir}/quarantine",
        output_path=f"{output_dir}/conditions",
        run_time=run_time,
    )


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's runs of consecutive days with the same predicted condition."""
    return summaries.find_condition_spells(Inputs(spark, data_dir).scored_days())


def dry_weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rain-free days until the live model predicts each track to be dry."""
    inputs = Inputs(spark, data_dir)
    return summaries.days_until_dry(inputs.series(), inputs.live_model().prediction())


def monthly_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall and predicted conditions by area and month, with subtotals and a network-wide total."""
    inputs = Inputs(spark, data_dir)
    return summaries.summarise_by_area_month(
        inputs.scored_days(), inputs.table("stations")
    )


def wettest_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top ten stations by peak ``rain_7d``. These peaks indicate floods or faulty gauge spikes."""
    inputs = Inputs(spark, data_dir)
    return summaries.rank_wettest_stations_by_area(
        with_features(inputs.series()), inputs.table("stations")
    )
