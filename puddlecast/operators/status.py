"""Published track status data: predicted condition, display style and recent rainfall."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from puddlecast.functions.formatting import millimetres
from puddlecast.functions.labels import LABELS, decode_label
from puddlecast.operators.features import WINDOWS, latest_feature_aggregates
from puddlecast.operators.series import get_latest_rows
from puddlecast.schemas import STATION_DAY_KEY

# Fallback for conditions with no configured style.
DEFAULT_STYLE = {"colour": "#6b7280", "description": ""}
DISPLAY_FEATURES = ("rain_1d", "rain_3d", "rain_7d")


def _get_recent_days(series: DataFrame) -> DataFrame:
    rain = col("rainfall_mm")
    max_rain = F.max(rain).over(Window.partitionBy("station_id"))
    width = (
        when(max_rain > 0, rain / max_rain * 100)
        .when(max_rain == 0, rain * 100)
        .when(rain.isNotNull(), 0.0)
    )
    return get_latest_rows(series, max(WINDOWS)).withColumn("width_pct", width)


def build_rainfall_bars(series: DataFrame) -> DataFrame:
    """Build chart bars for each station's latest seven rows, numbered newest first and scaled to their maximum."""
    return _get_recent_days(series).select(
        "station_id",
        col("recency").alias("bar_no"),
        col("rain_date").cast("string").alias("date_text"),
        "rainfall_mm",
        "width_pct",
        millimetres(col("rainfall_mm")).alias("amount_text"),
    )


def status_reports(
    series: DataFrame, prediction: Column, styles: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one status report per station, with its latest seven rows nested in ``recent``.

    A naive ``run_time`` is treated as UTC.
    """
    run_time_utc = run_time.astimezone(UTC) if run_time.tzinfo else run_time
    recent_days = sort_array(
        collect_list(struct("rain_date", "rainfall_mm", "width_pct")), asc=False
    )
    # Styles are unique by label, so the broadcast table has at most three rows.
    label_styles = styles.withColumnRenamed(
        "condition_label", "prediction_label"
    ).filter(col("prediction_label").isin(*LABELS.values()))
    return (
        _get_recent_days(series)
        .groupBy("station_id")
        .agg(*latest_feature_aggregates(), recent_days.alias("recent"))
        .withColumn("prediction", prediction)
        .withColumn("prediction_label", decode_label(col("prediction")))
        .join(broadcast(label_styles), "prediction_label", "left")
        .fillna(DEFAULT_STYLE)
        .select(
            *STATION_DAY_KEY,
            "prediction_label",
            *DEFAULT_STYLE,
            *DISPLAY_FEATURES,
            size("recent").alias("recent_rows"),
            lit(f"{run_time_utc:%Y-%m-%d %H:%M} UTC").alias("updated_text"),
            "recent",
        )
    )
