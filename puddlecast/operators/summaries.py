"""Summaries of rainfall and predicted conditions over time and across the network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    desc,
    explode_outer,
    get,
    grouping_id,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from puddlecast.functions.amounts import round_for_comparison
from puddlecast.functions.labels import DRY
from puddlecast.functions.times import to_month_key, format_month_key
from puddlecast.operators.features import WINDOWS, with_features
from puddlecast.operators.series import (
    cumulative_station_window,
    station_date_window,
    get_latest_rows,
)
from puddlecast.operators.stations import with_area

_CLASS_DAY_COUNT_COLUMNS = ("dry_days", "some_days", "lots_days")
# Grains of the area/month cube, indexed by Spark's grouping ID.
_GRAINS = ["area_month", "area", "month", "network"]


def find_condition_spells(scored: DataFrame) -> DataFrame:
    """Find runs of consecutive dates with the same prediction. A missing date or null prediction ends a run."""
    rain_date = col("rain_date")
    prediction = col("prediction")
    is_consecutive = lag(rain_date).over(station_date_window()) == date_sub(
        rain_date, 1
    )
    is_unchanged = lag(prediction).over(station_date_window()) == prediction
    return (
        scored.withColumn("opens", ~(is_consecutive & is_unchanged).eqNullSafe(True))
        .withColumn(
            "spell_start",
            F.max(when(col("opens"), rain_date)).over(cumulative_station_window()),
        )
        .filter(prediction.isNotNull())
        .groupBy("station_id", "spell_start")
        .agg(
            F.max(rain_date).alias("spell_end"),
            F.max(prediction).alias("prediction"),
            count("*").cast("int").alias("spell_days"),
            F.sum("rainfall_mm").alias("rainfall_mm"),
        )
    )


def days_until_dry(series: DataFrame, prediction: Column) -> DataFrame:
    """Return each station's latest prediction and the number of rain-free days until it is first predicted dry.

    The series is padded with zero-rainfall days until no window frame contains observed rainfall.
    ``days_until_dry`` is null if the track is still not predicted dry by then.
    """
    horizon_days = max(WINDOWS)
    days_ahead = col("days_ahead")
    padded_series = (
        get_latest_rows(series, horizon_days)
        .withColumn(
            "days_ahead",
            explode_outer(
                when(col("recency") == 1, lit(list(range(horizon_days + 1))))
            ),
        )
        .withColumn(
            "rain_date", coalesce(date_add("rain_date", days_ahead), "rain_date")
        )
        .withColumn(
            "rainfall_mm", when(days_ahead > 0, 0.0).otherwise(col("rainfall_mm"))
        )
    )
    return (
        with_features(padded_series)
        .filter(days_ahead.isNotNull())
        .withColumn("prediction", prediction)
        .groupBy("station_id")
        .agg(
            F.min("rain_date").alias("rain_date"),
            min_by("prediction", days_ahead).alias("prediction"),
            F.min(when(col("prediction") == DRY, days_ahead)).alias("days_until_dry"),
        )
    )


def summarise_by_area_month(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate rainfall and predicted conditions by area and month, with subtotals and a network-wide total.

    Daily rows are pre-aggregated by station and month, which shrinks the input to the join and cube about 30-fold.
    """
    station_months = (
        scored.dropna(subset="rainfall_mm")
        .groupBy("station_id", to_month_key(col("rain_date")).alias("month"))
        .agg(
            count("*").alias("days"),
            F.sum("rainfall_mm").alias("total_mm"),
            F.max("rainfall_mm").alias("max_mm"),
            *[
                count_if(col("prediction") == code).alias(name)
                for code, name in enumerate(_CLASS_DAY_COUNT_COLUMNS)
            ],
        )
    )
    metrics = {
        "stations": count_distinct("station_id"),
        "station_days": F.sum("days"),
        "mean_mm": F.sum("total_mm") / F.sum("days"),
        "max_mm": F.max("max_mm"),
        **{name: F.sum(name) for name in _CLASS_DAY_COUNT_COLUMNS},
    }
    return (
        with_area(station_months, stations)
        .cube("area", "month")
        .agg(
            grouping_id().cast("int").alias("level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select(
            get(lit(_GRAINS), "level").alias("grain"),
            coalesce("area", lit("all")).alias("area"),
            when(col("month").isNull(), "all")
            .otherwise(format_month_key(col("month")))
            .alias("rain_month"),
            *metrics,
        )
    )


def rank_wettest_stations_by_area(
    features: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each area's ``top_n`` stations by peak ``rain_7d``, with the earliest date on which the peak occurred."""
    sort_key = struct(
        round_for_comparison(col("rain_7d")).alias("rain_7d"),
        (-unix_date("rain_date")).alias("earliness"),
    )
    peaks = (
        features.dropna(subset="rain_7d")
        .groupBy("station_id")
        .agg(F.max(sort_key).alias("peak"))
        .select(
            "station_id",
            date_from_unix_date(-col("peak.earliness")).alias("rain_date"),
            "peak.rain_7d",
        )
    )
    rank = row_number().over(
        Window.partitionBy("area").orderBy(desc("rain_7d"), "station_id")
    )
    return (
        with_area(peaks, stations)
        .select("area", rank.alias("area_rank"), "station_id", "rain_date", "rain_7d")
        .filter(col("area_rank") <= top_n)
    )
