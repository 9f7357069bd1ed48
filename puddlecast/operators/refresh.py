"""Compute the daily totals that a refresh upserts into the history, and its per-station audit counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from puddlecast.operators.readings import parse_readings, filter_readings_by_date
from puddlecast.operators.stations import (
    count_rainfall_measures,
    explode_rainfall_measures,
    stations_without_measures,
)
from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY, STATION_MEASURE_KEY


def fetched_days(
    stations: DataFrame, readings: DataFrame, start: date, end: date
) -> DataFrame:
    """Count and sum readings by day for each station's catalogued rainfall measures within a date range.

    Readings with a malformed timestamp are counted under a null date. Any such reading flags the whole station as
    ``bad_time`` and nulls its totals, because the day it belongs to may be incomplete. Readings are aggregated by day
    before the catalogue join, so raw readings are never shuffled.
    """
    return (
        parse_readings(filter_readings_by_date(readings, start, end))
        .groupBy(*STATION_MEASURE_KEY, "rain_date")
        .agg(count("*").alias("readings"), F.sum("rainfall_mm").alias("rainfall_mm"))
        .join(explode_rainfall_measures(stations), STATION_MEASURE_KEY, "left_semi")
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("rainfall_mm").alias("rainfall_mm"),
        )
        .withColumn(
            "bad_time",
            F.max(col("rain_date").isNull()).over(Window.partitionBy("station_id")),
        )
        .withColumn("rainfall_mm", when(~col("bad_time"), col("rainfall_mm")))
    )


def get_totals_to_upsert(fetched: DataFrame) -> DataFrame:
    """Return the non-null totals from :func:`fetched_days` to upsert into the history."""
    return fetched.filter(col("rainfall_mm").isNotNull()).select(*SERIES_COLUMNS)


def find_failed_stations(stations: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the stations that failed to refresh, with a ``reason`` column."""
    bad_time_stations = fetched.filter(col("rain_date").isNull()).select(
        "station_id", lit("bad_time").alias("reason")
    )
    return stations_without_measures(stations).unionByName(bad_time_stations)


def compute_refresh_counts(
    stations: DataFrame, fetched: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each registered station's refresh status, fetch counts, and number of days updated or inserted."""
    is_fetched = col("rainfall_mm").isNotNull()
    is_stored = col("stored").isNotNull()
    station_counts = (
        history.select(*STATION_DAY_KEY, lit(True).alias("stored"))
        .unionByName(fetched, allowMissingColumns=True)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("stored", "readings", "rainfall_mm", "bad_time")
            ]
        )
        .groupBy("station_id")
        .agg(
            F.max("bad_time").alias("bad_time"),
            F.sum("readings").alias("readings"),
            count_if(is_fetched).alias("fetched_days"),
            count_if(is_stored).alias("existing_days"),
            count_if(is_fetched & is_stored).alias("updated_days"),
            count_if(is_fetched & ~is_stored).alias("added_days"),
            count_if(is_fetched | is_stored).alias("saved_days"),
        )
    )
    count_columns = [
        "measures",
        "readings",
        "fetched_days",
        "existing_days",
        "updated_days",
        "added_days",
        "saved_days",
    ]
    status = (
        when(col("measures") == 0, "no_measures")
        .when(col("bad_time"), "bad_time")
        .otherwise("ok")
    )
    audit = (
        count_rainfall_measures(stations)
        .join(station_counts, "station_id", "left")
        .fillna(0, count_columns)
    )
    return audit.select("station_id", status.alias("status"), *count_columns)
