"""Parse, validate and deduplicate raw gauge readings, and aggregate them into daily totals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, max_by, when

from puddlecast.functions.parsing import (
    finite_decimal,
    is_finite_decimal,
    is_service_time,
    iso_date,
    parse_service_date,
    parse_decimal,
    written_time,
)
from puddlecast.operators.frames import aggregate_after_shuffle, with_computed
from puddlecast.schemas import STATION_DAY_KEY, STATION_MEASURE_KEY


def get_invalid_reading_reason() -> Column:
    """Return the reason a raw reading fails validation, or null if it is valid."""
    return (
        when(col("date_time").isNull(), "missing_time")
        .when(~is_service_time(col("date_time")), "bad_time")
        .when(~is_finite_decimal(col("value_text")), "bad_value")
    )


def parse_readings(readings: DataFrame) -> DataFrame:
    """Add ``rain_date`` and ``rainfall_mm`` to every raw reading, null where the source string is invalid."""
    time_text = col("date_time")
    rain_date = when(is_service_time(time_text), parse_service_date(time_text))
    return with_computed(
        readings, rain_date=rain_date, rainfall_mm=finite_decimal(col("value_text"))
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return parsed readings with a valid timestamp and a finite value, keeping negative values and duplicates."""
    time_text = col("date_time")
    value_text = col("value_text")
    return readings.filter(
        is_service_time(time_text) & is_finite_decimal(value_text)
    ).select(
        *STATION_MEASURE_KEY,
        written_time(time_text).alias("reading_at"),
        parse_service_date(time_text).alias("rain_date"),
        parse_decimal(value_text).alias("rainfall_mm"),
        "received_at",
    )


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the original rows that :func:`valid_readings` rejects, with a ``reason`` column."""
    return readings.withColumn("reason", get_invalid_reading_reason()).filter(
        col("reason").isNotNull()
    )


def extract_reading_dates(readings: DataFrame) -> DataFrame:
    """Return the station, measure and ``rain_date`` of every reading with a valid timestamp, regardless of value."""
    time_text = col("date_time")
    return readings.filter(is_service_time(time_text)).select(
        *STATION_MEASURE_KEY, parse_service_date(time_text).alias("rain_date")
    )


def filter_readings_by_date(readings: DataFrame, start: date, end: date) -> DataFrame:
    """Return raw readings whose ``date_time`` starts with a date from ``start`` through ``end``, ignoring the suffix.

    Both range predicates compare the raw string, so they are pushed down to the Parquet scan.
    """
    time_text = col("date_time")
    exclusive_end = f"{end.isoformat()[:8]}{end.day + 1:02d}"
    return readings.filter(
        (time_text >= start.isoformat())
        & (time_text < exclusive_end)
        & iso_date(time_text.substr(1, 10)).isNotNull()
    )


def days_late() -> Column:
    """Return the number of calendar days between a parsed reading's date and its arrival date."""
    return datediff(col("received_at").cast("date"), "rain_date")


def aggregate_daily_totals(valid: DataFrame) -> DataFrame:
    """Sum rainfall and count readings per station and date, across all measures."""
    return valid.groupBy(*STATION_DAY_KEY).agg(
        F.sum("rainfall_mm").alias("rainfall_mm"), count("*").alias("readings")
    )


def deduplicate_readings(valid: DataFrame) -> DataFrame:
    """Keep the last received value per station, measure and timestamp, breaking ties by the largest value.

    ``deliveries`` and ``delivered_mm`` hold the count and sum including duplicates. Each measure and day (at most
    86,400 timestamps) stays in one partition, so downstream daily sums are partially aggregated before their shuffle.
    """
    return aggregate_after_shuffle(
        valid, [*STATION_MEASURE_KEY, "rain_date"], _get_latest_arrivals
    )


def _get_latest_arrivals(valid: DataFrame) -> DataFrame:
    reading_key = ["station_id", "reading_at", "measure_id", "rain_date"]
    # Aggregate in two steps, because a single max over a struct would force sort aggregation instead of hash aggregation.
    arrivals = valid.groupBy(*reading_key, "received_at").agg(
        F.max("rainfall_mm").alias("rainfall_mm"),
        count("*").alias("deliveries"),
        F.sum("rainfall_mm").alias("delivered_mm"),
    )
    return arrivals.groupBy(*reading_key).agg(
        max_by("rainfall_mm", "received_at").alias("rainfall_mm"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("delivered_mm").alias("delivered_mm"),
    )


def corrected_totals(valid: DataFrame) -> DataFrame:
    """Return deduplicated daily totals alongside the raw sums that include duplicates."""
    return (
        deduplicate_readings(valid)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.sum("rainfall_mm").alias("rainfall_mm"),
            F.sum("delivered_mm").alias("plain_mm"),
            F.sum(col("deliveries") - 1).alias("superseded"),
        )
    )
