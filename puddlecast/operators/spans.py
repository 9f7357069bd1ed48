"""Sessionise a station's events into spans with no gap longer than a given number of hours."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from puddlecast.functions.times import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    seconds_between,
)


def gap_exceeds_hours(hours: int, start: Column, end: Column) -> Column:
    """Return whether ``end`` is more than ``hours`` after ``start``."""
    return seconds_between(start, end) > hours * SECONDS_PER_HOUR


def aggregate_to_spans(
    events: DataFrame,
    time_column: str,
    max_gap_hours: int,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one span (``first_at``, ``last_at`` and ``totals``) per station and time bucket.

    Buckets are ``max_gap_hours`` wide, so no gap within one can exceed the limit and the pre-aggregation is lossless.
    It leaves even the busiest station only a few rows per day for :func:`merge_spans` to sort.
    """
    time_bucket = floor(
        to_epoch_seconds(col(time_column)) / (max_gap_hours * SECONDS_PER_HOUR)
    )
    return (
        events.groupBy("station_id", time_bucket.alias("slot"))
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            *[total.alias(name) for name, total in totals.items()],
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, max_gap_hours: int, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge a station's spans that overlap or are at most ``max_gap_hours`` apart, summing their ``totals``."""
    station_window = Window.partitionBy("station_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", gap_exceeds_hours(max_gap_hours, max_previous_end, col("first_at"))
        )
        .withColumn("span_no", count_if("opens").over(station_window))
        .groupBy("station_id", "span_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *[F.sum(name).alias(name) for name in totals],
        )
        .drop("span_no")
    )
