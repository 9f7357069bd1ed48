"""Rainfall service interfaces used by the jobs, and two table-backed implementations."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    desc,
    lead,
    lit,
    octet_length,
    row_number,
    when,
)

from puddlecast.operators.answers import RESPONSE_ITEM_LIMIT, parse_page_items
from puddlecast.operators.frames import bounded_hash_join, repartition_by_size
from puddlecast.operators.readings import filter_readings_by_date
from puddlecast.operators.refresh_windows import get_overall_date_range, window_days
from puddlecast.schemas import STATION_MEASURE_KEY


class ReadingsService(Protocol):
    """Service interface for scanning readings over a date range."""

    def readings(self, measures_df: DataFrame, start: date, end: date) -> DataFrame:
        """Return all readings for ``measures_df`` from ``start`` to ``end`` inclusive, unmodified and with no row limit.

        The columns are ``station_id``, ``measure_id``, ``date_time`` and ``value_text``. A failed request must fail
        the scan so that missing data is never mistaken for zero rainfall.
        """


class RawResponseService(Protocol):
    """Service interface for fetching raw responses, with one row per page containing ``http_status`` and ``body``.

    Items are never duplicated across pages. A request with no row returned no items. Re-evaluating a result does not
    resend any requests.
    """

    def catalogues(self, stations_df: DataFrame) -> DataFrame:
        """Return pages listing the rainfall measures of each ``station_id``."""

    def answers(self, measures_df: DataFrame, windows_df: DataFrame) -> DataFrame:
        """Return pages for each ``station_id`` and ``measure_id`` that cover the station's windows exactly once.

        Each page has a ``page_no`` and the requested ``start_date`` and ``end_date``, shared by a station's measures.
        """

    def holdings(self, measures_df: DataFrame) -> DataFrame:
        """Return pages of all available readings for each ``station_id`` and ``measure_id``."""


def catalogue_url(root_url: str, station_id: Column) -> Column:
    return concat(lit(f"{root_url}/id/stations/"), station_id, lit("/measures"))


def readings_url() -> Column:
    return concat("measure_id", lit("/readings"))


@dataclass(frozen=True, eq=False)
class ArchiveService:
    """Serves readings from a full archive table of the remote service's data, so no response limit applies."""

    archive: DataFrame

    def readings(self, measures_df: DataFrame, start: date, end: date) -> DataFrame:
        """Read the archive in one scan with the date filter pushed down. Skewed measures are split across tasks."""
        in_range_df = filter_readings_by_date(self.archive, start, end).select(
            *STATION_MEASURE_KEY, "date_time", "value_text"
        )
        return bounded_hash_join(
            in_range_df,
            measures_df.select(*STATION_MEASURE_KEY),
            STATION_MEASURE_KEY,
            "left_semi",
        )


@dataclass(frozen=True, eq=False)
class ReplayService:
    """Joins requests to a log of recorded responses, so that a fetch can be replayed without the remote service."""

    recorded: DataFrame
    root_url: str

    def catalogues(self, stations_df: DataFrame) -> DataFrame:
        requests_df = stations_df.select(
            "station_id", catalogue_url(self.root_url, col("station_id")).alias("url")
        )
        return requests_df.join(self._pages("/measures"), "url").drop("url")

    def answers(self, measures_df: DataFrame, windows_df: DataFrame) -> DataFrame:
        measure_urls_df = measures_df.select(
            *STATION_MEASURE_KEY, readings_url().alias("url")
        )
        days_df = window_days(windows_df).withColumnRenamed("rain_date", "reading_date")
        # Spark estimates the size of days_df from the much smaller windows_df, and would broadcast it without the hint.
        requests_df = days_df.join(measure_urls_df.hint("shuffle_hash"), "station_id")
        pages_df = requests_df.join(
            self._pages("/readings", get_overall_date_range(windows_df)),
            ["url", "reading_date"],
        )
        return pages_df.withColumns(
            dict.fromkeys(["start_date", "end_date"], col("reading_date"))
        ).drop("url")

    def holdings(self, measures_df: DataFrame) -> DataFrame:
        requests_df = measures_df.select(
            *STATION_MEASURE_KEY, readings_url().alias("url")
        )
        return requests_df.join(self._pages("/readings"), "url").drop("url")

    def _pages(
        self, endpoint: str, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Return the latest attempt of each page in ``date_range`` (undated if None) whose preceding pages are all full."""
        request_key = ["url", "reading_date"] if date_range else ["url"]
        offset = col("page_offset")
        reading_date = col("reading_date")
        date_filter = (
            reading_date.between(
                *(lit(str(bound)).cast("date") for bound in date_range)
            )
            if date_range
            else reading_date.isNull()
        )
        is_page_aligned = (offset >= 0) & (offset % RESPONSE_ITEM_LIMIT == 0)
        attempts_df = self.recorded.filter(
            col("url").endswith(endpoint) & date_filter & is_page_aligned
        )
        row_count, body_bytes = attempts_df.agg(
            count("*"), F.sum(octet_length("body"))
        ).first()
        latest_attempts_df = (
            repartition_by_size(attempts_df, request_key, row_count, body_bytes or 0)
            .withColumn(
                "age",
                row_number().over(
                    Window.partitionBy(*request_key, offset).orderBy(desc("answer_id"))
                ),
            )
            .filter(col("age") == 1)
            .select(
                *request_key,
                (offset / RESPONSE_ITEM_LIMIT).cast("int").alias("page_no"),
                "http_status",
                "body",
            )
        )
        page_window = Window.partitionBy(*request_key).orderBy("page_no")
        is_full = when(
            col("followed"), array_size(parse_page_items()) >= RESPONSE_ITEM_LIMIT
        )
        # The pages are already sorted by request key. Hint a sort-merge join so that neither side is broadcast.
        return (
            latest_attempts_df.withColumn(
                "followed", lead("page_no").over(page_window).isNotNull()
            )
            .withColumn(
                "full_before",
                count_if(is_full).over(
                    page_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter(col("full_before") == col("page_no"))
            .drop("followed", "full_before")
            .hint("merge")
        )
