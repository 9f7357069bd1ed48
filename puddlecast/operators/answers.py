"""Parse and summarise the API responses of one fetch. Each page is reduced before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    posexplode_outer,
    when,
)

from puddlecast.functions.envelopes import (
    MEASURE_ITEMS_SCHEMA,
    READING_ITEMS_SCHEMA,
    parse_envelope_items,
)
from puddlecast.functions.parsing import (
    finite_decimal,
    is_service_time,
    parse_service_date,
)
from puddlecast.operators.frames import with_computed
from puddlecast.schemas import STATION_DAY_KEY, STATION_MEASURE_KEY

HTTP_OK = 200
# The API truncates a response after this many items.
RESPONSE_ITEM_LIMIT = 10_000

STATUS_OK = "ok"


def parse_page_items(items_schema: str = READING_ITEMS_SCHEMA) -> Column:
    """Parse the items of a page, returning null if the request failed or the body is not a JSON object."""
    return when(
        col("http_status") == HTTP_OK, parse_envelope_items(col("body"), items_schema)
    )


def extract_station_measures(catalogues: DataFrame) -> DataFrame:
    """Return each station's distinct measures. Failed or empty pages are grouped under a null ``measure_id``.

    The API has already filtered the measures by parameter, so only each item's ``@id`` is needed.
    """
    items_df = _with_items(catalogues, MEASURE_ITEMS_SCHEMA).withColumn(
        "measure_id", col("item")["@id"]
    )
    return items_df.groupBy(*STATION_MEASURE_KEY).agg(
        *_aggregate_flags("refused", "unreadable")
    )


def aggregate_pages_by_day(pages: DataFrame) -> DataFrame:
    """Count and sum readings by station and date. Failed pages and invalid timestamps are grouped under a null date.

    ``body_bytes`` counts each page once, under the date of its first item.
    """
    timestamp = col("item.dateTime")
    return (
        with_computed(
            _with_items(pages, READING_ITEMS_SCHEMA),
            rain_date=when(is_service_time(timestamp), parse_service_date(timestamp)),
        )
        .withColumn("bad_time", timestamp.isNotNull() & col("rain_date").isNull())
        .groupBy(*STATION_DAY_KEY)
        .agg(
            count("item_no").alias("readings"),
            F.sum(finite_decimal(col("item.value"))).alias("rainfall_mm"),
            *_aggregate_flags("refused", "unreadable", "bad_time"),
            F.sum(when(col("item_no") > 0, 0).otherwise(col("body_bytes"))).alias(
                "body_bytes"
            ),
        )
    )


def compute_station_outcomes(
    stations: DataFrame, measures: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Return each station's ``status`` (``ok`` or its most severe error) and its ``measures`` and ``readings`` counts."""
    status = (
        when(F.max("refused"), "http_error")
        .when(F.max("unreadable"), "bad_json")
        .when(count("measure_id") == 0, "no_measures")
        .when(F.max("bad_time"), "bad_time")
        .otherwise(STATUS_OK)
    )
    return (
        stations.select("station_id")
        .unionByName(measures, allowMissingColumns=True)
        .unionByName(daily_totals, allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            status.alias("status"),
            count("measure_id").cast("int").alias("measures"),
            coalesce(F.sum("readings"), lit(0)).alias("readings"),
        )
    )


def build_range_hints(windows: DataFrame, available_days: DataFrame) -> DataFrame:
    """Compare each station's single empty request window with the date range available from the API."""
    date_ranges_df = available_days.groupBy("station_id").agg(
        *_aggregate_flags("unreadable"),
        F.min("rain_date").alias("earliest_date"),
        F.max("rain_date").alias("latest_date"),
    )
    earliest = col("earliest_date")
    latest = col("latest_date")
    hint = (
        when(col("unreadable"), "probe_failed")
        .when(earliest.isNull(), "no_data")
        .otherwise("available")
    )
    details = {
        "earliest_date": earliest,
        "latest_date": latest,
        "starts_before": col("start_date") < earliest,
        "ends_after": col("end_date") > latest,
    }
    detail_cols = [
        when(hint == "available", value).alias(name) for name, value in details.items()
    ]
    return windows.join(date_ranges_df, "station_id", "left").select(
        "station_id", hint.alias("hint"), *detail_cols
    )


def _with_items(pages: DataFrame, items_schema: str) -> DataFrame:
    return with_computed(
        pages, items=parse_page_items(items_schema), body_bytes=octet_length("body")
    ).select(
        "station_id",
        "body_bytes",
        (~col("http_status").eqNullSafe(HTTP_OK)).alias("refused"),
        col("items").isNull().alias("unreadable"),
        posexplode_outer("items").alias("item_no", "item"),
    )


def _aggregate_flags(*flags: str) -> list[Column]:
    return [F.max(name).alias(name) for name in flags]
