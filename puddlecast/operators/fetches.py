"""Transformations of raw rainfall API responses: one row per delivered fetch, with a JSON body per measure.

A large fetch arrives as several rows of one response each, numbered from 0 by ``part_no``; otherwise that is null.

Response bodies are by far the largest part of a fetch. Wherever the result is smaller than the bodies, they are
parsed and reduced within their own row, and only the result is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    exists,
    flatten,
    get,
    inline_outer,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from puddlecast.functions.amounts import round_for_comparison
from puddlecast.functions.envelopes import READING_ITEMS_SCHEMA, parse_envelope_items
from puddlecast.functions.parsing import (
    finite_decimal,
    is_service_time,
    parse_service_date,
)
from puddlecast.operators.answers import RESPONSE_ITEM_LIMIT, HTTP_OK
from puddlecast.operators.frames import spread, with_computed
from puddlecast.operators.running_totals import assign_range_buckets
from puddlecast.schemas import STATION_DAY_KEY

_PART = ["fetch_id", "part_no"]


def _parse_response_items(response: Column) -> Column:
    return when(
        response["http_status"] == HTTP_OK,
        parse_envelope_items(response["body"], READING_ITEMS_SCHEMA),
    )


def _get_failure_reason(status: Column, items: Column) -> Column:
    def has_invalid_timestamp(item: Column) -> Column:
        return item["dateTime"].isNotNull() & ~is_service_time(item["dateTime"])

    return (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(items.isNull(), "bad_json")
        .when(exists(items, has_invalid_timestamp), "bad_time")
    )


def _explode_responses(fetches: DataFrame) -> DataFrame:
    responses_df = fetches.select(
        *_PART, "station_id", posexplode("responses").alias("index", "response")
    )
    return with_computed(
        responses_df, items=_parse_response_items(col("response"))
    ).select(
        "fetch_id",
        (coalesce("part_no", lit(0)) + col("index") + 1).alias("response_no"),
        "station_id",
        "response.measure_id",
        "response.http_status",
        "items",
    )


def explode_items(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches and return one row per item of every parseable response, with its position in the fetch."""
    return (
        _explode_responses(spread(fetches, *_PART).dropDuplicates(_PART))
        .select("*", posexplode("items").alias("index", "item"))
        .select(
            "fetch_id",
            "response_no",
            (col("index") + 1).alias("item_no"),
            "station_id",
            "measure_id",
            col("item.dateTime").alias("date_time"),
            finite_decimal(col("item.value")).alias("rainfall_mm"),
        )
    )


def classify_responses(fetches: DataFrame) -> DataFrame:
    """Return one row per response, classified as failed, empty, truncated at the API's item limit, or ok."""
    item_count = array_size("items")
    size_status = (
        when(item_count == 0, "empty")
        .when(item_count >= RESPONSE_ITEM_LIMIT, "capped")
        .otherwise("ok")
    )
    outcome = coalesce(
        _get_failure_reason(col("http_status"), col("items")), size_status
    )
    return (
        _explode_responses(spread(fetches))
        .withColumns({"outcome": outcome, "item_count": item_count})
        .drop("http_status", "items")
        .distinct()
    )


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Add each row's rejection ``reason`` or, if all its responses are valid, its daily ``totals``.

    One invalid response rejects the whole fetch, because totals missing a measure would overwrite complete ones. Only
    rejected fetches keep their ``responses``.
    """

    def parse_response(response: Column) -> Column:
        return struct(
            response["http_status"].alias("status"),
            _parse_response_items(response).alias("items"),
        )

    def parse_reading(item: Column) -> Column:
        return struct(
            parse_service_date(item["dateTime"]).alias("day"),
            finite_decimal(item["value"]).alias("value"),
        )

    if "part_no" not in fetches.columns:
        fetches = fetches.withColumn("part_no", lit(None).cast("int"))
    parsed_df = with_computed(
        spread(fetches), answers=transform("responses", parse_response)
    )
    failure_reasons = transform(
        "answers",
        lambda response: _get_failure_reason(response["status"], response["items"]),
    )
    readings = transform(flatten(col("answers.items")), parse_reading)
    valid_readings = F.filter(
        readings,
        lambda reading: reading["day"].isNotNull() & reading["value"].isNotNull(),
    )
    validated_df = with_computed(
        parsed_df,
        reason=get(array_compact(failure_reasons), 0),
        readings=sort_array(valid_readings),
    )
    arrays_df = with_computed(
        validated_df, days=col("readings.day"), values=col("readings.value")
    )
    is_rejected = col("reason").isNotNull()
    return arrays_df.select(
        *fetches.drop("responses").columns,
        when(is_rejected, col("responses")).alias("responses"),
        "reason",
        when(~is_rejected, _sum_by_day(col("days"), col("values"))).alias("totals"),
    )


def _sum_by_day(sorted_days: Column, values: Column) -> Column:
    """Sum ``values`` by day. The arrays are parallel and sorted, so each day's values form one contiguous slice."""

    def sum_slice(start: Column, next_start: Column) -> Column:
        day_values = F.slice(
            values, start, coalesce(next_start, size(values) + 1) - start
        )
        rainfall = aggregate(day_values, lit(0.0), lambda acc, value: acc + value)
        return struct(
            element_at(sorted_days, start).alias("rain_date"),
            rainfall.alias("rainfall_mm"),
        )

    starts = transform(
        array_distinct(sorted_days),
        lambda day: array_position(sorted_days, day).cast("int"),
    )
    return zip_with(starts, F.slice(starts, 2, size(values)), sum_slice)


def get_rejected_fetches(validated_df: DataFrame) -> DataFrame:
    """Return the rejected fetches or parts, deduplicated and in their raw form, with the rejection ``reason``."""
    return (
        validated_df.filter(col("reason").isNotNull())
        .drop("totals")
        .dropDuplicates(_PART)
    )


def fetch_totals(validated_df: DataFrame) -> DataFrame:
    """Return one total per fetch and date, excluding fetches with any rejected part."""
    group_key = [*STATION_DAY_KEY, "fetched_at", "fetch_id"]
    return (
        validated_df.select(
            "station_id", "fetched_at", *_PART, "reason", inline_outer("totals")
        )
        .distinct()
        .withColumn("faults", count("reason").over(Window.partitionBy("fetch_id")))
        .filter((col("faults") == 0) & col("rain_date").isNotNull())
        .groupBy(*group_key)
        .agg(F.sum("rainfall_mm").alias("rainfall_mm"))
    )


def newest_totals(validated_df: DataFrame) -> DataFrame:
    """Return the latest total from a valid fetch for each station and date. Duplicate deliveries have no effect."""
    latest = F.max(struct("fetched_at", "fetch_id", "rainfall_mm"))
    return (
        fetch_totals(validated_df)
        .groupBy(*STATION_DAY_KEY)
        .agg(latest.alias("newest"))
        .select(*STATION_DAY_KEY, "newest.*")
    )


def build_total_versions(validated_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each daily total, with the source fetch and validity interval of every version.

    A station can have any number of fetches, even with the same timestamp, so they are sorted within evenly sized range
    buckets. One summary row per bucket then provides its version offset and the start time of the next version.
    """
    bucket_key = [*STATION_DAY_KEY, "range"]
    within_bucket_window = Window.partitionBy(*bucket_key).orderBy(
        "fetched_at", "fetch_id"
    )
    totals_df = fetch_totals(validated_df).withColumn(
        "rainfall_mm", round_for_comparison(col("rainfall_mm"))
    )
    changes_df = (
        assign_range_buckets(
            totals_df, [*STATION_DAY_KEY, "fetched_at", "fetch_id"], "range"
        )
        .withColumn("before", lag("rainfall_mm").over(within_bucket_window))
        .filter(~col("rainfall_mm").eqNullSafe(col("before")))
        .withColumns(
            {
                "place": row_number().over(within_bucket_window),
                "next_at": lead("fetched_at").over(within_bucket_window),
            }
        )
    )

    is_first = col("place") == 1
    across_buckets_window = Window.partitionBy(*STATION_DAY_KEY).orderBy("range")
    prior_buckets_window = across_buckets_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A bucket's first total is not a new version if it equals the previous bucket's last total.
    repeats_previous = (
        col("first_mm")
        .eqNullSafe(lag("last_mm").over(across_buckets_window))
        .cast("int")
    )
    version_count = col("changes") - col("repeats")
    first_valid_from = when(col("repeats") == 1, col("second_at")).otherwise(
        col("first_at")
    )
    buckets_df = (
        changes_df.groupBy(*bucket_key)
        .agg(
            F.max("place").alias("changes"),
            min_by("rainfall_mm", "place").alias("first_mm"),
            max_by("rainfall_mm", "place").alias("last_mm"),
            F.min("fetched_at").alias("first_at"),
            F.min(when(is_first, col("next_at"))).alias("second_at"),
        )
        .withColumn("repeats", repeats_previous)
        .filter(version_count > 0)
        .select(
            *bucket_key,
            "repeats",
            coalesce(F.sum(version_count).over(prior_buckets_window), lit(0)).alias(
                "earlier_versions"
            ),
            lead(first_valid_from).over(across_buckets_window).alias("next_opening"),
        )
    )
    return (
        changes_df.join(buckets_df, bucket_key)
        .filter(col("place") > col("repeats"))
        .select(
            *STATION_DAY_KEY,
            (col("earlier_versions") + col("place") - col("repeats"))
            .cast("int")
            .alias("version_no"),
            "rainfall_mm",
            "fetch_id",
            col("fetched_at").alias("valid_from"),
            coalesce("next_at", "next_opening").alias("valid_to"),
        )
    )
