"""Resolve the date ranges to refresh, for a single job run or a queue of requests."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from puddlecast.functions.parsing import iso_date
from puddlecast.operators.frames import BROADCAST_ROWS, salted_join, with_computed
from puddlecast.operators.readings import parse_readings, filter_readings_by_date
from puddlecast.operators.series import cumulative_station_window
from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY, STATION_WINDOW_KEY

# The refresh modes and their default lookback in days.
LATEST = "latest"
HISTORICAL = "historical"
LATEST_DAYS = 7
HISTORICAL_DAYS = 90


def resolve_refresh_window(
    mode: str = LATEST,
    days: int = LATEST_DAYS,
    start_date: date | None = None,
    end_date: date | None = None,
    today: date | None = None,
) -> tuple[date, date]:
    """Return a refresh's start and end dates. ``latest`` looks back from today; ``historical`` uses ``start_date``."""
    today = today or datetime.now(UTC).date()
    start_by_mode = {
        LATEST: today - timedelta(days),
        HISTORICAL: start_date or today - timedelta(HISTORICAL_DAYS),
    }
    if mode not in start_by_mode:
        raise ValueError(
            f"Unknown refresh mode {mode!r}; choose one of {sorted(start_by_mode)}"
        )
    return start_by_mode[mode], end_date or today


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``status`` to each request and, if it is accepted, its window's start date, end date and length in days.

    Dates follow :func:`resolve_refresh_window`, with the request date as ``today``. A malformed date rejects a request
    only if its mode uses that date.
    """

    def parse_date_or_default(name: str, default: Column) -> Column:
        return when(col(name) != "", iso_date(col(name))).otherwise(default)

    request_date = col("requested_at").cast("date")
    mode = coalesce("fetch_mode", lit(LATEST))
    latest_start = date_sub(request_date, coalesce("lookback_days", lit(LATEST_DAYS)))
    historical_start = parse_date_or_default(
        "start_text", date_sub(request_date, HISTORICAL_DAYS)
    )
    requests_with_dates = with_computed(
        requests,
        start_date=when(mode == LATEST, latest_start).otherwise(historical_start),
        end_date=parse_date_or_default("end_text", request_date),
    )
    start = col("start_date")
    end = col("end_date")
    status = (
        when(~mode.isin(LATEST, HISTORICAL), "bad_mode")
        .when(start.isNull() | end.isNull(), "bad_date")
        .otherwise("accepted")
    )
    day_count = greatest(
        unix_date(end).cast("bigint") - unix_date(start) + 1, lit(0)
    ).try_cast("int")
    window_columns = {"start_date": start, "end_date": end, "window_days": day_count}
    return requests_with_dates.withColumn("status", status).withColumns(
        {
            name: when(col("status") == "accepted", value)
            for name, value in window_columns.items()
        }
    )


def get_accepted_windows(requests: DataFrame) -> DataFrame:
    """Return the station and date range of every accepted request."""
    accepted = resolve_requests(requests).filter(col("status") == "accepted")
    return accepted.select("request_id", "station_id", "start_date", "end_date")


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the original rows of rejected requests, with a ``reason`` column."""
    rejected = resolve_requests(requests).filter(col("status") != "accepted")
    return rejected.select(*requests.columns, col("status").alias("reason"))


def aggregate_daily_totals_in_windows(
    valid: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return one daily total per station and date covered by any of that station's windows.

    To avoid exploding windows into dates or using a range join, each window is unioned in at its start date. A date is
    covered if the running maximum of ``end_date`` is on or after it.
    """
    window_starts = windows.select(
        "station_id", col("start_date").alias("rain_date"), "end_date"
    )
    return (
        valid.select(*SERIES_COLUMNS)
        .unionByName(window_starts, allowMissingColumns=True)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.sum("rainfall_mm").alias("rainfall_mm"),
            F.max("end_date").alias("end_date"),
        )
        .withColumn(
            "covered_through", F.max("end_date").over(cumulative_station_window())
        )
        .filter(
            col("rainfall_mm").isNotNull()
            & (col("rain_date") <= col("covered_through"))
        )
        .select(*SERIES_COLUMNS)
    )


def scan_readings_for_windows(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Prefilter raw readings to those that ``windows`` could cover, then parse them.

    The overall date range is pushed down to the scan. Readings are also filtered by station if the station list is
    small enough to broadcast.
    """
    station_ids = windows.select("station_id").distinct()
    filtered_readings = filter_readings_by_date(
        readings, *get_overall_date_range(windows)
    )
    if station_ids.count() <= BROADCAST_ROWS:
        filtered_readings = filtered_readings.join(
            broadcast(station_ids), "station_id", "left_semi"
        )
    return parse_readings(filtered_readings).select(*SERIES_COLUMNS).dropna()


def get_overall_date_range(windows: DataFrame) -> tuple[date, date]:
    """Return the first and last date covered by any window, or the empty range ``(date.max, date.min)`` if none."""
    non_empty_windows = windows.filter(col("start_date") <= col("end_date"))
    first_day, last_day = non_empty_windows.agg(
        F.min(unix_date("start_date")), F.max(unix_date("end_date"))
    ).first()
    return (
        (date.max, date.min)
        if first_day is None
        else (_unix_day_to_clamped_date(first_day), _unix_day_to_clamped_date(last_day))
    )


def _unix_day_to_clamped_date(unix_day: int) -> date:
    return date.fromordinal(
        min(max(date(1970, 1, 1).toordinal() + unix_day, 1), date.max.toordinal())
    )


def split_windows_into_slices(
    windows: DataFrame, keys: list[str], days: int
) -> DataFrame:
    """Split windows into fixed buckets of ``days``, merging overlapping or adjacent slices per key and bucket."""
    first_day = unix_date("start_date")
    last_day = unix_date("end_date")
    bucket_start = explode(
        sequence(first_day - pmod(first_day, lit(days)), last_day, lit(days))
    )
    bucket_window = Window.partitionBy(*keys, "cell").orderBy("first")
    is_after_gap = (
        col("first")
        > F.max("last").over(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
        + 1
    )
    return (
        windows.filter(first_day <= last_day)
        .withColumn("cell", bucket_start)
        .groupBy(*keys, "cell", greatest(first_day, "cell").alias("first"))
        .agg(F.max(least(last_day, col("cell") + days - 1)).alias("last"))
        .withColumn("after_gap", is_after_gap)
        .withColumn("slice", count_if("after_gap").over(bucket_window))
        .groupBy(*keys, "cell", "slice")
        .agg(
            date_from_unix_date(F.min("first")).alias("start_date"),
            date_from_unix_date(F.max("last")).alias("end_date"),
        )
        .drop("cell", "slice")
    )


def window_days(windows: DataFrame) -> DataFrame:
    """Explode windows into distinct station and date pairs."""
    dates = explode(sequence("start_date", "end_date")).alias("rain_date")
    return split_windows_into_slices(windows, ["station_id"], HISTORICAL_DAYS).select(
        "station_id", dates
    )


def compute_window_coverage(windows: DataFrame, dated_readings: DataFrame) -> DataFrame:
    """Count the readings in each window, and flag windows with none that start before or end after the station's data.

    A window's count is the difference between the station's cumulative counts at its two boundaries (a prefix sum), so
    the cost scales with distinct windows plus days rather than their product.
    """
    signed_boundaries = array(
        struct(date_sub("start_date", 1).alias("rain_date"), lit(-1).alias("sign")),
        struct(col("end_date").alias("rain_date"), lit(1).alias("sign")),
    )
    boundaries = (
        windows.select(*STATION_WINDOW_KEY)
        .distinct()
        .select("*", inline(signed_boundaries))
    )
    station_window = Window.partitionBy("station_id")
    reading_date = when(col("readings") > 0, col("rain_date"))
    cumulative_counts = (
        dated_readings.select(*STATION_DAY_KEY, lit(1).alias("readings"))
        .unionByName(boundaries.select(*STATION_DAY_KEY, lit(0).alias("readings")))
        .groupBy(*STATION_DAY_KEY)
        .agg(F.sum("readings").alias("readings"))
        .select(
            *STATION_DAY_KEY,
            F.sum("readings").over(cumulative_station_window()).alias("so_far"),
            F.min(reading_date).over(station_window).alias("earliest_date"),
            F.max(reading_date).over(station_window).alias("latest_date"),
        )
    )
    window_counts = (
        boundaries.join(cumulative_counts, STATION_DAY_KEY)
        .groupBy(*STATION_WINDOW_KEY, "earliest_date", "latest_date")
        .agg(greatest(F.sum(col("sign") * col("so_far")), lit(0)).alias("readings"))
    )
    is_empty = col("readings") == 0
    return salted_join(windows, window_counts, STATION_WINDOW_KEY).select(
        "request_id",
        "station_id",
        "readings",
        "earliest_date",
        "latest_date",
        (is_empty & (col("start_date") < col("earliest_date")))
        .eqNullSafe(True)
        .alias("starts_before"),
        (is_empty & (col("end_date") > col("latest_date")))
        .eqNullSafe(True)
        .alias("ends_after"),
    )
