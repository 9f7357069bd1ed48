"""Ingest data from the rainfall service, either into the landing folder or directly into the history."""

import logging
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from puddlecast.functions.times import to_utc_ntz
from puddlecast.operators.answers import (
    STATUS_OK,
    aggregate_pages_by_day,
    extract_station_measures,
    build_range_hints,
    compute_station_outcomes,
)
from puddlecast.operators.frames import bounded_hash_join, repartition_by_size
from puddlecast.operators.refresh_windows import (
    LATEST,
    LATEST_DAYS,
    get_accepted_windows,
    resolve_refresh_window,
)
from puddlecast.schemas import SERIES_COLUMNS, STATION_MEASURE_KEY, STATION_WINDOW_KEY
from puddlecast.session import checkpoint_dataframe, run_concurrently
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.service import RawResponseService
from puddlecast.sources.store import Store

log = logging.getLogger(__name__)


class FetchResult(NamedTuple):
    """Station ``measures``, response ``pages`` of readings, daily aggregates (``days``) and per-station ``outcomes``."""

    measures: DataFrame
    pages: DataFrame
    days: DataFrame
    outcomes: DataFrame

    def of_sound_stations(self, df: DataFrame) -> DataFrame:
        """Filter out failed stations, whose possibly incomplete totals would otherwise overwrite complete ones."""
        failed_stations = self.outcomes.filter(col("status") != STATUS_OK).select(
            "station_id"
        )
        return bounded_hash_join(df, failed_stations, ["station_id"], "left_anti")


def build_fetch_windows(
    stations: DataFrame, start: date, end: date, requests: DataFrame | None = None
) -> DataFrame:
    """Build one date window per station, plus the windows of any accepted ``requests``."""
    default_windows = stations.select(
        "station_id", lit(start).alias("start_date"), lit(end).alias("end_date")
    )
    return (
        default_windows
        if requests is None
        else default_windows.unionByName(
            get_accepted_windows(requests).drop("request_id")
        )
    )


def fetch_windows(service: RawResponseService, windows: DataFrame) -> FetchResult:
    """Fetch each station's rainfall measures, then their readings within the station's windows."""
    stations = windows.select("station_id").distinct()
    station_measures = checkpoint_dataframe(
        extract_station_measures(service.catalogues(stations))
    )
    measures = station_measures.select(*STATION_MEASURE_KEY).dropna()
    pages = service.answers(measures, windows)
    days = checkpoint_dataframe(aggregate_pages_by_day(pages))
    return FetchResult(
        measures,
        pages,
        days,
        checkpoint_dataframe(
            compute_station_outcomes(stations, station_measures, days)
        ),
    )


def land_fetches(
    service: RawResponseService,
    windows: DataFrame,
    landing_path: str,
    fetched_at: datetime,
) -> DataFrame:
    """Fetch ``windows`` up to the date of ``fetched_at`` and append the raw responses to ``landing_path``.

    A fetch covers all of a station's measures for a range of whole days, with one row per page. Nothing is written for
    a failed station. Returns one row per station with its ``status``, ``measures`` and number of ``readings`` landed.
    """
    fetch_ts = to_utc_ntz(fetched_at)
    fetch = fetch_windows(
        service,
        windows.withColumn("end_date", least("end_date", fetch_ts.cast("date"))),
    )
    day_count, body_bytes = fetch.days.agg(count("*"), F.sum("body_bytes")).first()
    pages = repartition_by_size(
        fetch.of_sound_stations(fetch.pages),
        STATION_WINDOW_KEY,
        day_count,
        body_bytes or 0,
    )
    # This window also colocates a fetch's pages in one file, so a stream over the folder never reads a partial fetch.
    window_spec = Window.partitionBy(*STATION_WINDOW_KEY)
    part_no = row_number().over(window_spec.orderBy("measure_id", "page_no")) - 1
    # A rerun with different responses must get a new fetch_id, or the pages of both runs would be summed together.
    content_hash = bit_xor(xxhash64("measure_id", "page_no", "body")).over(window_spec)
    parts = pages.select(
        xxhash64(*STATION_WINDOW_KEY, fetch_ts, content_hash).alias("fetch_id"),
        "station_id",
        fetch_ts.alias("fetched_at"),
        "start_date",
        "end_date",
        array(struct("measure_id", "http_status", "body")).alias("responses"),
        part_no.alias("part_no"),
    )
    parts.write.mode("append").option("maxRecordsPerFile", 0).parquet(landing_path)
    return fetch.outcomes.withColumn(
        "readings", when(col("status") == STATUS_OK, col("readings")).otherwise(0)
    )


def refresh_from_service(
    service: RawResponseService,
    stations: DataFrame,
    history_path: str,
    report_path: str,
    *,
    mode: str = LATEST,
    days: int = LATEST_DAYS,
    start_date: date | None = None,
    end_date: date | None = None,
    today: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Fetch every station's readings in a date window and upsert their daily totals. Returns the stored report.

    The report has each station's outcome, its counts of added, updated and stored days, and, if it has no readings,
    the hint described in :func:`diagnose_empty_fetches`. A failed station writes no totals and does not affect others.
    Totals are timestamped with ``run_time``, which defaults to now; ``today`` defaults to the date of ``run_time``.
    """
    spark = stations.sparkSession
    run_time = run_time or datetime.now(UTC)
    windows = build_fetch_windows(
        stations,
        *resolve_refresh_window(
            mode, days, start_date, end_date, today or run_time.date()
        ),
    )
    fetch = fetch_windows(service, windows)
    history = HistoryStore(spark, history_path)
    fetch_ts = to_utc_ntz(run_time)
    totals = fetch.of_sound_stations(fetch.days).select(*SERIES_COLUMNS).dropna()
    updates = totals.withColumns(
        {"fetched_at": fetch_ts, "fetch_id": xxhash64("station_id", fetch_ts)}
    )
    _, outcomes = run_concurrently(
        spark,
        lambda: history.upsert(updates),
        lambda: _with_range_hints(service, fetch, windows),
    )
    counts = history.station_counts()
    report = outcomes.join(counts, "station_id", "left").fillna(
        0, counts.drop("station_id").columns
    )
    return _write_report(report, report_path)


def diagnose_empty_fetches(
    service: RawResponseService,
    stations: DataFrame,
    start: date,
    end: date,
    report_path: str,
) -> DataFrame:
    """Fetch a date window and write the report without modifying the history. Returns the stored report.

    For each station that succeeded but returned no readings, the service is probed for all available data. Its
    ``hint`` is then ``probe_failed``, ``no_data``, or ``available`` with the dates and how the window missed them.
    """
    windows = build_fetch_windows(stations, start, end)
    return _write_report(
        _with_range_hints(service, fetch_windows(service, windows), windows),
        report_path,
    )


def _with_range_hints(
    service: RawResponseService, fetch: FetchResult, windows: DataFrame
) -> DataFrame:
    empty_stations = fetch.outcomes.filter(
        (col("status") == STATUS_OK) & (col("readings") == 0)
    )
    available_days = aggregate_pages_by_day(
        service.holdings(fetch.measures.join(empty_stations, "station_id", "left_semi"))
    )
    hints = build_range_hints(
        windows.join(empty_stations, "station_id", "left_semi").distinct(),
        available_days,
    )
    return fetch.outcomes.join(checkpoint_dataframe(hints), "station_id", "left")


def _write_report(report: DataFrame, path: str) -> DataFrame:
    stored_df = Store(report.sparkSession, path).replace(report)
    if empty_count := stored_df.dropna(subset="hint").count():
        log.warning(
            "%d stations had no readings in the window; the report at %s says why",
            empty_count,
            path,
        )
    return stored_df
