"""Jobs that refresh the daily history. Upserts are idempotent, so every job is safe to rerun after an interruption."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from puddlecast.functions.times import to_utc_ntz
from puddlecast.operators import fetches as landed
from puddlecast.operators import refresh, refresh_windows
from puddlecast.session import cached, run_concurrently
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_station_dataframe


def refresh_history(
    stations: DataFrame,
    readings: DataFrame,
    history_path: str,
    failures_path: str,
    *,
    mode: str = refresh_windows.LATEST,
    days: int = refresh_windows.LATEST_DAYS,
    start_date: date | None = None,
    end_date: date | None = None,
    today: date | None = None,
    run_time: datetime | None = None,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert the daily totals of the readings in a date window, for all stations or those in ``station_ids``.

    Stations with no rainfall measure or a malformed timestamp are written to ``failures_path`` and do not affect others.
    Fetches older than ``run_time`` (default: the start of ``today``, or now) cannot overwrite the new totals.
    Returns the full stored history, with each day marked as added, updated or kept.
    """
    spark = stations.sparkSession
    run_time = run_time or (
        datetime.combine(today, time()) if today else datetime.now(UTC)
    )
    start, end = refresh_windows.resolve_refresh_window(
        mode, days, start_date, end_date, today or run_time.date()
    )
    if station_ids is not None:
        stations = create_station_dataframe(spark, station_ids).join(
            stations, "station_id", "left"
        )
        readings = readings.filter(col("station_id").isin(*station_ids))
    history = HistoryStore(spark, history_path)
    with cached(refresh.fetched_days(stations, readings, start, end)) as fetched_df:
        run_concurrently(
            spark,
            lambda: history.upsert(
                refresh.get_totals_to_upsert(fetched_df).withColumn(
                    "fetched_at", to_utc_ntz(run_time)
                )
            ),
            lambda: Store(spark, failures_path).replace(
                refresh.find_failed_stations(stations, fetched_df)
            ),
        )
    return history.with_origin()


def process_refresh_requests(
    requests: DataFrame,
    readings: DataFrame,
    history_path: str,
    rejected_path: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply queued refresh requests as one upsert at ``run_time`` and return the history with each day's origin."""
    spark = requests.sparkSession
    history = HistoryStore(spark, history_path)
    windows = refresh_windows.get_accepted_windows(requests)
    totals = refresh_windows.aggregate_daily_totals_in_windows(
        refresh_windows.scan_readings_for_windows(readings, windows), windows
    )
    run_concurrently(
        spark,
        lambda: history.upsert(
            totals.withColumn("fetched_at", to_utc_ntz(run_time or datetime.now(UTC)))
        ),
        lambda: Store(spark, rejected_path).replace(
            refresh_windows.get_rejected_requests(requests)
        ),
    )
    return history.with_origin()


def merge_fetches(
    fetches: DataFrame, history_path: str, quarantine_path: str, tag: str | None = None
) -> DataFrame:
    """Upsert the daily totals of landed fetches and return the written days with their previous values.

    The latest fetch for a day wins regardless of merge order. Each invalid fetch is quarantined only once.
    """
    history = HistoryStore(fetches.sparkSession, history_path)
    upsert_fetches(
        fetches,
        history,
        open_quarantine_store(fetches.sparkSession, quarantine_path),
        tag,
    )
    return history.last_written()


def open_quarantine_store(
    spark: SparkSession, path: str, keep_versions: int | None = None
) -> Store:
    return Store(
        spark, path, col("fetched_at").cast("date"), keep_versions=keep_versions
    )


def upsert_fetches(
    fetches: DataFrame, history: HistoryStore, quarantine: Store, tag: str | None
) -> None:
    with cached(landed.validate_fetches(fetches)) as validated_df:
        run_concurrently(
            fetches.sparkSession,
            lambda: history.upsert(landed.newest_totals(validated_df), tag),
            lambda: quarantine.upsert(
                landed.get_rejected_fetches(validated_df), ["fetch_id"]
            ),
        )


def audit_refresh(
    stations: DataFrame,
    readings: DataFrame,
    history: DataFrame,
    audit_path: str,
    start: date,
    end: date,
) -> DataFrame:
    """Dry-run a refresh: write per-station counts of what it would fetch, add and update. The history is unchanged."""
    counts = refresh.compute_refresh_counts(
        stations, refresh.fetched_days(stations, readings, start, end), history
    )
    return Store(stations.sparkSession, audit_path).replace(counts)
