"""Refresh, compact, export and inspect the daily history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from puddlecast.jobs import archive, refresh
from puddlecast.operators import fetches, refresh_windows
from puddlecast.operators.series import get_series_tail
from puddlecast.plans.inputs import RUN_TIME, TODAY, Inputs
from puddlecast.schemas import SERIES_COLUMNS
from puddlecast.session import unique_run_dir
from puddlecast.sources.csv_files import read_history_csv, write_history_csv


def refresh_latest(
    spark: SparkSession, data_dir: str, today: date = TODAY, output: str | None = None
) -> DataFrame:
    """Upsert the last week's daily totals and return the history with each row marked added, updated or kept."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "refresh")
    stations = inputs.table("stations")
    readings = inputs.table("gauge_readings")
    return refresh.refresh_history(
        stations,
        readings,
        inputs.history_store(output_dir),
        f"{output_dir}/failures",
        today=today,
    )


def backfill_historical(
    spark: SparkSession, data_dir: str, today: date = TODAY, output: str | None = None
) -> DataFrame:
    """Backfill a new history table from the last 90 days of readings."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "backfill")
    stations = inputs.table("stations")
    readings = inputs.table("gauge_readings")
    return refresh.refresh_history(
        stations,
        readings,
        f"{output_dir}/history",
        f"{output_dir}/failures",
        mode=refresh_windows.HISTORICAL,
        today=today,
    ).drop("origin")


def resolve_refresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each refresh request and resolve the date range of those accepted."""
    resolved = refresh_windows.resolve_requests(
        Inputs(spark, data_dir).table("refresh_requests")
    )
    return resolved.select(
        "request_id", "station_id", "status", "start_date", "end_date", "window_days"
    )


def refresh_requested_windows(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Process all queued refresh requests in a single upsert and return the updated history."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "requested-refresh")
    requests = inputs.table("refresh_requests")
    readings = inputs.table("gauge_readings")
    return refresh.process_refresh_requests(
        requests,
        readings,
        inputs.history_store(output_dir),
        f"{output_dir}/rejected",
        run_time,
    )


def merge_landed_fetches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge landed fetches into the history and return the upserted rows with their fetch ID and previous total."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "merge-fetches")
    upserted = refresh.merge_fetches(
        inputs.fetches(), inputs.history_store(output_dir), f"{output_dir}/quarantine"
    )
    return upserted.select(*SERIES_COLUMNS, "fetch_id", "previous_mm", "origin")


def refresh_audit(
    spark: SparkSession, data_dir: str, today: date = TODAY, output: str | None = None
) -> DataFrame:
    """Audit the daily refresh per station, with fetched, added and updated counts and any failure reason."""
    inputs = Inputs(spark, data_dir)
    path = output or unique_run_dir(spark, "audit")
    tables = map(inputs.table, ("stations", "gauge_readings", "rainfall_history"))
    return refresh.audit_refresh(
        *tables, path, *refresh_windows.resolve_refresh_window(today=today)
    )


def compact_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the history to the latest row per station and date, with a count of its versions."""
    history_path = Inputs(spark, data_dir).path("rainfall_history")
    return archive.compact_history(
        spark, history_path, output or unique_run_dir(spark, "compacted-history")
    )


def export_history_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the history to CSV and read it back with per-station line numbers."""
    path = output or unique_run_dir(spark, "history-export")
    write_history_csv(Inputs(spark, data_dir).series(), path)
    return read_history_csv(spark, path)


def recent_history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest ten stored days, oldest first."""
    return get_series_tail(Inputs(spark, data_dir).series())


def daily_total_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history (SCD Type 2) of each daily total as restated by overlapping fetches."""
    return fetches.build_total_versions(
        fetches.validate_fetches(Inputs(spark, data_dir).fetches())
    )
