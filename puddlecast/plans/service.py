"""Queries that fetch from the rainfall service. Recorded responses are replayed unless a ``service`` is provided."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from puddlecast.jobs import landing
from puddlecast.operators.refresh_windows import resolve_refresh_window
from puddlecast.plans.inputs import RUN_TIME, Inputs
from puddlecast.session import unique_run_dir
from puddlecast.sources.service import RawResponseService
from puddlecast.sources.store import Store


def fetch_live_service(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    service: RawResponseService | None = None,
    output: str | None = None,
) -> DataFrame:
    """Land the last week for every station plus all requested windows, and return per-station status and counts."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "landing")
    default_window = resolve_refresh_window(today=run_time.date())
    windows_df = landing.build_fetch_windows(
        inputs.table("stations"), *default_window, inputs.table("refresh_requests")
    )
    report_df = landing.land_fetches(
        service or inputs.recorded_service(),
        windows_df,
        f"{output_dir}/landed",
        run_time,
    )
    return Store(spark, f"{output_dir}/report").replace(report_df)


def refresh_from_service(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    service: RawResponseService | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the scheduled refresh end to end. Report each station's added, updated and saved days, or its failure reason."""
    inputs = Inputs(spark, data_dir)
    output_dir = output or unique_run_dir(spark, "service-refresh")
    paths = inputs.history_store(output_dir), f"{output_dir}/report"
    service = service or inputs.recorded_service()
    report_df = landing.refresh_from_service(
        service, inputs.table("stations"), *paths, run_time=run_time
    )
    return report_df.select(
        "station_id", "status", "added_days", "updated_days", "saved_days", "saved_mm"
    )


def empty_fetch_hints(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 8),
    end: date = date(2024, 3, 14),
    service: RawResponseService | None = None,
    output: str | None = None,
) -> DataFrame:
    """For each station with an empty fetch, report the available date range and whether the request falls outside it."""
    inputs = Inputs(spark, data_dir)
    report_path = output or unique_run_dir(spark, "fetch-report")
    report_df = landing.diagnose_empty_fetches(
        service or inputs.recorded_service(),
        inputs.table("stations"),
        start,
        end,
        report_path,
    )
    return report_df.dropna(subset="hint").drop("status", "measures", "readings")
