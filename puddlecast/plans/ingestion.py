"""Ingestion queries for station catalogues, raw readings, landed API responses and archived files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min

from puddlecast.jobs import archive
from puddlecast.operators import fetches, readings
from puddlecast.operators.stations import stations_without_measures
from puddlecast.plans.inputs import LAST_MONTH_END, LAST_MONTH_START, Inputs
from puddlecast.schemas import STATION_MEASURE_KEY
from puddlecast.session import unique_run_dir
from puddlecast.sources.service import ArchiveService, ReadingsService
from puddlecast.sources.store import Store


def measure_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each station's rainfall measures with their shortest period. Write stations with none to an error store."""
    inputs = Inputs(spark, data_dir)
    error_store = Store(
        spark, output or unique_run_dir(spark, "stations-without-measures")
    )
    error_store.replace(stations_without_measures(inputs.table("stations")))
    return inputs.measures().select(
        *STATION_MEASURE_KEY,
        array_min("periods").alias("period_seconds"),
        "station_measures",
    )


def readings_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = LAST_MONTH_START,
    end: date = LAST_MONTH_END,
    service: ReadingsService | None = None,
) -> DataFrame:
    """Return all raw readings for the catalogued rainfall measures between two dates.

    Readings are loaded from the data directory unless a ``service`` is provided.
    :class:`puddlecast.sources.http_service.HttpService` returns the same rows from the remote API: it splits and
    paginates requests to handle the limit of 10,000 readings per response, and raises if a request fails.
    """
    inputs = Inputs(spark, data_dir)
    return (service or ArchiveService(inputs.finely_split("gauge_readings"))).readings(
        inputs.measures(), start, end
    )


def unpack_fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed JSON responses into one row per reading, with its fetch ID, response number and position."""
    return fetches.explode_items(Inputs(spark, data_dir).table("landed_fetches"))


def clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, store and return the valid readings. Quarantine invalid rows with a rejection reason."""
    raw_df = Inputs(spark, data_dir).table("gauge_readings")
    output_dir = output or unique_run_dir(spark, "clean-readings")
    return archive.store_clean_readings(
        raw_df, f"{output_dir}/readings", f"{output_dir}/quarantine"
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum valid readings per station and day across all measures, without deduplication."""
    return readings.aggregate_daily_totals(Inputs(spark, data_dir).readings())


def corrected_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with resends deduplicated and corrections applied, alongside the uncorrected sums."""
    return readings.corrected_totals(
        readings.valid_readings(Inputs(spark, data_dir).finely_split("gauge_readings"))
    )


def import_history_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived daily rainfall files into a new store and return the imported history."""
    files_df = Inputs(spark, data_dir).table("history_files")
    output_dir = output or unique_run_dir(spark, "import-history")
    return archive.import_history(
        spark, files_df, f"{output_dir}/history", f"{output_dir}/quarantine"
    )


def import_observation_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from the archived form exports into a table of timestamps and classes, and return it."""
    files_df = Inputs(spark, data_dir).table("observation_files")
    output_dir = output or unique_run_dir(spark, "import-forms")
    return archive.import_observations(
        spark, files_df, f"{output_dir}/observations", f"{output_dir}/quarantine"
    )
