"""Store ingestion and maintenance jobs: cleaning, CSV imports and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif

from puddlecast.operators.observations import parse_reports
from puddlecast.operators.readings import filter_invalid_readings, valid_readings
from puddlecast.operators.series import compact_history_lines
from puddlecast.schemas import SERIES_COLUMNS, TABLE_SCHEMAS
from puddlecast.session import cached, run_concurrently
from puddlecast.sources.csv_files import (
    FORM_HEADERS,
    read_form_records,
    parse_history_lines,
    deduplicate_daily_totals,
)
from puddlecast.sources.folders import Folder
from puddlecast.sources.history import HistoryStore, open_daily_store
from puddlecast.sources.store import Store
from puddlecast.sources.tables import empty_table


def store_clean_readings(
    readings: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the typed valid readings. Invalid readings are quarantined unchanged, with a reason."""
    spark = readings.sparkSession
    clean_df, _ = run_concurrently(
        spark,
        lambda: Store(spark, clean_path).replace(valid_readings(readings)),
        lambda: Store(spark, quarantine_path).replace(
            filter_invalid_readings(readings)
        ),
    )
    return clean_df


def import_history(
    spark: SparkSession, files: DataFrame | str, history_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert daily rainfall files into the history and return the stored history.

    ``files`` is a table of files, an export, or a folder of ``<station>.csv`` files; a missing folder is treated as
    empty. Duplicate dates resolve to the last line within a file, and to the greatest path across files.
    """
    if isinstance(files, str) and not Folder(spark, files).exists():
        files = empty_table(spark, TABLE_SCHEMAS["history_files"])
    history = HistoryStore(spark, history_path)
    with cached(parse_history_lines(spark, files)) as lines:
        run_concurrently(
            spark,
            lambda: history.upsert(
                deduplicate_daily_totals(_filter_accepted_records(lines))
            ),
            lambda: Store(spark, quarantine_path).replace(
                _filter_rejected_records(lines)
            ),
        )
    return history.series()


def import_observations(
    spark: SparkSession,
    files: DataFrame | str,
    observations_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Parse form exports into a typed observations table and return the stored table.

    ``files`` is a table of files or a folder with a subfolder per station; a missing folder is an error.
    """
    parsed_df = parse_reports(read_form_records(spark, files))
    reason = coalesce("file_fault", nullif("status", lit("ok")))
    columns = ["file_path", "station_id", "observed_at", "target"]
    with cached(parsed_df.drop(*FORM_HEADERS).withColumn("reason", reason)) as records:
        stored_df, _ = run_concurrently(
            spark,
            lambda: Store(spark, observations_path).replace(
                _filter_accepted_records(records).select(*columns)
            ),
            lambda: Store(spark, quarantine_path).replace(
                _filter_rejected_records(records)
            ),
        )
    return stored_df


def compact_history(
    spark: SparkSession, lines_path: str, history_path: str | None = None
) -> DataFrame:
    """Deduplicate to the last line per station and date, in place unless ``history_path`` names another store.

    The old version stays current until the compacted one is fully written. A history maintained by upserts has no
    line ids and is already compact, so its rows are kept along with all their metadata.
    """
    lines = Store(spark, lines_path).read()
    target = open_daily_store(spark, history_path or lines_path)
    if "line_id" in lines.columns:
        return target.replace(compact_history_lines(lines))
    daily_df = lines if target.path == lines_path else target.replace(lines)
    line_defaults = {
        "line_id": lit(None).cast("bigint"),
        "versions": lit(1).cast("bigint"),
    }
    return daily_df.select(*SERIES_COLUMNS).withColumns(line_defaults)


def _filter_accepted_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull())


def _filter_rejected_records(records: DataFrame) -> DataFrame:
    return records.dropna(subset="reason").select(
        "file_path", "station_id", "record_no", "record", "reason"
    )
