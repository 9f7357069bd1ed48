"""Read the rainfall history and runners' reports from a DataFrame, a versioned store, Parquet files or CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from puddlecast.operators.series import repartition_by_station, build_daily_series
from puddlecast.schemas import SERIES_COLUMNS
from puddlecast.sources import csv_files
from puddlecast.sources.folders import Folder
from puddlecast.sources.store import Store

Source = DataFrame | str


def read_series(spark: SparkSession, history: Source) -> DataFrame:
    """Read the history as one total per station and date. Raise an error if it is missing or empty.

    A DataFrame may contain daily series, history lines or whole CSV files. For CSV files, the station ID comes from
    the ``station_id`` column if there is one, as in an export, and otherwise from the file name.
    """
    if _is_csv(spark, history):
        history_df = csv_files.parse_history_lines(spark, history).filter(
            col("reason").isNull()
        )
        series_df = csv_files.deduplicate_daily_totals(history_df)
    else:
        history_df = _resolve_table(spark, history)
        series_df = (
            build_daily_series(history_df)
            if "line_id" in history_df.columns
            else repartition_by_station(history_df.select(*SERIES_COLUMNS))
        )
    if history_df.isEmpty():
        raise ValueError(f"The history at {history} is empty")
    return series_df


def read_observations(
    spark: SparkSession, observations: Source, series_df: DataFrame
) -> DataFrame:
    """Read the runners' reports without validating them. A missing path raises; CSV files missing a column are skipped.

    For exported forms, the station ID comes from the ``station_id`` column or the subdirectory name. Files with
    neither default to the station in ``series_df``, provided it contains exactly one.
    """
    if not _is_csv(spark, observations):
        return _resolve_table(spark, observations)
    default_station_id = None
    if isinstance(observations, str):
        default_station_id = series_df.agg(
            when(F.min("station_id") == F.max("station_id"), F.min("station_id"))
        ).first()[0]
    records_df = csv_files.read_form_records(
        spark, observations, default_station_id
    ).filter(col("file_fault").isNull())
    return records_df.select("file_path", "station_id", *csv_files.FORM_HEADERS)


def _is_csv(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` is a DataFrame of whole CSV files, a CSV file, or a directory tree containing one."""
    if isinstance(source, DataFrame):
        return "csv_text" in source.columns
    return (
        not Store(spark, source).is_written()
        and Folder(spark, source).first_ending_in(".csv", ".parquet") == ".csv"
    )


def _resolve_table(spark: SparkSession, source: Source) -> DataFrame:
    return Store(spark, source).read() if isinstance(source, str) else source
