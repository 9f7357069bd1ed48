"""Read per-station CSV archives, and read and write the CSV export of the rainfall history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from puddlecast.functions.csv_text import split_csv_cells, split_csv_records, unquote
from puddlecast.functions.parsing import finite_decimal, iso_date
from puddlecast.operators.frames import spread, with_computed
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.sources.folders import Folder
from puddlecast.sources.publication import is_published, publish

# Required CSV headers for each type of archived file, keyed by output column name.
HISTORY_HEADERS = {"date_text": "date", "total_text": "rainfall_mm"}
FORM_HEADERS = {"observed_text": "Timestamp", "track_state": "State of the track"}

# Patterns that extract the station ID from a file path: ``<station>.csv`` or ``<station>/<any name>.csv``.
STATION_FILE_NAME_PATTERN = r"([^/]+)\.csv$"
STATION_FOLDER_NAME_PATTERN = r"([^/]+)/[^/]+$"
_STATION_HEADER_PATTERN = r'\A\x{FEFF}?(?:[^\n]*,)?"?station_id"?(?:[,\r\n]|\z)'

_EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_folder(
    spark: SparkSession,
    path: str,
    station_pattern: str,
    root_station_id: str | None = None,
) -> DataFrame:
    """Recursively read the CSV files at ``path``, one row per file: ``file_path``, ``station_id`` and ``csv_text``.

    The first capture group of ``station_pattern`` extracts the station ID from the file path. Top-level files use
    ``root_station_id`` instead, if given. The station ID is null for files that have their own ``station_id`` column.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"There is nothing at {path}")
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    is_top_level = lit(folder.location()).isin(
        file_path, regexp_replace(file_path, "/[^/]+$", "")
    )
    path_station_id = nullif(regexp_extract(file_path, station_pattern, 1), lit(""))
    station_id = when(
        ~col("value").rlike(_STATION_HEADER_PATTERN),
        coalesce(when(is_top_level, root_station_id), path_station_id),
    )
    return files_df.select(
        file_path.alias("file_path"),
        station_id.alias("station_id"),
        col("value").alias("csv_text"),
    )


def parse_csv_columns(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse each file into one row per record, selecting columns by name from a ``{column: header}`` mapping.

    A null ``station_id`` is filled from the file's own ``station_id`` column. ``record_no`` starts at 1 after the
    header, and blank lines are skipped. An invalid file yields a single row with the error in ``file_fault`` and its
    header in ``record``.
    """
    split_df = with_computed(
        spread(files_df), records=split_csv_records(col("csv_text"))
    )
    header = get("records", 0)
    header_names = transform(split_csv_cells(header), unquote)
    positions = array(
        *[array_position(header_names, header_name) for header_name in headers.values()]
    )
    indexed_df = with_computed(
        split_df,
        places=positions,
        station_place=array_position(header_names, "station_id"),
    )
    file_error = (
        when(header.isNull(), "empty_file")
        .when(
            col("station_id").isNull() & (col("station_place") == 0), "unknown_station"
        )
        .when(array_contains("places", 0), "missing_column")
    )
    body = when(file_error.isNull(), F.slice("records", 2, size("records"))).otherwise(
        array(header)
    )
    file_columns = [
        "file_path",
        "station_id",
        "places",
        "station_place",
        file_error.alias("file_fault"),
    ]
    records_df = indexed_df.select(
        *file_columns, posexplode(body).alias("index", "record")
    )

    def get_cell(position: Column) -> Column:
        return unquote(get("cells", (position - 1).cast("int")))

    return with_computed(records_df, cells=split_csv_cells(col("record"))).select(
        "file_path",
        coalesce("station_id", get_cell(col("station_place")), lit("")).alias(
            "station_id"
        ),
        (col("index") + 1).alias("record_no"),
        "record",
        "file_fault",
        *[
            get_cell(col("places")[index]).alias(name)
            for index, name in enumerate(headers)
        ],
    )


def parse_history_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Parse daily rainfall lines into ``rain_date`` and ``rainfall_mm``, with a rejection ``reason`` for invalid lines.

    ``source`` is a DataFrame of files, the path of a history export, or the path of one or more ``<station>.csv`` files.
    """
    if isinstance(source, DataFrame):
        raw_df = parse_csv_columns(source, HISTORY_HEADERS)
    elif is_published(spark, source):
        raw_df = _read_export_columns(spark, source)
    else:
        raw_df = parse_csv_columns(
            read_csv_folder(spark, source, STATION_FILE_NAME_PATTERN), HISTORY_HEADERS
        )
    date_text, total_text = map(col, HISTORY_HEADERS)
    typed_df = with_computed(
        raw_df, rain_date=iso_date(date_text), rainfall_mm=finite_decimal(total_text)
    )
    reason = coalesce("file_fault", when(col("rain_date").isNull(), "bad_date"))
    return typed_df.drop(*HISTORY_HEADERS).withColumn("reason", reason)


def deduplicate_daily_totals(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines by station and date, keeping the last one ordered by file path and record number."""
    last_total = max_by("rainfall_mm", struct("file_path", "record_no"))
    return lines_df.groupBy(*STATION_DAY_KEY).agg(last_total.alias("rainfall_mm"))


def read_form_records(
    spark: SparkSession, source: DataFrame | str, root_station_id: str | None = None
) -> DataFrame:
    """Read exported form records from a DataFrame of files or a directory with one subdirectory per station."""
    if isinstance(source, str):
        source = read_csv_folder(
            spark, source, STATION_FOLDER_NAME_PATTERN, root_station_id
        )
    return parse_csv_columns(source, FORM_HEADERS)


def write_history_csv(series_df: DataFrame, path: str) -> None:
    """Publish series at ``path`` as ``station_id,date,rainfall_mm``, in place of the last export.

    Each station's lines stand together in one file, oldest first. Totals keep all their digits.
    """
    export_df = series_df.select(
        "station_id", col("rain_date").alias("date"), "rainfall_mm"
    )
    sorted_df = export_df.repartition("station_id").sortWithinPartitions(
        "station_id", "date"
    )
    publish(
        series_df.sparkSession, path, sorted_df.write.options(**_EXPORT_OPTIONS).csv
    )


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a history export by column name. ``line_no`` is the row number within each station, in file order."""
    if not is_published(spark, path):
        raise FileNotFoundError(f"There is no export at {path}")
    return _read_export_columns(spark, path).select(
        "station_id",
        col("date_text").cast("date").alias("rain_date"),
        col("total_text").cast("double").alias("rainfall_mm"),
        row_number()
        .over(Window.partitionBy("station_id").orderBy("record_no"))
        .cast("bigint")
        .alias("line_no"),
    )


def _read_export_columns(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`parse_csv_columns`, but stream the files through Spark's CSV reader because exports are large."""
    return (
        spark.read.options(**_EXPORT_OPTIONS)
        .csv(path)
        .select(
            col("_metadata.file_path"),
            coalesce("station_id", lit("")).alias("station_id"),
            # A multi-line CSV file is not splittable and is read sequentially by one task, so these IDs follow file order.
            monotonically_increasing_id().alias("record_no"),
            concat_ws(",", "station_id", *HISTORY_HEADERS.values()).alias("record"),
            lit(None).cast("string").alias("file_fault"),
            *[col(header).alias(name) for name, header in HISTORY_HEADERS.items()],
        )
    )
