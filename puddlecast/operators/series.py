"""Daily time series per station: one rainfall total per date, gaps allowed.

A large history is shuffled once, by station, into partitions of bounded size; the lines of a skewed station too large
for one task are pre-aggregated before the shuffle. After deduplication a station has at most 366 rows a year regardless
of input volume, so window functions partitioned by station are safe from skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from puddlecast.functions.parsing import finite_or_null
from puddlecast.operators.frames import aggregate_after_shuffle, repartition_by_size
from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY


def station_date_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by ascending date."""
    return Window.partitionBy("station_id").orderBy("rain_date")


def cumulative_station_window() -> WindowSpec:
    """Return a window over a station's rows up to and including the current one."""
    return station_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def compact_history_lines(lines: DataFrame) -> DataFrame:
    """Keep the last written line per station and date, with the original line count as ``versions``."""
    return aggregate_after_shuffle(lines, ["station_id"], _deduplicate_lines)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*STATION_DAY_KEY).agg(
        finite_or_null(max_by("rainfall_mm", "line_id")).alias("rainfall_mm"),
        F.max("line_id").alias("line_id"),
        count("*").alias("versions"),
    )


def build_daily_series(lines: DataFrame) -> DataFrame:
    """Deduplicate history lines into daily series (last write wins), replacing non-finite totals with null."""
    return compact_history_lines(lines).select(*SERIES_COLUMNS)


def repartition_by_station(stored_series: DataFrame) -> DataFrame:
    """Repartition by station into partitions of bounded size. Expects a stored series, which is cheap to count."""
    return repartition_by_size(stored_series, ["station_id"], stored_series.count())


def fill_missing_dates(series: DataFrame) -> DataFrame:
    """Add a row with a null total for every missing date between a station's first and last dates."""
    days_to_next = datediff(lead("rain_date").over(station_date_window()), "rain_date")
    return (
        series.withColumn("days", coalesce(days_to_next, lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .select(
            "station_id",
            date_add("rain_date", "offset").alias("rain_date"),
            when(col("offset") == 0, col("rainfall_mm")).alias("rainfall_mm"),
        )
    )


def get_latest_rows(series: DataFrame, num_rows: int) -> DataFrame:
    """Return each station's latest rows, ranked by ``recency`` from 1. Older rows are dropped before any shuffle."""
    recency_window = Window.partitionBy("station_id").orderBy(desc("rain_date"))
    return series.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= num_rows
    )


def get_series_tail(series: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return each station's latest rows, numbered by ``row_no`` in ascending date order."""
    row_no = row_number().over(station_date_window())
    return get_latest_rows(series, num_rows).select(
        "station_id", row_no.alias("row_no"), "rain_date", "rainfall_mm"
    )
