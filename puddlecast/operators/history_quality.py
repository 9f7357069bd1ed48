"""Data quality checks on the stored history: gaps, staleness and reconciliation against the readings."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    lit,
    when,
)

from puddlecast.functions.amounts import round_for_comparison
from puddlecast.operators.refresh_windows import LATEST_DAYS
from puddlecast.operators.series import station_date_window
from puddlecast.schemas import STATION_DAY_KEY


def _find_missing_ranges(series: DataFrame) -> DataFrame:
    """Return the date ranges without a total, whether between two known dates or at either end of the series."""
    rain_date = col("rain_date")
    known_date = col("known_date")
    station_window = station_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_start = coalesce(
        date_add(F.max(known_date).over(preceding_window), 1),
        F.min(rain_date).over(station_window),
    )
    gap_end = coalesce(
        date_sub(known_date, 1),
        when(rain_date == F.max(rain_date).over(station_window), rain_date),
    )
    return (
        series.withColumn("known_date", when(col("rainfall_mm").isNotNull(), rain_date))
        .select("station_id", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
        .filter(col("gap_start") <= col("gap_end"))
    )


def find_gaps(series: DataFrame, valid: DataFrame) -> DataFrame:
    """Find consecutive dates without a total in each station's series, and count those repairable from readings.

    Gaps are never exploded into dates. They are computed on the series' existing station partitioning, so only the
    gaps are shuffled to be matched with reading dates. A date can only fall in the latest gap starting on or before it.
    """
    rain_date = col("rain_date")
    gap_start = col("gap_start")
    gap_end = col("gap_end")
    reading_dates = valid.select(*STATION_DAY_KEY).distinct()
    return (
        _find_missing_ranges(series)
        .withColumn("rain_date", gap_start)
        .unionByName(reading_dates, allowMissingColumns=True)
        .select(
            *STATION_DAY_KEY,
            gap_start.isNull().alias("has_readings"),
            F.max(gap_start).over(station_date_window()).alias("gap_start"),
            F.max(gap_end).over(station_date_window()).alias("gap_end"),
        )
        .filter(rain_date <= gap_end)
        .groupBy("station_id", gap_start, gap_end)
        .agg(
            (datediff(gap_end, gap_start) + 1).alias("gap_days"),
            count_if("has_readings").cast("int").alias("repairable_days"),
        )
    )


def compute_staleness(
    stations: DataFrame,
    history: DataFrame,
    today: date,
    lookback_days: int = LATEST_DAYS,
) -> DataFrame:
    """Compute the age of each station's latest stored date and whether it is within the daily refresh's lookback."""
    latest_dates = history.groupBy("station_id").agg(
        F.max("rain_date").alias("last_date")
    )
    age_days = datediff(lit(today), "last_date")
    status = (
        when(age_days.isNull(), "no_history")
        .when(age_days <= 1, "current")
        .when(age_days <= lookback_days, "behind")
        .otherwise("needs_backfill")
    )
    return (
        stations.select("station_id", lit(True).alias("registered"))
        .join(latest_dates, "station_id", "full")
        .fillna({"registered": False})
        .withColumns({"age_days": age_days, "status": status})
    )


def find_discrepancies(series: DataFrame, recomputed_totals: DataFrame) -> DataFrame:
    """Return the days whose total recomputed from the readings is missing from the series or differs from it."""
    stored_totals = series.select(
        *STATION_DAY_KEY,
        col("rainfall_mm").alias("stored_mm"),
        lit(True).alias("stored"),
    )
    difference = round_for_comparison(col("recomputed_mm") - col("stored_mm"))
    finding = (
        when(col("stored").isNull(), "not_stored")
        .when(col("stored_mm").isNull(), "stored_null")
        .when(difference != 0, "differs")
    )
    return (
        recomputed_totals.select(
            *STATION_DAY_KEY, col("rainfall_mm").alias("recomputed_mm")
        )
        .join(stored_totals, STATION_DAY_KEY, "left")
        .select(
            *STATION_DAY_KEY,
            finding.alias("finding"),
            "stored_mm",
            "recomputed_mm",
            difference.alias("difference_mm"),
        )
        .dropna(subset="finding")
    )
