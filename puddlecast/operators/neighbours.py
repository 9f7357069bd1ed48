"""Compare each gauge with the other gauges in its area, which see similar weather.

Neighbour statistics are the area's daily aggregate minus the station's own contribution, which avoids a self-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from puddlecast.functions.amounts import round_for_comparison
from puddlecast.functions.times import to_month_key, format_month_key
from puddlecast.operators.frames import uniform_salted_join
from puddlecast.operators.series import cumulative_station_window, fill_missing_dates
from puddlecast.schemas import STATION_DAY_KEY

WET_DAY_MM = 1.0
MIN_NEIGHBOURS = 2


def with_neighbour_stats(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Add neighbour count, wet count and mean rainfall, keeping days on which at least two neighbours have a total."""
    rainfall = col("rainfall_mm")
    contributions = {
        "neighbours": rainfall.isNotNull().cast("int"),
        "wet_neighbours": when(rainfall >= WET_DAY_MM, 1).otherwise(0),
        "neighbours_mm": coalesce(rainfall, lit(0.0)),
    }
    station_days = series.join(
        stations.select("station_id", "area").filter(col("area").isNotNull()),
        "station_id",
    )
    area_totals = station_days.groupBy("area", "rain_date").agg(
        *[F.sum(value).alias(name) for name, value in contributions.items()]
    )
    # The rebalance hint gives adaptive query execution (AQE) the aggregate's size, so it can broadcast a small one.
    return (
        uniform_salted_join(
            station_days,
            area_totals.hint("rebalance"),
            ["area", "rain_date"],
            dealt_by="station_id",
        )
        .withColumns({name: col(name) - value for name, value in contributions.items()})
        .filter(col("neighbours") >= MIN_NEIGHBOURS)
        .withColumn("neighbours_mm", col("neighbours_mm") / col("neighbours"))
    )


def detect_blocked_gauges(
    series: DataFrame, stations: DataFrame, min_run_days: int = 3
) -> DataFrame:
    """Find runs of days on which a gauge read zero although most of its neighbours were wet.

    Days without a total or without a wet majority neither extend nor break a run.
    """
    is_zero = col("rainfall_mm") == 0
    return (
        with_neighbour_stats(series.filter(col("rainfall_mm").isNotNull()), stations)
        .filter(2 * col("wet_neighbours") > col("neighbours"))
        .withColumn("run", count_if(~is_zero).over(cumulative_station_window()))
        .filter(is_zero)
        .groupBy("station_id", "run")
        .agg(
            F.min("rain_date").alias("first_date"),
            F.max("rain_date").alias("last_date"),
            count("*").cast("int").alias("zero_days"),
        )
        .filter(col("zero_days") >= min_run_days)
        .drop("run")
    )


def _catch_ratio(station_mm: Column, neighbours_mm: Column) -> Column:
    return when(
        round_for_comparison(neighbours_mm) >= WET_DAY_MM, station_mm / neighbours_mm
    )


def compute_monthly_catch_ratio(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Divide each gauge's monthly rainfall by its neighbours' mean over the same days; null if they had under 1 mm."""
    station_mm = F.sum("rainfall_mm")
    neighbours_mm = F.sum("neighbours_mm")
    return (
        with_neighbour_stats(series.filter(col("rainfall_mm").isNotNull()), stations)
        .groupBy("station_id", to_month_key(col("rain_date")).alias("rain_month"))
        .agg(
            count("*").alias("compared_days"),
            station_mm.alias("rainfall_mm"),
            neighbours_mm.alias("neighbours_mm"),
            _catch_ratio(station_mm, neighbours_mm).alias("catch_ratio"),
        )
        .withColumn("rain_month", format_month_key(col("rain_month")))
    )


def impute_gaps(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Impute missing totals within a series as the neighbours' mean times the gauge's overall catch ratio.

    This is the normal-ratio method from hydrology. The ratio defaults to 1 when there is too little rain to compare.
    """
    station_window = Window.partitionBy("station_id")
    has_total = col("rainfall_mm").isNotNull()
    overall_ratio = _catch_ratio(
        F.sum("rainfall_mm").over(station_window),
        F.sum(when(has_total, col("neighbours_mm"))).over(station_window),
    )
    estimate = greatest(col("neighbours_mm") * col("catch_ratio"), lit(0.0))
    return (
        with_neighbour_stats(fill_missing_dates(series), stations)
        .withColumn("catch_ratio", coalesce(overall_ratio, lit(1.0)))
        .filter(~has_total)
        .select(
            *STATION_DAY_KEY,
            "neighbours",
            "catch_ratio",
            estimate.alias("estimated_mm")
        )
    )
