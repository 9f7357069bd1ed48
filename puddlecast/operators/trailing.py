"""Rainfall totals over trailing time windows, computed from individual readings.

An N-day window ending at a given second splits into a partial first day, the full days in between, and a partial last
day. Both partial days are cumulative sums within one day. This limits each window partition to one station-day (86,400
distinct seconds), avoids sliding frames, and avoids the precision loss of subtracting a spike from a running total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    max_by,
    sequence,
    unix_date,
    when,
)

from puddlecast.functions.amounts import add_ignoring_nulls, round_for_comparison
from puddlecast.functions.times import second_of_day
from puddlecast.operators.features import WINDOWS
from puddlecast.operators.frames import aggregate_after_shuffle, salted_join
from puddlecast.schemas import STATION_DAY_KEY


def _aggregate_rain_by_second(counted: DataFrame) -> DataFrame:
    """Sum the rainfall ``entering`` and ``leaving`` the trailing 24-hour window by station, date and second.

    ``reading_at`` is null for seconds that only have a reading from the previous day.
    """
    reading_at = col("reading_at")
    rain = col("rainfall_mm")
    is_same_day = reading_at.cast("date") == col("rain_date")
    return counted.groupBy(
        *STATION_DAY_KEY, second_of_day(reading_at).alias("second")
    ).agg(
        F.max(when(is_same_day, reading_at)).alias("reading_at"),
        F.sum(when(is_same_day, rain)).alias("entering"),
        F.sum(when(~is_same_day, rain)).alias("leaving"),
    )


def _compact_zero_readings(valid_readings: DataFrame) -> DataFrame:
    """Sum rainfall by station, date and second, keeping only the first and last zero reading of each day.

    Most readings are zero and do not affect the sums. Those two are enough to tell whether a partial day has readings.
    """
    second = second_of_day(col("reading_at"))
    rain = col("rainfall_mm")
    return (
        valid_readings.select(*STATION_DAY_KEY, second.alias("second"), rain)
        .groupBy(*STATION_DAY_KEY, when(rain != 0, col("second")))
        .agg(
            array_distinct(array(F.min("second"), F.max("second"))).alias("seconds"),
            F.sum(rain).alias("rain"),
        )
        .select(
            *STATION_DAY_KEY,
            explode("seconds").alias("second"),
            col("rain").alias("rainfall_mm"),
        )
    )


def _sum_up_to_second(
    amount: Column, partition_cols: Sequence[str] = STATION_DAY_KEY
) -> Column:
    return F.sum(amount).over(Window.partitionBy(*partition_cols).orderBy("second"))


def _sum_after_second(
    amount: Column, partition_cols: Sequence[str] = STATION_DAY_KEY
) -> Column:
    descending_window = Window.partitionBy(*partition_cols).orderBy(desc("second"))
    return F.sum(amount).over(
        descending_window.rangeBetween(Window.unboundedPreceding, -1)
    )


def _compute_daily_peaks(counted: DataFrame) -> DataFrame:
    trailing_sum = add_ignoring_nulls(col("today"), col("yesterday"))
    return (
        _aggregate_rain_by_second(counted)
        .withColumn("today", _sum_up_to_second(col("entering")))
        .withColumn("yesterday", _sum_after_second(col("leaving")))
        .filter(col("reading_at").isNotNull())
        .groupBy(*STATION_DAY_KEY)
        .agg(
            round_for_comparison(F.max(trailing_sum)).alias("peak_24h_mm"),
            round_for_comparison(max_by(trailing_sum, "second")).alias(
                "closing_24h_mm"
            ),
            F.max("reading_at").alias("last_reading_at"),
        )
    )


def compute_trailing_24h_peaks(valid_readings: DataFrame) -> DataFrame:
    """Compute the peak and closing trailing 24-hour sums per station and date, evaluated at reading times.

    Readings are first exploded to the dates they contribute to, so all steps share one shuffle by station and date.
    """
    rain = col("rainfall_mm")
    # A reading stays in the window until the same second of the next day. Most readings are zero and need no copy.
    day_offsets = when(rain == 0, lit([0])).otherwise(lit([0, 1]))
    exploded_readings = valid_readings.withColumn(
        "days_on", explode(day_offsets)
    ).select(
        "station_id",
        date_add("rain_date", "days_on").alias("rain_date"),
        "reading_at",
        rain,
    )
    return aggregate_after_shuffle(
        exploded_readings, STATION_DAY_KEY, _compute_daily_peaks
    )


def _union_probe_rows(
    readings: DataFrame, report_times: DataFrame, lookback_days: int
) -> DataFrame:
    """Union ``readings`` with a probe row for each report time on its date and the preceding ``lookback_days`` dates.

    The result is partitioned by station and ``period``, a bucket of ``lookback_days + 1`` dates. Each probe is
    therefore shuffled to at most two buckets, and is only exploded to one row per date after the shuffle.
    """

    def to_period(date: Column) -> Column:
        return floor(unix_date(date) / (lookback_days + 1))

    observed_at = col("observed_at")
    rain_date = col("rain_date")
    observed_date = observed_at.cast("date")
    periods = sequence(
        to_period(date_sub(observed_date, lookback_days)), to_period(observed_date)
    )
    # Without an explicit count, AQE would coalesce partitions based on their size before the probes are exploded.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        readings.withColumn("period", to_period(rain_date))
        .unionByName(
            report_times.withColumn("period", explode(periods)),
            allowMissingColumns=True,
        )
        .repartition(num_partitions, "station_id", "period")
        .withColumn(
            "back",
            explode_outer(
                when(observed_at.isNotNull(), sequence(lit(0), lit(lookback_days)))
            ),
        )
        .withColumn("rain_date", coalesce(rain_date, date_sub(observed_date, "back")))
        .withColumn("second", coalesce("second", second_of_day(observed_at)))
        .filter(to_period(rain_date) == col("period"))
        .drop("back")
    )


def with_point_in_time_rainfall(
    valid_readings: DataFrame, reports: DataFrame, window_days: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add ``rain_<hours>h`` columns with the station's rainfall in each trailing window ending at the report time.

    Each distinct report time is inserted as a probe row among the readings of its date and the preceding dates, and
    window functions sum the rainfall before and after it. This avoids a range join between reports and readings.
    """
    rain = col("rainfall_mm")
    observed_at = col("observed_at")
    days_back = datediff(observed_at.cast("date"), "rain_date")
    partition_cols = ["station_id", "period", "rain_date"]
    full_day_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Only days with both readings and probes need the second sort.
    has_readings_and_probes = (count(rain).over(full_day_window) > 0) & (
        count(observed_at).over(full_day_window) > 0
    )

    def sum_trailing_window(days: int) -> Column:
        rain_in_window = add_ignoring_nulls(
            when(days_back < days, col("up_to")),
            when(days_back.between(1, days), col("after")),
        )
        return round_for_comparison(F.sum(rain_in_window)).alias(f"rain_{24 * days}h")

    window_sums = (
        _union_probe_rows(
            _compact_zero_readings(valid_readings),
            reports.select("station_id", "observed_at").distinct(),
            max(window_days),
        )
        .withColumns(
            {
                "up_to": _sum_up_to_second(rain, partition_cols),
                "has_both": has_readings_and_probes,
            }
        )
        .filter("has_both")
        .withColumn("after", _sum_after_second(rain, partition_cols))
        .filter(observed_at.isNotNull() & coalesce("up_to", "after").isNotNull())
        .groupBy("station_id", "observed_at")
        .agg(*map(sum_trailing_window, window_days))
    )
    return salted_join(
        reports.drop("rain_date"), window_sums, ["station_id", "observed_at"], "left"
    )
