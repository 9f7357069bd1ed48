"""Rainfall features computed over each station's time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from puddlecast.operators.frames import with_computed
from puddlecast.operators.series import (
    station_date_window,
    get_latest_rows,
    fill_missing_dates,
)
from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY

# Sizes, in rows, of the trailing windows used as model features.
WINDOWS = (1, 2, 3, 5, 7)

_WETNESS_BLOCK_DAYS = 64


def feature_name(window_size: int) -> str:
    return f"rain_{window_size}d"


FEATURES = tuple(feature_name(size) for size in WINDOWS)


def with_features(series: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Add ``rain_Nd`` columns: the rolling sum of the non-null totals in the last N rows.

    Window frames count rows, not calendar days, so they span date gaps. All of them share one shuffle and one sort.
    """

    def rolling_sum(size: int) -> Column:
        total = col("rainfall_mm")
        return (
            total
            if size == 1
            else F.sum(total).over(station_date_window().rowsBetween(1 - size, 0))
        )

    return series.withColumns(
        {feature_name(size): rolling_sum(size) for size in windows}
    )


def latest_feature_aggregates() -> list[Column]:
    """Return aggregates that reduce a station's ``get_latest_rows`` output to its latest date and that date's features.

    Totals are summed oldest first, as in :func:`with_features`, so the results are bit-for-bit identical.
    """
    totals = [
        F.max(when(col("recency") == lag + 1, col("rainfall_mm")))
        for lag in range(max(WINDOWS))
    ]
    filled_totals = [coalesce(total, lit(0.0)) for total in totals]
    sums = [
        when(
            coalesce(*totals[:size]).isNotNull(), sum(reversed(filled_totals[:size]))
        ).alias(feature_name(size))
        for size in WINDOWS
    ]
    return [F.max("rain_date").alias("rain_date"), *sums]


def latest_features(series: DataFrame) -> DataFrame:
    """Compute features for only the latest row of each station."""
    return (
        get_latest_rows(series, max(WINDOWS))
        .groupBy("station_id")
        .agg(*latest_feature_aggregates())
    )


def recompute_affected_features(context: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the feature rows that change when ``totals`` are upserted into a series.

    ``context`` must contain the stored rows starting six rows before each station's first new total. ``in_batch`` is
    true for the upserted rows and false for later rows whose window frame includes one.
    """
    stored_df = context.select(*STATION_DAY_KEY, col("rainfall_mm").alias("stored_mm"))
    updates_df = totals.select(*SERIES_COLUMNS, lit(True).alias("in_batch"))
    merged_df = stored_df.join(updates_df, STATION_DAY_KEY, "full").select(
        *STATION_DAY_KEY,
        when(col("in_batch"), col("rainfall_mm"))
        .otherwise(col("stored_mm"))
        .alias("rainfall_mm"),
        col("in_batch").isNotNull().alias("in_batch"),
    )
    is_affected = F.max("in_batch").over(
        station_date_window().rowsBetween(1 - max(WINDOWS), 0)
    )
    affected_df = (
        with_features(merged_df).withColumn("reached", is_affected).filter("reached")
    )
    return affected_df.select(*SERIES_COLUMNS, *FEATURES, "in_batch")


def compute_calendar_features(
    series: DataFrame, windows: Sequence[int] = WINDOWS[1:]
) -> DataFrame:
    """Compute rolling sums over calendar days and the ``known_days`` count, adding a row for every missing date."""
    window_specs = {
        days: station_date_window().rowsBetween(1 - days, 0) for days in windows
    }
    return fill_missing_dates(series).select(
        *SERIES_COLUMNS,
        *[
            F.sum("rainfall_mm").over(spec).alias(f"calendar_{days}d")
            for days, spec in window_specs.items()
        ],
        count("rainfall_mm")
        .over(window_specs[max(windows)])
        .cast("int")
        .alias("known_days"),
    )


def wetness(series: DataFrame, daily_retention: float = 0.8) -> DataFrame:
    """Compute a wetness index: the sum of all rainfall to date, decayed by a factor of ``daily_retention`` per day.

    Within each 64-day block this is a running sum of rainfall rescaled to the block's start date; blocks are short
    enough for the powers not to overflow or underflow. Each block then adds the decayed carry-over from all earlier
    blocks. A block stores its days in an array, so a series already partitioned by station is not shuffled.
    """
    if not 0.001 <= daily_retention <= 1:
        raise ValueError("daily_retention must lie between 0.001 and 1")

    def decay_factor(days: Column) -> Column:
        return F.pow(lit(daily_retention), days)

    def add_decayed_block(acc: Column, prior_block: Column) -> Column:
        return acc + prior_block["at_start"] * decay_factor(
            col("block") - prior_block["block"]
        )

    offset = pmod(unix_date("rain_date"), lit(_WETNESS_BLOCK_DAYS))
    rainfall = greatest("rainfall_mm", lit(0.0))
    daily_df = with_computed(
        series,
        block=unix_date("rain_date") - offset,
        at_start=rainfall / decay_factor(offset),
    )
    prior_blocks_window = (
        Window.partitionBy("station_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = (
        daily_df.groupBy("station_id", "block")
        .agg(
            F.sum("at_start").alias("at_start"),
            collect_list(struct("rain_date", "at_start")).alias("days"),
        )
        .withColumn(
            "earlier",
            collect_list(struct("block", "at_start")).over(prior_blocks_window),
        )
        .select(
            "station_id",
            "block",
            "days",
            aggregate("earlier", lit(0.0), add_decayed_block).alias("inherited"),
        )
    )
    block_running_sum = F.sum("at_start").over(
        Window.partitionBy("station_id", "block").orderBy("rain_date")
    )
    wetness_index = (col("inherited") + block_running_sum) * decay_factor(offset)
    exploded_df = blocks_df.select("station_id", "block", "inherited", inline("days"))
    return exploded_df.select(*STATION_DAY_KEY, wetness_index.alias("wetness"))
