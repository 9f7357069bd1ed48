"""Build and incrementally refresh the table of rolling features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from puddlecast.operators.features import (
    WINDOWS,
    recompute_affected_features,
    with_features,
)
from puddlecast.operators.readings import (
    filter_readings_by_date,
    aggregate_daily_totals,
    valid_readings,
)
from puddlecast.operators.series import get_latest_rows
from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY
from puddlecast.session import cached, checkpoint_dataframe
from puddlecast.sources.history import open_daily_store

_LOOKBACK_ROWS = max(WINDOWS) - 1
# For nearly every station, the lookback rows fall within this period before the refresh window.
_LOOKBACK_PERIOD = timedelta(days=14)


def build_feature_table(series: DataFrame, path: str) -> DataFrame:
    """Compute and write the features for every day of the series, and return the stored table."""
    return open_daily_store(series.sparkSession, path).replace(with_features(series))


def refresh_feature_table(
    readings: DataFrame, path: str, start: date, end: date
) -> DataFrame:
    """Update the feature table with the daily totals of a date window and return the affected rows.

    Only recent rows are shuffled. Older rows are used only for stations whose lookback spans a long gap.
    """
    store = open_daily_store(readings.sparkSession, path)
    stored_df = store.read().select(*SERIES_COLUMNS)
    rain_date = col("rain_date")
    cutoff = start - _LOOKBACK_PERIOD
    recent_df = stored_df.filter(rain_date >= cutoff)
    covered_stations = (
        recent_df.filter(rain_date < start)
        .groupBy("station_id")
        .count()
        .filter(col("count") >= _LOOKBACK_ROWS)
    )
    totals = checkpoint_dataframe(
        aggregate_daily_totals(
            valid_readings(filter_readings_by_date(readings, start, end))
        )
    )
    with cached(
        totals.select("station_id")
        .distinct()
        .join(covered_stations, "station_id", "left_anti")
    ) as sparse_stations:
        # count() materialises the cache, so Spark knows its actual size and broadcasts it only if it is small.
        older_df = (
            stored_df.filter(rain_date < cutoff)
            if sparse_stations.count()
            else stored_df.limit(0)
        )
        lookback_df = get_latest_rows(
            older_df.join(sparse_stations, "station_id", "left_semi"), _LOOKBACK_ROWS
        ).drop("recency")
        affected_df = checkpoint_dataframe(
            recompute_affected_features(recent_df.unionByName(lookback_df), totals)
        )
    store.upsert(affected_df.drop("in_batch"), STATION_DAY_KEY)
    return affected_df
