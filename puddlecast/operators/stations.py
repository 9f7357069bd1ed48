"""Station registry lookups: rainfall measures from each station's catalogue, and areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    size,
    transform,
    when,
)

from puddlecast.functions.envelopes import MEASURE_ITEMS_SCHEMA, parse_envelope_items
from puddlecast.operators.frames import bounded_hash_join, with_computed

RAINFALL_PARAMETER = "rainfall"
UNKNOWN_AREA = "unknown"


def with_measures(stations: DataFrame) -> DataFrame:
    """Add the catalogue's rainfall ``items`` and their distinct ``measure_ids``; both empty if it cannot be parsed."""
    catalogue_items = coalesce(
        parse_envelope_items(col("catalogue_json"), MEASURE_ITEMS_SCHEMA),
        array().cast(MEASURE_ITEMS_SCHEMA),
    )
    rainfall_items = F.filter(
        catalogue_items,
        lambda item: (item["parameter"] == RAINFALL_PARAMETER)
        & item["@id"].isNotNull(),
    )
    return with_computed(stations, items=rainfall_items).withColumn(
        "measure_ids", array_distinct(col("items")["@id"])
    )


def explode_rainfall_measures(stations: DataFrame) -> DataFrame:
    """Return one row per station and rainfall measure, with its catalogued ``periods``. Requires no shuffle."""

    def get_matching_period(item: Column) -> Column:
        return when(
            item["@id"] == col("measure_id"),
            item["period"].try_cast("decimal(20,0)").try_cast("bigint"),
        )

    return (
        with_measures(stations)
        .withColumn("measure_id", explode("measure_ids"))
        .select(
            "station_id",
            "measure_id",
            array_compact(transform("items", get_matching_period)).alias("periods"),
            size("measure_ids").cast("bigint").alias("station_measures"),
        )
    )


def count_rainfall_measures(stations: DataFrame) -> DataFrame:
    """Return every station with its number of rainfall ``measures``."""
    return with_measures(stations).select(
        "station_id", size("measure_ids").cast("bigint").alias("measures")
    )


def stations_without_measures(stations: DataFrame) -> DataFrame:
    """Return the stations that have no rainfall measures to fetch, with a ``reason`` column."""
    return (
        count_rainfall_measures(stations)
        .filter("measures = 0")
        .select("station_id", lit("no_measures").alias("reason"))
    )


def with_area(df: DataFrame, stations: DataFrame, skewed: bool = False) -> DataFrame:
    """Add each row's ``area``, defaulting to ``unknown`` if the registry has none.

    Pass ``skewed=True`` unless ``df`` is already aggregated to a few rows per station. The registry grows with the
    gauge network, so it is broadcast only while it is small.
    """
    areas = stations.select("station_id", "area")
    join_key = ["station_id"]
    joined = (
        bounded_hash_join(df, areas, join_key, "left")
        if skewed
        else df.join(areas, join_key, "left")
    )
    return joined.fillna({"area": UNKNOWN_AREA})
