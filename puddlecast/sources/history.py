"""Versioned storage for the daily rainfall history of all stations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY
from puddlecast.sources.store import Store

# Each daily total carries audit columns: fetch time and ID, previous value, change type and the version that wrote it.
_SCHEMA = (
    "station_id string, rain_date date, rainfall_mm double, "
    "fetched_at timestamp_ntz, fetch_id bigint, previous_mm double, origin string, revision int"
)


def open_daily_store(
    spark: SparkSession, path: str, keep_versions: int | None = None
) -> Store:
    """Open a store keyed by station and day, partitioned by date since partitioning by station creates small files."""
    return Store(spark, path, col("rain_date"), STATION_DAY_KEY, keep_versions)


class HistoryStore:
    """Stores one rainfall total per station and day. A store that has never been written reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.store = open_daily_store(spark, path, keep_versions)

    def rows(self) -> DataFrame:
        """Return all stored rows, including the audit columns."""
        return self.store.read_or_empty(_SCHEMA)

    def series(self) -> DataFrame:
        return self.rows().select(*SERIES_COLUMNS)

    def series_before(self, tag: str) -> DataFrame:
        """Return the series as it was before the most recent upserts tagged ``tag`` or ``tag/...``, if there are any."""
        commit = self.store.read_commit()
        while commit.tag and commit.tag.partition("/")[0] == tag:
            commit = self.store.read_commit(commit.version - 1)
        return self.store.read_or_empty(_SCHEMA, version=commit.version).select(
            *SERIES_COLUMNS
        )

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest upsert, including those the same fetch had already written."""
        return self.rows().filter(col("revision") == self.store.read_commit().version)

    def with_origin(self) -> DataFrame:
        """Return the series with each row's change type in the latest upsert: ``added``, ``updated`` or ``kept``."""
        origin = when(
            col("revision") == self.store.read_commit().version, col("origin")
        ).otherwise("kept")
        return self.rows().select(*SERIES_COLUMNS, origin.alias("origin"))

    def station_counts(self) -> DataFrame:
        """Return, per station, the days added and updated by the latest upsert and the total days and rainfall stored."""
        by_station = self.with_origin().groupBy("station_id")
        return by_station.agg(
            *[
                count_if(col("origin") == origin).alias(f"{origin}_days")
                for origin in ("added", "updated")
            ],
            count("*").alias("saved_days"),
            coalesce(F.sum("rainfall_mm"), lit(0.0)).alias("saved_mm"),
        )

    def upsert(self, totals: DataFrame, tag: str | None = None) -> None:
        """Upsert daily totals, even if they are lower than the stored values. Only the affected days are rewritten.

        Each row keeps a watermark that never decreases. Totals with ``fetched_at`` and ``fetch_id`` are ignored if the
        stored watermark is later, so merging fetches is idempotent and order-independent. Other totals always
        overwrite, and then take precedence over the fetch they replaced and over any fetch made before their own
        ``fetched_at``, if they have one.
        """
        self.store.merge(
            totals,
            partial(_restate, revision=self.store.read_commit().version + 1),
            _SCHEMA,
            tag,
        )


def _restate(stored: DataFrame, totals: DataFrame, revision: int) -> DataFrame:
    old_df = stored.withColumn("present", lit(True)).alias("old")
    new_df = totals.to(stored.schema).withColumn("present", lit(True)).alias("new")
    is_fetch = col("new.fetch_id").isNotNull()
    old_watermark, new_watermark = (
        struct(f"{side}.fetched_at", f"{side}.fetch_id") for side in ("old", "new")
    )
    should_apply = col("new.present").isNotNull() & (
        ~is_fetch | (new_watermark >= old_watermark)
    )
    is_duplicate = (
        is_fetch
        & (new_watermark == old_watermark)
        & col("new.rainfall_mm").eqNullSafe(col("old.rainfall_mm"))
    )
    after_old_fetch = expr(
        "IF(old.fetch_id IS NULL, old.fetched_at, old.fetched_at + INTERVAL 1 MICROSECOND)"
    )
    updates = {
        "rainfall_mm": col("new.rainfall_mm"),
        "fetched_at": greatest("new.fetched_at", when(~is_fetch, after_old_fetch)),
        "fetch_id": col("new.fetch_id"),
        "previous_mm": col("old.rainfall_mm"),
        "origin": when(col("old.present"), "updated").otherwise("added"),
    }
    return old_df.join(new_df, STATION_DAY_KEY, "full").select(
        *STATION_DAY_KEY,
        *[
            when(should_apply & ~is_duplicate, value)
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name, value in updates.items()
        ],
        when(should_apply, revision).otherwise(col("old.revision")).alias("revision"),
    )
