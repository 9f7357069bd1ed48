"""Aggregate the readings stream into daily totals.

Lateness depends on when a reading was received, not on when its file arrives. A watermark would drop on-time readings
in a delayed file, so the stored tables serve as the state and files may arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, unix_date

from puddlecast.functions.amounts import round_for_comparison
from puddlecast.operators.frames import BROADCAST_ROWS
from puddlecast.operators.readings import deduplicate_readings, aggregate_daily_totals
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.session import cached, run_concurrently
from puddlecast.sources.store import Store
from puddlecast.streaming.base import (
    RETAINED_VERSIONS,
    TableStream,
    get_rejected_readings,
    sum_columns,
    filter_on_time_readings,
)

_TOTALS_SCHEMA = (
    "station_id string, rain_date date, rainfall_mm double, readings bigint"
)
# Maximum number of ledger partitions a task writes concurrently before falling back to sorting rows by partition.
_OPEN_FILES = 16


class _TotalsStream(TableStream):
    def open_table(self, path: str) -> Store:
        return Store(
            self.spark, path, col("rain_date"), STATION_DAY_KEY, RETAINED_VERSIONS
        )

    def result(self) -> DataFrame:
        return self.table.read_or_empty(_TOTALS_SCHEMA)


class DailyTotalsStream(_TotalsStream):
    """Sums all on-time readings, including duplicates. Rejected rows go to the ``quarantine`` store."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        received_date = col("received_at").cast("date")
        self.quarantine = Store(
            spark, self.quarantine_path, received_date, keep_versions=RETAINED_VERSIONS
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(*STATION_DAY_KEY)
                .agg(*sum_columns("rainfall_mm", "readings"))
            )

        run_concurrently(
            self.spark,
            lambda: self.table.merge(
                aggregate_daily_totals(filter_on_time_readings(batch_df)),
                merge_totals,
                _TOTALS_SCHEMA,
                tag,
            ),
            lambda: self.quarantine.append(get_rejected_readings(batch_df), tag),
        )


class CorrectedTotalsStream(_TotalsStream):
    """Sums deduplicated on-time readings, using the latest value of each.

    Spark cannot incrementally aggregate values that are themselves updated. Each batch is therefore appended to a
    ledger of all on-time readings, and the affected station-days are recomputed from it. Only the affected ledger
    partitions are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = Store(
            spark,
            f"{folder}/ledger",
            col("rain_date"),
            keep_versions=RETAINED_VERSIONS,
            rebalance=False,
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        # Micro-batches run in a cloned session, so these settings do not affect the caller's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
        )
        # Use zstd: a large network's IDs overflow Parquet's dictionaries and fall back to plain encoding in the ledger.
        batch_df.sparkSession.conf.set("spark.sql.parquet.compression.codec", "zstd")
        readings_df = filter_on_time_readings(batch_df)
        self.ledger.append(readings_df, tag)
        if self.ledger.read_commit().version == 1:
            self._restate(self.ledger.read(), tag)
            return
        with cached(
            readings_df.select(*STATION_DAY_KEY).distinct()
        ) as affected_keys_df:
            days = self.ledger.days_of(affected_keys_df)
            ledger_df = self.ledger.read_or_empty(readings_df.schema.toDDL(), days)
            affected_readings_df = ledger_df.filter(unix_date("rain_date").isin(days))
            # Above the broadcast limit, recomputing these dates for all stations is cheaper than a shuffle join.
            if affected_keys_df.count() <= BROADCAST_ROWS:
                affected_readings_df = affected_readings_df.join(
                    broadcast(affected_keys_df), STATION_DAY_KEY, "left_semi"
                )
            self._restate(affected_readings_df, tag)

    def _restate(self, readings_df: DataFrame, tag: str) -> None:
        totals_df = aggregate_daily_totals(deduplicate_readings(readings_df))
        self.table.upsert(
            totals_df.withColumn(
                "rainfall_mm", round_for_comparison(col("rainfall_mm"))
            ),
            STATION_DAY_KEY,
            tag,
        )
