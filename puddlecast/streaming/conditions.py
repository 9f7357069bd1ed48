"""Update each track's predicted condition as readings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, struct

from puddlecast.operators.features import FEATURES, WINDOWS, latest_feature_aggregates
from puddlecast.operators.readings import aggregate_daily_totals, valid_readings
from puddlecast.operators.series import get_latest_rows
from puddlecast.schemas import SERIES_COLUMNS
from puddlecast.sources.store import Store
from puddlecast.streaming.base import RETAINED_VERSIONS, TableStream

_CONDITIONS_SCHEMA = (
    f"station_id string, rain_date date, {', '.join(f'{name} double' for name in FEATURES)}, "
    "recent array<struct<rain_date date, rainfall_mm double>>, prediction int"
)


class ConditionStream(TableStream):
    """Maintains one row per station with its predicted condition and its seven latest daily totals.

    Days are never deleted, so a day that drops out of the latest seven cannot re-enter them. This row is therefore all
    the state needed to handle arbitrarily late readings.
    """

    def __init__(self, spark: SparkSession, folder: str, prediction: Column):
        super().__init__(spark, folder)
        self.prediction = prediction

    def open_table(self, path: str) -> Store:
        return Store(self.spark, path, keep_versions=RETAINED_VERSIONS)

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        def update_conditions(existing_df: DataFrame) -> DataFrame:
            recent_totals_df = existing_df.select("station_id", inline("recent"))
            totals_df = aggregate_daily_totals(
                valid_readings(batch_df)
                .select(*SERIES_COLUMNS)
                .unionByName(recent_totals_df)
            )
            return (
                get_latest_rows(totals_df, max(WINDOWS))
                .groupBy("station_id")
                .agg(
                    *latest_feature_aggregates(),
                    collect_list(struct("rain_date", "rainfall_mm")).alias("recent"),
                )
                .withColumn("prediction", self.prediction)
            )

        self.table.rewrite(update_conditions, _CONDITIONS_SCHEMA, tag=tag)

    def result(self) -> DataFrame:
        return self.table.read_or_empty(_CONDITIONS_SCHEMA).drop("recent")
