"""Combine incoming runner reports with model predictions and daily rainfall.

Reports may arrive arbitrarily late, so a watermark could never evict state. The stored table serves as the state
instead: each batch is aggregated to counts and sums, which are added to the affected days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.streaming import DataStreamWriter

from puddlecast.operators.observations import (
    VOTE_COLUMNS,
    count_daily_votes,
    filter_invalid_reports,
    total_votes,
    filter_valid_reports,
    vote_count_aggregates,
    votes_for_class,
)
from puddlecast.operators.readings import valid_readings
from puddlecast.schemas import SERIES_COLUMNS, STATION_DAY_KEY
from puddlecast.session import cached
from puddlecast.sources.history import open_daily_store
from puddlecast.sources.store import Store
from puddlecast.streaming.base import RETAINED_VERSIONS, TableStream, sum_columns

_PREDICTIONS_SCHEMA = "station_id string, rain_date date, prediction int"
_ACCURACY_SCHEMA = (
    "rain_date date, observations bigint, correct bigint, accuracy double"
)
_LABELLED_DAYS_SCHEMA = f"station_id string, rain_date date, rainfall_mm double, {', '.join(f'{name} bigint' for name in VOTE_COLUMNS)}"


class AccuracyStream(TableStream):
    """Tracks daily accuracy by comparing reports with the predictions stored at ``predictions_path``.

    Each batch reads the current predictions only for the days it has reports for.
    """

    def __init__(self, spark: SparkSession, folder: str, predictions_path: str):
        super().__init__(spark, folder)
        self.predictions = open_daily_store(spark, predictions_path)

    def open_table(self, path: str) -> Store:
        return Store(self.spark, path, keep_versions=RETAINED_VERSIONS)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return super().writers(stream_df) | self.quarantine_writer(
            filter_invalid_reports(stream_df)
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        with cached(count_daily_votes(filter_valid_reports(batch_df))) as votes_df:
            predictions_df = self.predictions.read_or_empty(
                _PREDICTIONS_SCHEMA, self.predictions.days_of(votes_df)
            )
            scored_df = predictions_df.dropna(subset="prediction").join(
                votes_df, STATION_DAY_KEY
            )
            counts_df = scored_df.select(
                "rain_date",
                total_votes().alias("observations"),
                votes_for_class(col("prediction")).alias("correct"),
            )

            def update_accuracy(existing_df: DataFrame) -> DataFrame:
                combined_df = existing_df.drop("accuracy").unionByName(counts_df)
                daily_counts_df = combined_df.groupBy("rain_date").agg(
                    *sum_columns("observations", "correct")
                )
                return daily_counts_df.withColumn(
                    "accuracy", col("correct") / col("observations")
                )

            self.table.rewrite(update_accuracy, _ACCURACY_SCHEMA, tag=tag)

    def result(self) -> DataFrame:
        return self.table.read_or_empty(_ACCURACY_SCHEMA)


def union_readings_and_reports(
    readings_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Union the two input streams of :class:`LabelledDayStream`. Spark tracks each source's offsets separately."""
    rainfall_df = valid_readings(readings_df).select(*SERIES_COLUMNS)
    return rainfall_df.unionByName(
        filter_valid_reports(observations_df).drop("observed_at"),
        allowMissingColumns=True,
    )


class LabelledDayStream(TableStream):
    """Aggregates rainfall and reports into one row per station-day, in any arrival order and without a join."""

    def open_table(self, path: str) -> Store:
        return open_daily_store(self.spark, path, RETAINED_VERSIONS)

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(*STATION_DAY_KEY)
                .agg(*sum_columns("rainfall_mm", *VOTE_COLUMNS))
            )

        self.table.merge(
            batch_df.groupBy(*STATION_DAY_KEY).agg(
                *sum_columns("rainfall_mm"), *vote_count_aggregates()
            ),
            merge_totals,
            tag=tag,
        )

    def result(self) -> DataFrame:
        daily_df = self.table.read_or_empty(_LABELLED_DAYS_SCHEMA).dropna(
            subset="rainfall_mm"
        )
        class_counts = posexplode(array(*VOTE_COLUMNS)).alias("target", "observations")
        return daily_df.select(*STATION_DAY_KEY, class_counts, "rainfall_mm").filter(
            col("observations") > 0
        )
