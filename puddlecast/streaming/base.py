"""Shared folder layout, query lifecycle and late-data handling for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from puddlecast.functions.parsing import parse_service_date
from puddlecast.operators.readings import (
    days_late,
    get_invalid_reading_reason,
    valid_readings,
)
from puddlecast.sources.store import Store

ALLOWED_DAYS_LATE = 7
# A running stream retains the folders it has superseded for this many batches, so in-flight reads can finish.
RETAINED_VERSIONS = 24


def filter_on_time_readings(readings_df: DataFrame) -> DataFrame:
    """Return valid readings received at most seven days after their date, regardless of batch boundaries."""
    return valid_readings(readings_df).filter(days_late() <= ALLOWED_DAYS_LATE)


def get_rejected_readings(readings_df: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`filter_on_time_readings` drops, with an added ``reason`` column."""
    reason = coalesce(
        get_invalid_reading_reason(), when(days_late() > ALLOWED_DAYS_LATE, "too_late")
    )
    dated_df = readings_df.withColumn("rain_date", parse_service_date(col("date_time")))
    return dated_df.select(*readings_df.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


class TableStream(ABC):
    """Base class for streams that merge each micro-batch into a stored table.

    The table, quarantine and checkpoints live under ``folder`` and must be kept together. On restart, Spark replays at
    most the last batch. The store recognises that batch by its tag, which gives exactly-once results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine_path = f"{folder}/quarantine"
        self.table = self.open_table(f"{folder}/table")

    @abstractmethod
    def open_table(self, path: str) -> Store:
        """Return the store that this stream writes to."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        """Merge one micro-batch into the table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the consumer-facing view of the table as of the last committed batch."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers for ``stream_df``, keyed by checkpoint name."""
        writer = stream_df.writeStream.outputMode("update")
        return {
            "table": writer.foreachBatch(
                lambda batch_df, batch_id: self.apply_batch(
                    batch_df, f"batch-{batch_id}"
                )
            )
        }

    def quarantine_writer(self, rejected_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return an extra :meth:`writers` entry that appends each rejected row to a Parquet folder exactly once."""
        return {
            "quarantine": rejected_df.writeStream.format("parquet").option(
                "path", self.quarantine_path
            )
        }

    def start(
        self, stream_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return :meth:`result`."""
        queries = self.start(stream_df)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
