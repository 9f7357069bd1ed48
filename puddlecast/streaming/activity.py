"""Sessionize the readings stream into rain events and silence alerts. Later batches can extend or merge spans.

Spark's session windows emit a session only after it closes, but ongoing events and open alerts matter most. The stored
spans therefore serve as the state, and each batch rewrites only the partitions it can affect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lead,
    lit,
    make_dt_interval,
    unix_date,
)

from puddlecast.operators.spans import (
    merge_spans,
    gap_exceeds_hours,
    aggregate_to_spans,
)
from puddlecast.session import cached
from puddlecast.sources.store import Store
from puddlecast.streaming.base import (
    RETAINED_VERSIONS,
    TableStream,
    filter_on_time_readings,
)

RAIN_EVENT_GAP_HOURS = 6
SILENCE_THRESHOLD_HOURS = 36

_SPAN_SCHEMA = "station_id string, first_at timestamp_ntz, last_at timestamp_ntz"
_EVENTS_SCHEMA = f"{_SPAN_SCHEMA}, readings bigint, rainfall_mm double"
_CONTACTS_SCHEMA = f"{_SPAN_SCHEMA}, resumed_at timestamp_ntz, alert boolean"
# Sentinel partition day for each station's latest span. It sorts after every real date.
_NOT_RESUMED_SENTINEL = 9_999_999


class RainEventStream(TableStream):
    """Groups on-time readings with positive rainfall into events. A gap of more than six hours starts a new event."""

    def open_table(self, path: str) -> Store:
        return Store(
            self.spark,
            path,
            col("last_at").cast("date"),
            keep_versions=RETAINED_VERSIONS,
        )

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        aggregates = {"readings": count("*"), "rainfall_mm": F.sum("rainfall_mm")}
        rain_df = filter_on_time_readings(batch_df).filter(col("rainfall_mm") > 0)
        with cached(
            aggregate_to_spans(rain_df, "reading_at", RAIN_EVENT_GAP_HOURS, aggregates)
        ) as new_events_df:
            lookback_start = F.min("first_at") - make_dt_interval(
                hours=lit(RAIN_EVENT_GAP_HOURS)
            )
            first_day = new_events_df.select(
                unix_date(lookback_start.cast("date"))
            ).first()[0]
            if first_day is not None:
                self.table.rewrite(
                    lambda existing_df: merge_spans(
                        existing_df.unionByName(new_events_df),
                        RAIN_EVENT_GAP_HOURS,
                        list(aggregates),
                    ),
                    _EVENTS_SCHEMA,
                    self.table.days_from(first_day),
                    tag,
                )

    def result(self) -> DataFrame:
        return self.table.read_or_empty(_EVENTS_SCHEMA)


class SilenceStream(TableStream):
    """Raises an alert when a station has sent no readings, valid or invalid, for more than 36 hours.

    The table stores each station's activity spans. A span is flagged ``alert`` once the stream's latest ``received_at``
    is more than the threshold past its end, and ``resumed_at`` is set when the station sends data again.
    """

    def open_table(self, path: str) -> Store:
        partition_date = coalesce(
            col("resumed_at").cast("date"),
            date_from_unix_date(lit(_NOT_RESUMED_SENTINEL)),
        )
        return Store(self.spark, path, partition_date, keep_versions=RETAINED_VERSIONS)

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        with cached(
            aggregate_to_spans(batch_df, "received_at", SILENCE_THRESHOLD_HOURS, {})
        ) as new_spans_df:
            last_seen_df = self.table.read_or_empty(
                _CONTACTS_SCHEMA, {_NOT_RESUMED_SENTINEL}
            ).select("last_at")
            first_day, max_received_at = (
                new_spans_df.unionByName(last_seen_df, allowMissingColumns=True)
                .select(
                    unix_date(F.min("first_at").cast("date")),
                    F.max("last_at").cast("string"),
                )
                .first()
            )
            if first_day is None:
                return
            resumed_at = lead("first_at").over(
                Window.partitionBy("station_id").orderBy("first_at")
            )
            is_alert = gap_exceeds_hours(
                SILENCE_THRESHOLD_HOURS,
                col("last_at"),
                lit(max_received_at).cast("timestamp_ntz"),
            )

            def update_spans(existing_df: DataFrame) -> DataFrame:
                spans_df = merge_spans(
                    existing_df.select(*new_spans_df.columns).unionByName(new_spans_df),
                    SILENCE_THRESHOLD_HOURS,
                )
                return spans_df.withColumns(
                    {"resumed_at": resumed_at, "alert": is_alert}
                )

            self.table.rewrite(
                update_spans, _CONTACTS_SCHEMA, self.table.days_from(first_day), tag
            )

    def result(self) -> DataFrame:
        alerts_df = self.table.read_or_empty(_CONTACTS_SCHEMA).filter("alert")
        return alerts_df.select(
            "station_id", col("last_at").alias("last_heard_at"), "resumed_at"
        )
