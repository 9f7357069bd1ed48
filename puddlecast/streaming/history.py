"""Update the rainfall history as fetches land."""

from pyspark.sql import DataFrame, SparkSession

from puddlecast.jobs.refresh import open_quarantine_store, upsert_fetches
from puddlecast.schemas import SERIES_COLUMNS
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.store import Store
from puddlecast.streaming.base import RETAINED_VERSIONS, TableStream


class HistoryStream(TableStream):
    """Upserts landed fetches into the history at ``history_path``, tagging commits with ``run_tag`` if given.

    Each stored day records its source fetch, so out-of-order, duplicate or replayed fetches do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history_path: str,
        quarantine_path: str | None = None,
        run_tag: str | None = None,
    ):
        self.history = HistoryStore(spark, history_path, RETAINED_VERSIONS)
        self.run_tag = run_tag
        super().__init__(spark, folder)
        self.quarantine = open_quarantine_store(
            spark, quarantine_path or self.quarantine_path, RETAINED_VERSIONS
        )

    def open_table(self, path: str) -> Store:
        return self.history.store

    def apply_batch(self, batch_df: DataFrame, tag: str) -> None:
        upsert_fetches(
            batch_df,
            self.history,
            self.quarantine,
            self.run_tag and f"{self.run_tag}/{tag}",
        )

    def result(self) -> DataFrame:
        return self.history.rows().select(*SERIES_COLUMNS, "fetch_id")
