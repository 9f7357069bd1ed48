"""Test that outputs are complete and free of duplicates when tasks fail midway and retry, as on executor loss."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql.functions import format_string, lit

from puddlecast.sources.history import HistoryStore
from puddlecast.sources.pages import write_pages
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import SERIES_SCHEMA, day, rows


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_upsert_is_idempotent_on_task_retry(spark, tmp_path):
    history = HistoryStore(spark, str(tmp_path / "history"))
    for rainfall_mm in (1.0, 2.0):
        totals = [
            (station_id, day(1, month), rainfall_mm)
            for station_id in "abc"
            for month in (2, 3)
        ]
        history.upsert(
            inject_task_failure(create_small_dataframe(spark, totals, SERIES_SCHEMA))
        )
        assert rows(history.series()) == totals


def test_write_pages_is_idempotent_on_task_retry(spark, tmp_path):
    pages_df = spark.range(40).select(
        format_string("%d.html", "id").alias("page_path"), lit("page").alias("html")
    )
    assert write_pages(inject_task_failure(pages_df), str(tmp_path)) == 40
    assert {path.name: path.read_text() for path in Path(tmp_path).glob("*.html")} == {
        f"{page_id}.html": "page" for page_id in range(40)
    }
