"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from puddlecast.plans import streams_sql
from puddlecast.plans.inputs import Inputs
from puddlecast.plans.inputs_sql import READINGS, REPORTS
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.sources.history import open_daily_store
from puddlecast.sources.store import Store
from puddlecast.sources.tables import stream_table
from puddlecast.streaming.activity import RainEventStream, SilenceStream
from puddlecast.streaming.conditions import ConditionStream
from puddlecast.streaming.history import HistoryStream
from puddlecast.streaming.labels import (
    AccuracyStream,
    LabelledDayStream,
    union_readings_and_reports,
)
from puddlecast.streaming.totals import CorrectedTotalsStream, DailyTotalsStream
from tests.awkward_data import write_table
from tests.helpers import (
    assert_matches_sql,
    at,
    day,
    connect_duckdb,
    make_reading,
    rows,
)

NUM_PARTS = 4


class FileFeed:
    """A streaming source directory that receives Parquet files one at a time."""

    def __init__(self, spark, directory: Path):
        self.spark = spark
        self.folder = directory
        self.numbers = count()

    def stream(self, table_name="gauge_readings"):
        (self.folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        return stream_table(self.spark, str(self.folder), table_name, files_per_batch=1)

    def land(self, *readings):
        path = self._next_file("gauge_readings")
        temp_path = path.with_name(".draft")
        write_table(temp_path, "gauge_readings", list(readings))
        temp_path.rename(path)
        return self.stream()

    def land_part(self, data_dir, table_name, part):
        source = pq.read_table(f"{data_dir}/{table_name}.parquet")
        source = (
            source.sort_by("received_at") if table_name == "gauge_readings" else source
        )
        part_size = len(source) // NUM_PARTS + 1
        pq.write_table(
            source.slice(part * part_size, part_size), self._next_file(table_name)
        )

    def _next_file(self, table_name):
        (self.folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        return self.folder / f"{table_name}.parquet" / f"{next(self.numbers)}.parquet"


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, tmp_path / "feed")


def stop_before_commit(stream, source_df):
    """Write a micro-batch to the table, then fail before Spark commits it to the checkpoint."""
    apply_batch = stream.apply_batch

    def apply_and_fail(batch_df, tag):
        apply_batch(batch_df, tag)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(stream, "apply_batch", apply_and_fail)
        stream.catch_up(source_df)


def replay_files(
    stream, feed, data_dir, table_name="gauge_readings", order=range(NUM_PARTS)
):
    for step, part in enumerate(order):
        feed.land_part(data_dir, table_name, part)
        if step == 1:
            stop_before_commit(stream, feed.stream(table_name))
        else:
            stream.catch_up(feed.stream(table_name))
    return stream.result()


def query_count(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()[0][0]


def test_daily_totals_and_quarantine_survive_restarts(
    spark, feed, awkward_dir, tmp_path
):
    stream = DailyTotalsStream(spark, str(tmp_path))
    result_df = replay_files(stream, feed, awkward_dir, order=(3, 0, 2, 1))
    assert_matches_sql(result_df, streams_sql.STREAM_DAILY_TOTALS, awkward_dir)
    rejected_sql = f"WITH {READINGS} SELECT count(*) - (SELECT count(*) FROM valid WHERE days_late <= 7) FROM typed"
    assert stream.quarantine.read().count() == query_count(awkward_dir, rejected_sql)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 0, 3, 1)])
@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (CorrectedTotalsStream, streams_sql.STREAM_CORRECTED_TOTALS),
        (RainEventStream, streams_sql.STREAM_RAIN_EVENTS),
        (SilenceStream, streams_sql.STREAM_SILENT_STATIONS),
    ],
    ids=["corrected totals", "rain events", "silences"],
)
def test_reading_streams_survive_restarts_in_any_file_order(
    spark, feed, awkward_dir, tmp_path, kind, sql, order
):
    assert_matches_sql(
        replay_files(kind(spark, str(tmp_path)), feed, awkward_dir, order=order),
        sql,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("kind", "total"),
    [(DailyTotalsStream, (7.0, 3)), (CorrectedTotalsStream, (6.0, 2))],
)
def test_late_file_is_counted_and_rewrites_only_affected_day(
    spark, feed, tmp_path, kind, total
):
    stream = kind(spark, str(tmp_path))
    reading_at = at("03-01 09:00")
    stream.catch_up(feed.land(make_reading("a", reading_at, 1)))
    stream.catch_up(
        feed.land(
            make_reading("a", at("03-02 09:00"), 1),
            make_reading("a", at("03-20 09:00"), 1),
        )
    )
    existing_dirs = set(stream.table.folders())
    late_df = feed.land(
        make_reading("a", reading_at, 2, at("03-01 10:00")),
        make_reading("a", at("03-01 12:00"), 4),
    )
    os.utime(
        feed.folder / "gauge_readings.parquet" / "2.parquet",
        (reading_at.timestamp(),) * 2,
    )
    assert rows(stream.catch_up(late_df)) == [
        ("a", day(1), *total),
        ("a", day(2), 1.0, 1),
        ("a", day(20), 1.0, 1),
    ]
    (new_dir,) = set(stream.table.folders()) - existing_dirs
    assert rows(spark.read.parquet(new_dir), "rain_date") == [(day(1),)]


def test_condition_stream_survives_restarts(spark, feed, awkward_dir, tmp_path):
    stream = ConditionStream(
        spark, str(tmp_path), Inputs(spark, awkward_dir).live_model().prediction()
    )
    result_df = replay_files(stream, feed, awkward_dir, order=(0, 3, 1, 2))
    assert_matches_sql(result_df, streams_sql.STREAM_CURRENT_CONDITION, awkward_dir)


def test_history_stream_survives_restarts(spark, feed, awkward_dir, tmp_path):
    stream = HistoryStream(
        spark, str(tmp_path), Inputs(spark, awkward_dir).history_store(str(tmp_path))
    )
    result_df = replay_files(stream, feed, awkward_dir, "landed_fetches")
    assert_matches_sql(result_df, streams_sql.STREAM_REFRESH_HISTORY, awkward_dir)
    quarantined = rows(Store(spark, stream.quarantine_path).read(), "fetch_id")
    assert len(quarantined) == len(set(quarantined)) > 0


def test_accuracy_stream_survives_restarts(spark, feed, awkward_dir, tmp_path):
    prediction_store = open_daily_store(spark, f"{tmp_path}/predictions")
    prediction_store.replace(
        Inputs(spark, awkward_dir).scored_days().select(*STATION_DAY_KEY, "prediction")
    )
    stream = AccuracyStream(spark, str(tmp_path), prediction_store.path)
    result_df = replay_files(stream, feed, awkward_dir, "track_observations")
    assert_matches_sql(result_df, streams_sql.STREAM_OBSERVATION_ACCURACY, awkward_dir)
    invalid_sql = f"WITH {REPORTS} SELECT count(*) FROM parsed WHERE observed_at IS NULL OR target IS NULL"
    assert spark.read.parquet(stream.quarantine_path).count() == query_count(
        awkward_dir, invalid_sql
    )


def test_labelled_day_stream_handles_either_source_arriving_first(
    spark, feed, awkward_dir, tmp_path
):
    stream = LabelledDayStream(spark, str(tmp_path))
    combined_df = union_readings_and_reports(
        feed.stream(), feed.stream("track_observations")
    )
    for table_name, parts in [
        ("track_observations", [0, 1]),
        ("gauge_readings", [0, 2, 3]),
        ("track_observations", [2, 3]),
    ]:
        for part in parts:
            feed.land_part(awkward_dir, table_name, part)
        stream.catch_up(combined_df)
    feed.land_part(awkward_dir, "gauge_readings", 1)
    stop_before_commit(stream, combined_df)
    assert_matches_sql(
        stream.catch_up(combined_df), streams_sql.STREAM_LABELLED_DAYS, awkward_dir
    )


def test_daily_totals_accept_readings_up_to_seven_days_late(spark, feed, tmp_path):
    stream = DailyTotalsStream(spark, str(tmp_path))
    future_dated = make_reading("b", at("12-01 00:00"), 1, at("03-01 00:00"))
    stream.catch_up(feed.land(make_reading("a", at("03-01 00:00"), 1), future_dated))
    too_late = make_reading("a", at("03-01 23:00"), 4, at("03-09 00:00"))
    stream.catch_up(
        feed.land(
            too_late, make_reading("a", at("03-01 00:00"), 2, at("03-08 23:59:59"))
        )
    )
    assert rows(stream.result()) == [("a", day(1), 3.0, 2), ("b", day(1, 12), 1.0, 1)]
    assert rows(stream.quarantine.read()) == [(*too_late, "too_late")]


def test_running_stream_processes_new_files(spark, feed, tmp_path):
    stream = RainEventStream(spark, str(tmp_path))
    (query,) = stream.start(feed.stream(), every="100 milliseconds")
    try:
        for hour in (1, 2):
            feed.land(make_reading("a", at(f"03-01 0{hour}:00"), 1))
            query.processAllAvailable()
            assert rows(stream.result(), "readings") == [(hour,)]
    finally:
        query.stop()


def test_correction_lowers_daily_total(spark, feed, tmp_path):
    stream = CorrectedTotalsStream(spark, str(tmp_path))
    reading_at = at("03-01 09:00")
    assert rows(
        stream.catch_up(feed.land(*[make_reading("a", reading_at, 5)] * 2))
    ) == [("a", day(1), 5.0, 1)]
    assert rows(
        stream.catch_up(feed.land(make_reading("a", reading_at, 1, at("03-02 09:00"))))
    ) == [("a", day(1), 1.0, 1)]


def test_late_reading_merges_events_across_month_boundary(spark, feed, tmp_path):
    stream = RainEventStream(spark, str(tmp_path))
    start = at("02-29 20:00")
    end = at("03-01 08:00")
    assert (
        stream.catch_up(
            feed.land(make_reading("a", start, 1), make_reading("a", end, 2))
        ).count()
        == 2
    )
    assert (
        stream.catch_up(feed.land(make_reading("a", at("03-01 02:00"), 0, end))).count()
        == 2
    )
    assert rows(
        stream.catch_up(feed.land(make_reading("a", at("03-01 02:00"), 4, end)))
    ) == [("a", start, end, 3, 7.0)]


def test_alert_opens_when_station_is_silent_and_closes_when_it_resumes(
    spark, feed, tmp_path
):
    stream = SilenceStream(spark, str(tmp_path))
    last_seen_at = at("02-28 00:00")
    assert (
        rows(
            stream.catch_up(
                feed.land(
                    make_reading("a", last_seen_at, 1),
                    make_reading("b", at("02-29 12:00"), 1),
                )
            )
        )
        == []
    )
    assert rows(
        stream.catch_up(feed.land(make_reading("b", at("02-29 12:00:01"), 1)))
    ) == [("a", last_seen_at, None)]
    resumed_at = at("03-01 06:00")
    assert rows(
        stream.catch_up(feed.land(make_reading("a", None, None, resumed_at)))
    ) == [("a", last_seen_at, resumed_at)]
