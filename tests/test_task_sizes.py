"""Test that per-task data volume stays bounded as tables grow. All test data is synthetic."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    date_sub,
    expr,
    floor,
    format_string,
    lit,
    spark_partition_id,
    timestamp_add,
    xxhash64,
)

from puddlecast.jobs import publishing
from puddlecast.operators import fetches, frames, site_index
from puddlecast.operators.readings import corrected_totals, deduplicate_readings
from puddlecast.plans.catalogue import discover_queries
from puddlecast.session import checkpoint_dataframe
from puddlecast.sources.service import ReplayService
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe
from puddlecast.streaming.totals import CorrectedTotalsStream
from tests.helpers import make_response, at, day, fetch, make_reading, rows, table


@pytest.fixture
def session(spark):
    """Return a session that defaults to a single shuffle partition."""
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    return single_partition_session


def max_partition_share(df) -> float:
    sizes = [
        size
        for _, size in rows(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_single_partition_write_is_read_as_multiple_partitions(session, tmp_path):
    original_conf = session.conf.getAll
    numbers_df = session.range(0, 8_000_000, 1, 1).select(xxhash64("id").alias("n"))
    stored_df = Store(session, str(tmp_path)).replace(numbers_df)
    assert stored_df.count() == 8_000_000
    assert (
        stored_df.rdd.getNumPartitions() >= 8 and max_partition_share(stored_df) < 0.3
    )
    assert stored_df.sparkSession is session and session.conf.getAll == original_conf


def test_ledger_uses_zstd_compression(session, tmp_path):
    reading_at = at("03-01 09:00")
    stream = CorrectedTotalsStream(session, str(tmp_path))
    batch_df = table(
        session,
        "gauge_readings",
        [
            make_reading("a", reading_at, 3),
            make_reading("a", reading_at, 2, at("03-01 10:00")),
        ],
    )
    stream.apply_batch(batch_df, "first")
    assert rows(stream.result()) == [("a", day(1), 2.0, 1)]
    files = Path(stream.ledger.path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def deliveries(session, num_rows: int):
    """Generate one day of readings for 100 stations, each sent as 3 mm and then corrected to 2 mm."""
    row_id = col("id")
    midnight = lit("2024-03-01").cast("timestamp_ntz")
    readings_df = session.range(num_rows).select(
        (floor(row_id / 2) % 100).cast("string").alias("station_id"),
        lit("rain").alias("measure_id"),
        timestamp_add("SECOND", floor(row_id / 200), midnight).alias("reading_at"),
        midnight.cast("date").alias("rain_date"),
        (3.0 - row_id % 2).alias("rainfall_mm"),
        timestamp_add("SECOND", row_id, midnight).alias("received_at"),
    )
    # Materialize like real readings, or constant folding would drop the literal columns from the grouping keys.
    return checkpoint_dataframe(readings_df)


def test_deduplicate_readings_uses_small_partitions(session):
    assert max_partition_share(deduplicate_readings(deliveries(session, 300_000))) < 0.5


def test_range_scan_broadcasts_measures_at_most_once(
    session, awkward_dir, monkeypatch, capsys
):
    def run_range_scan():
        result_df = discover_queries()["readings_range_scan"](session, awkward_dir)
        result_df.explain()
        return capsys.readouterr().out, rows(result_df)

    plan, broadcast_result = run_range_scan()
    assert "Broadcast" in plan and "salt" not in plan
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 4)
    plan, shuffle_result = run_range_scan()
    assert "Broadcast" not in plan and "Sort" not in plan
    assert broadcast_result and shuffle_result == broadcast_result


def test_large_lookup_is_repartitioned_before_replication(session, monkeypatch):
    shares, original = [], frames._evenly_salted

    def spy(*join_sides):
        salted_df, replicated_df = original(*join_sides)
        shares.append(max_partition_share(replicated_df))
        return salted_df, replicated_df

    monkeypatch.setattr(frames, "_evenly_salted", spy)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 19_000)
    joined_df = frames.bounded_hash_join(
        session.range(19_998, 20_002),
        session.range(0, 20_000, 1, 1),
        ["id"],
        "left_semi",
    )
    assert rows(joined_df) == [(19_998,), (19_999,)]
    assert max(shares) < 0.5


def test_corrected_totals_read_large_file_in_small_splits(session, tmp_path):
    raw_df = table(session, "gauge_readings", [make_reading("a", at("03-01 09:00"), 2)])
    padding_df = session.range(0, 8_000, 1, 1).select(
        expr("transform(sequence(1, 1000), n -> xxhash64(id, n)) AS filler")
    )
    padding_df.crossJoin(broadcast(raw_df)).write.parquet(
        f"{tmp_path}/gauge_readings.parquet"
    )
    session.conf.set("spark.sql.adaptive.enabled", "false")
    totals_df = discover_queries()["corrected_daily_totals"](session, str(tmp_path))
    assert rows(totals_df) == [("a", day(1), 2.0, 16_000.0, 7_999)]
    assert b"+-(8) " in totals_df.rdd.toDebugString()


def test_skewed_duplicates_do_not_change_corrected_totals(session, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    readings_df = deliveries(session, 1_000)
    duplicates_df = (
        readings_df.filter(col("station_id") == "0")
        .crossJoin(session.range(20))
        .drop("id")
    )
    other_totals = [
        (str(station_id), day(1), 10.0, 25.0, 5) for station_id in range(1, 100)
    ]
    assert rows(corrected_totals(readings_df.union(duplicates_df))) == [
        ("0", day(1), 10.0, 525.0, 205),
        *sorted(other_totals),
    ]


def test_fetch_does_not_broadcast_requests_or_responses(session, capsys):
    responses = [
        (1, "rain/readings", day(2), 0, 200, "{}"),
        (2, "/id/stations/a/measures", None, 0, 200, "{}"),
    ]
    service = ReplayService(table(session, "service_answers", responses), "")
    measures_df = create_small_dataframe(
        session, [("a", "rain")], "station_id string, measure_id string"
    )
    windows_df = create_small_dataframe(
        session,
        [("a", day(1), day(31))],
        "station_id string, start_date date, end_date date",
    )
    for pages_df in service.answers(measures_df, windows_df), service.catalogues(
        windows_df
    ):
        assert rows(pages_df, "station_id", "page_no", "body") == [("a", 0, "{}")]
        pages_df.explain()
        assert "Broadcast" not in capsys.readouterr().out


@pytest.fixture(scope="module")
def long_history(spark, awkward_dir, tmp_path_factory) -> str:
    """Create a data directory with 600 days of history for 500 stations, at 1 mm per day."""
    data_dir = tmp_path_factory.mktemp("long-history")
    shutil.copytree(
        awkward_dir,
        data_dir,
        ignore=shutil.ignore_patterns("rainfall_history.*"),
        dirs_exist_ok=True,
    )
    spark.range(300_000).select(
        col("id").alias("line_id"),
        concat(lit("gauge-"), col("id") % 500).alias("station_id"),
        date_sub(lit("2024-03-31").cast("date"), (col("id") / 500).cast("int")).alias(
            "rain_date"
        ),
        lit(1.0).alias("rainfall_mm"),
    ).write.parquet(f"{data_dir}/rainfall_history.parquet")
    return str(data_dir)


def test_wetness_index_uses_small_partitions(session, long_history):
    wetness_df = discover_queries()["wetness_index"](session, long_history)
    assert tuple(
        wetness_df.agg(count("*"), F.min("wetness"), F.max("wetness")).first()
    ) == pytest.approx((300_000, 1, 5))
    assert max_partition_share(wetness_df) < 0.5


def capture_max_partition_shares(monkeypatch, function_name: str) -> list[float]:
    """Record the largest partition's share of rows for each series a publishing job passes to ``function_name``."""
    shares = []
    original = getattr(publishing, function_name)

    def spy(series_df, *args):
        shares.append(max_partition_share(series_df))
        return original(series_df, *args)

    monkeypatch.setattr(publishing, function_name, spy)
    return shares


def test_site_index_reads_history_in_small_partitions(
    session, long_history, monkeypatch
):
    shares = capture_max_partition_shares(monkeypatch, "status_reports")
    assert (
        discover_queries()["publish_site_index"](session, long_history).count() == 500
    )
    assert max(shares) < 0.5


def test_status_reports_use_small_partitions(session, long_history, monkeypatch):
    shares = capture_max_partition_shares(monkeypatch, "status_reports")
    reports_df = discover_queries()["publish_status_report"](session, long_history)
    assert (
        rows(reports_df, "rain_date", "rain_7d", "recent_rows")
        == [(day(31), 7.0, 7)] * 500
    )
    assert max(shares) < 0.5


def test_recent_history_tail_uses_small_partitions(session, long_history):
    tail_df = discover_queries()["recent_history_tail"](session, long_history)
    assert rows(tail_df.groupBy("row_no", "rain_date").count()) == [
        (n, day(21 + n), 500) for n in range(1, 11)
    ]
    assert max_partition_share(tail_df) < 0.5


def test_rainfall_bars_use_small_partitions(session, long_history):
    bars_df = discover_queries()["recent_rainfall_bars"](session, long_history)
    assert rows(bars_df.groupBy("bar_no", "width_pct").count()) == [
        (n, 100.0, 500) for n in range(1, 8)
    ]
    assert max_partition_share(bars_df) < 0.5


def test_status_pages_use_small_partitions(session, long_history):
    pages_df = discover_queries()["render_status_pages"](session, long_history)
    assert rows(pages_df, "rain_date") == [(day(31),)] * 500
    assert max_partition_share(pages_df) < 0.5


def test_daily_update_predicts_in_small_partitions_before_and_after_merge(
    session, long_history, monkeypatch
):
    shares = capture_max_partition_shares(monkeypatch, "latest_features")
    conditions_df = discover_queries()["daily_update_run"](session, long_history)
    assert (
        rows(conditions_df.filter(col("station_id").startswith("gauge-")), "rain_7d")
        == [(7.0,)] * 500
    )
    assert len(shares) == 2 and max(shares) < 0.5


@pytest.fixture
def wide_session(session):
    """Return a session with eight uncoalesced shuffle partitions, so only key skew can concentrate rows in one."""
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("tracks", [20_000, 20_001])
def test_skewed_area_is_paginated_across_partitions(wide_session, tracks):
    entries_df = wide_session.range(1, tracks + 1).select(
        lit("north").alias("area"),
        col("id").alias("list_no"),
        format_string("<%d>", "id").alias("entry_html"),
    )
    # Materialize, or Spark would prune the steps that build the HTML when only counting pages per partition.
    pages_df = checkpoint_dataframe(site_index.index_pages(entries_df))
    html_by_path = dict(rows(pages_df))
    page_path = "area-north.html"
    entries_per_page = []
    while page_path:
        html = html_by_path.pop(page_path)
        entries_per_page.append(
            [int(list_no) for list_no in re.findall(r"<(\d+)>", html)]
        )
        page_path = "".join(re.findall(r'href="([^"]+)" rel="next"', html))
    assert entries_per_page == [
        list(range(start, min(start + 500, tracks + 1)))
        for start in range(1, tracks + 1, 500)
    ]
    assert list(html_by_path) == ["index.html"]
    assert max_partition_share(pages_df) < 0.5


def test_site_index_without_station_register_is_not_skewed(
    wide_session, long_history, monkeypatch
):
    page_stats = []

    def spy(entries_df):
        pages_df = checkpoint_dataframe(site_index.index_pages(entries_df))
        page_stats.append((pages_df.count(), max_partition_share(pages_df)))
        return pages_df

    monkeypatch.setattr(publishing, "index_pages", spy)
    monkeypatch.setattr(site_index, "ITEMS_PER_PAGE", 10)
    assert (
        discover_queries()["render_status_pages"](wide_session, long_history).count()
        == 500
    )
    [(page_count, share)] = page_stats
    assert page_count == 51 and share < 0.5


@pytest.fixture(scope="module")
def bulky_fetches(spark, awkward_dir, tmp_path_factory) -> str:
    """Create a data directory whose landed fetches are a single 64 MB file."""
    data_dir = tmp_path_factory.mktemp("bulky-fetches")
    shutil.copytree(
        awkward_dir,
        data_dir,
        ignore=shutil.ignore_patterns("landed_fetches.*"),
        dirs_exist_ok=True,
    )
    fetches_df = table(
        spark,
        "landed_fetches",
        [fetch(1, "a", at("03-02 06:00"), make_response((at("03-01 09:00"), 2)))],
    )
    padding_df = spark.range(0, 8_000, 1, 1).select(
        expr("transform(sequence(1, 1000), n -> xxhash64(id, n)) AS filler")
    )
    padding_df.crossJoin(broadcast(fetches_df)).write.parquet(
        f"{data_dir}/landed_fetches.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["daily_update_run", "merge_landed_fetches", "daily_total_versions"]
)
def test_large_fetch_file_is_parsed_in_small_splits_without_shuffle(
    session, bulky_fetches, monkeypatch, name
):
    scan_stats = []

    def spy(scan_df):
        partitioned_df = frames.spread(scan_df)
        scan_stats.append((scan_df.rdd.getNumPartitions(), partitioned_df is scan_df))
        return partitioned_df

    monkeypatch.setattr(fetches, "spread", spy)
    assert (
        discover_queries()[name](session, bulky_fetches)
        .filter(col("station_id") == "a")
        .count()
        == 1
    )
    assert scan_stats == [(8, True)]
