"""Tests for the jobs that refresh and maintain the rainfall history."""

from datetime import date

import pytest

from puddlecast.jobs.archive import compact_history, store_clean_readings
from puddlecast.jobs.refresh import (
    merge_fetches,
    refresh_history,
    process_refresh_requests,
)
from puddlecast.operators.refresh_windows import resolve_refresh_window
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import (
    SERIES_SCHEMA,
    make_response,
    at,
    day,
    fetch,
    make_reading,
    rows,
    make_station,
    table,
)


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "history"), str(tmp_path / "set aside")


@pytest.fixture
def network(spark):
    stations = [
        make_station("a", ["rain", "spare"]),
        make_station("b"),
        make_station("bare", []),
    ]
    readings = [
        make_reading("a", at("03-02 23:59:59"), 1),
        make_reading("a", at("03-02 23:59:59"), 2, measure="spare"),
        make_reading("a", at("03-02 12:00"), 50, measure="retired"),
        make_reading("a", at("03-03 00:00"), 4),
        make_reading("a", at("03-04 00:00"), "n/a"),
        make_reading("b", at("03-02 00:00"), 1),
        make_reading("b", "2024-03-03 09:00", 1),
    ]
    return table(spark, "stations", stations), table(spark, "gauge_readings", readings)


def test_resolve_refresh_window():
    today = date(2024, 1, 30)
    assert resolve_refresh_window(today=today) == (date(2024, 1, 23), today)
    assert resolve_refresh_window("historical", today=today) == (
        date(2023, 11, 1),
        today,
    )
    assert resolve_refresh_window("latest", 2, day(1, 1), day(29, 1), today) == (
        day(28, 1),
        day(29, 1),
    )
    assert resolve_refresh_window("historical", 2, day(1, 1), day(29, 1), today) == (
        day(1, 1),
        day(29, 1),
    )
    with pytest.raises(ValueError, match="Unknown refresh mode"):
        resolve_refresh_window("Latest")


def test_refresh_upserts_history_and_is_idempotent(spark, network, paths):
    existing_rows = [
        ("a", day(1), 1.0),
        ("a", day(2), 5.0),
        ("a", day(4), 6.0),
        ("b", day(2), 7.0),
    ]
    HistoryStore(spark, paths[0]).upsert(
        create_small_dataframe(spark, existing_rows, SERIES_SCHEMA)
    )
    first_result = rows(refresh_history(*network, *paths, today=day(5)))
    assert first_result == [
        ("a", day(1), 1.0, "kept"),
        ("a", day(2), 3.0, "updated"),
        ("a", day(3), 4.0, "added"),
        ("a", day(4), 6.0, "kept"),
        ("b", day(2), 7.0, "kept"),
    ]
    assert rows(Store(spark, paths[1]).read()) == [
        ("b", "bad_time"),
        ("bare", "no_measures"),
    ]
    assert [
        row[:3] for row in rows(refresh_history(*network, *paths, today=day(5)))
    ] == [row[:3] for row in first_result]


def test_refresh_of_selected_stations_creates_missing_history(spark, network, paths):
    window = {"mode": "historical", "start_date": day(1), "end_date": day(2)}
    assert rows(
        refresh_history(*network, *paths, station_ids=["b", "typo"], **window)
    ) == [("b", day(2), 1.0, "added")]
    assert rows(Store(spark, paths[1]).read()) == [("typo", "no_measures")]


def test_refresh_without_matching_readings_returns_empty_history(network, paths):
    assert rows(refresh_history(*network, *paths, today=day(1, 1))) == []


def test_overlapping_requests_do_not_double_count(spark, network, paths):
    requests = [
        (1, "b", at("03-03 06:00"), None, None, "ignored", None),
        (2, "b", at("03-09 06:00"), "historical", None, "2024-03-02", ""),
        (3, "a", at("03-03 06:00"), "full", None, None, None),
        (4, "a", at("03-03 06:00"), "latest", None, None, "soon"),
    ]
    for origin in ("added", "updated"):
        history_df = process_refresh_requests(
            table(spark, "refresh_requests", requests), network[1], *paths
        )
        assert rows(history_df) == [("b", day(2), 1.0, origin)]
    assert rows(Store(spark, paths[1]).read(), "request_id", "reason") == [
        (3, "bad_mode"),
        (4, "bad_date"),
    ]


def test_merge_keeps_latest_valid_fetch_regardless_of_arrival_order(spark, paths):
    noon = at("03-01 12:00")
    newer = fetch(1, "a", at("03-03 06:00"), make_response((noon, 1), (noon, "1.5")))
    older = fetch(
        2, "a", at("03-02 06:00"), make_response((noon, 9), (at("03-02 01:00"), 4))
    )
    failed = fetch(
        3, "a", at("03-04 06:00"), make_response((noon, 7)), make_response(status=500)
    )

    def merge(*fetches):
        written_df = merge_fetches(table(spark, "landed_fetches", fetches), *paths)
        return rows(written_df, "rain_date", "rainfall_mm", "fetch_id")

    assert merge(newer, newer, failed) == [(day(1), 2.5, 1)]
    assert merge(older, failed, failed) == [(day(2), 4.0, 2)]
    assert rows(HistoryStore(spark, paths[0]).series()) == [
        ("a", day(1), 2.5),
        ("a", day(2), 4.0),
    ]
    (quarantined,) = Store(spark, paths[1]).read().collect()
    assert (quarantined.fetch_id, quarantined.reason, len(quarantined.responses)) == (
        3,
        "http_error",
        2,
    )


def test_in_place_compaction_keeps_latest_rows_and_allows_upserts(spark, paths):
    history_rows = [
        (1, "a", day(1), 5.0),
        (3, "a", day(1), None),
        (2, "a", day(2), float("nan")),
        (4, "a", day(3), 1.0),
    ]
    table(spark, "rainfall_history", history_rows).write.parquet(paths[0])
    for _ in range(2):
        compacted_df = compact_history(spark, paths[0])
        assert rows(compacted_df, "line_id", "rainfall_mm") == [
            (2, None),
            (3, None),
            (4, 1.0),
        ]
    history = HistoryStore(spark, paths[0])
    history.upsert(create_small_dataframe(spark, [("a", day(1), 2.0)], SERIES_SCHEMA))
    assert rows(history.series()) == [
        ("a", day(1), 2.0),
        ("a", day(2), None),
        ("a", day(3), 1.0),
    ]


def test_cleaning_quarantines_invalid_rows_unchanged(spark, paths):
    invalid_rows = [
        make_reading("a", None, "x"),
        make_reading("a", "", 1),
        make_reading("a", at("03-01 00:00"), "0,2"),
    ]
    readings_df = table(
        spark,
        "gauge_readings",
        [*invalid_rows, *[make_reading("a", at("03-01 00:00"), -0.1)] * 2],
    )
    assert rows(store_clean_readings(readings_df, *paths), "rainfall_mm") == [
        (-0.1,),
        (-0.1,),
    ]
    reasons = ("missing_time", "bad_time", "bad_value")
    assert rows(Store(spark, paths[1]).read()) == [
        (*row, reason) for row, reason in zip(invalid_rows, reasons, strict=True)
    ]


def test_latest_total_is_preserved_across_jobs_sharing_a_history(spark, network, paths):
    def merge(day_of_month, rainfall_mm):
        fetch_row = fetch(
            day_of_month,
            "a",
            at(f"03-0{day_of_month} 06:00"),
            make_response((at("03-03 01:00"), rainfall_mm)),
        )
        written_df = merge_fetches(
            table(spark, "landed_fetches", [fetch_row]), paths[0], f"{paths[1]} fetches"
        )
        return rows(written_df, "rainfall_mm", "previous_mm", "origin")

    assert merge(5, 5) == merge(5, 5) == [(5.0, None, "added")]
    assert ("a", day(3), 4.0, "updated") in rows(
        refresh_history(*network, *paths, today=day(5))
    )
    assert merge(4, 1) == merge(5, 5) == []
    refresh_history(*network, *paths, run_time=at("03-06 07:00"))
    assert merge(6, 2) == []
    assert rows(compact_history(spark, paths[0])) == [
        ("a", day(2), 3.0, None, 1),
        ("a", day(3), 4.0, None, 1),
    ]
    assert merge(4, 1) == []
    assert merge(7, 8) == [(8.0, 4.0, "updated")]


def test_multipart_fetch_is_deduplicated_and_rejected_if_any_part_fails(spark, paths):
    ok_response = make_response((at("03-01 01:00"), 1))
    error_response = make_response(status=500)
    fetched_at = at("03-02 06:00")
    parts = [
        (1, "a", ok_response, 0),
        (1, "a", ok_response, 1),
        (1, "a", ok_response, 1),
        (2, "b", ok_response, 0),
        (2, "b", error_response, 1),
    ]
    fetches = [
        fetch(fetch_id, station, fetched_at, response, part_no=part_no)
        for fetch_id, station, response, part_no in parts
    ]
    written_df = merge_fetches(table(spark, "landed_fetches", fetches), *paths)
    assert rows(written_df, "station_id", "rainfall_mm") == [("a", 2)]


def test_empty_request_queue_is_a_no_op(spark, network, paths):
    assert (
        rows(
            process_refresh_requests(
                table(spark, "refresh_requests", []), network[1], *paths
            )
        )
        == []
    )
