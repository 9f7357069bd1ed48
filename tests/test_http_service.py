"""Tests for the HTTP service client using an in-process fake transport. All URLs and responses are synthetic."""

import json
from datetime import timedelta
from itertools import count, islice
from types import SimpleNamespace

import pytest
import requests

from puddlecast.jobs.landing import (
    land_fetches,
    refresh_from_service,
    build_fetch_windows,
)
from puddlecast.jobs.refresh import merge_fetches
from puddlecast.operators.refresh_windows import split_windows_into_slices
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.http_service import HttpService, web_transport
from puddlecast.sources.service import ArchiveService
from puddlecast.sources.tables import create_small_dataframe, create_station_dataframe
from tests.helpers import (
    SERIES_SCHEMA,
    at,
    day,
    make_reading,
    rows,
    make_station,
    table,
)

PAGE_SIZE = 10


def make_http_service(readings, stations=(), failures=None, arrivals=()) -> HttpService:
    catalogues = {
        f"root/id/stations/{station_id}/measures": catalogue
        for station_id, _, _, catalogue in stations
    }

    def connect():
        available_readings = list(readings)
        pending_batches = list(arrivals)

        def fake_get(url, params):
            if url in (failures or {}):
                return failures[url]
            if url.endswith("/measures") and url not in catalogues:
                return 404, ""
            if params["_offset"] and pending_batches:
                available_readings.extend(pending_batches.pop(0))
            start = params.get("startdate", "0")
            end = params.get("enddate", "9")
            items = json.loads(catalogues.get(url, "{}")).get("items") or [
                {"dateTime": timestamp, "value": value}
                for _, measure_id, timestamp, value, _ in sorted(
                    available_readings, reverse=True
                )
                if url == f"{measure_id}/readings" and start <= timestamp[:10] <= end
            ]
            return 200, json.dumps(
                {
                    "items": items[params["_offset"] :][
                        : min(params["_limit"], PAGE_SIZE)
                    ]
                }
            )

        return fake_get

    return HttpService(
        "root", connect, connections=2, page_size=PAGE_SIZE, slice_days=4
    )


@pytest.fixture
def measures(spark):
    measure_rows = [("a", "a/rain"), ("a", "a/spare"), ("b", "b/rain")]
    return create_small_dataframe(
        spark, measure_rows, "station_id string, measure_id string"
    )


@pytest.fixture
def crowded():
    """Return readings that cover pagination edge cases.

    Includes a slice larger than one page, a day of exactly two pages, and a day of duplicates with the same timestamp.
    """
    return [
        *[
            make_reading("a", at("03-01 00:00") + timedelta(hours=6 * step), 0.5)
            for step in range(40)
        ],
        *[
            make_reading("a", at("03-12 00:00") + timedelta(minutes=step), 1)
            for step in range(2 * PAGE_SIZE)
        ],
        *[make_reading("a", at("03-13 08:00"), 2)] * (2 * PAGE_SIZE + 3),
        make_reading("a", at("03-02 09:00"), 7, measure="spare"),
        make_reading("b", at("03-02 09:00"), "n/a"),
        make_reading("b", at("03-20 09:00"), 1),
    ]


def test_pagination_does_not_drop_or_duplicate_readings(spark, measures, crowded):
    archive = ArchiveService(table(spark, "gauge_readings", crowded))
    assert rows(make_http_service(crowded).readings(measures, day(2), day(13))) == rows(
        archive.readings(measures, day(2), day(13))
    )


@pytest.mark.parametrize("per_page", [1, 7, PAGE_SIZE + 3])
def test_pagination_reads_existing_rows_exactly_once_during_concurrent_inserts(
    measures, per_page
):
    initial_readings = [
        make_reading("a", at("03-12 00:00") + timedelta(minutes=step), 1)
        for step in range(4 * PAGE_SIZE)
    ]
    new_readings = (
        make_reading("a", at("03-12 12:00") + timedelta(seconds=step), 9)
        for step in count()
    )
    service = make_http_service(
        initial_readings,
        arrivals=[list(islice(new_readings, per_page)) for _ in range(30)],
    )
    assert rows(service.readings(measures, day(12), day(12)), "date_time") == [
        (row[2],) for row in initial_readings
    ]


def test_raises_when_service_ignores_offset(measures):
    page = json.dumps(
        {
            "items": [
                {"dateTime": f"2024-03-01T00:00:0{second}Z"}
                for second in range(PAGE_SIZE)
            ]
        }
    )
    with pytest.raises(ConnectionError):
        make_http_service([], failures={"b/rain/readings": (200, page)}).readings(
            measures, day(1), day(1)
        )


def test_only_overlapping_or_adjacent_windows_are_merged(spark):
    windows = [
        ("a", day(start), day(end))
        for start, end in [(9, 9), (20, 21), (10, 12), (11, 11), (25, 24)]
    ]
    slices_df = split_windows_into_slices(
        create_small_dataframe(
            spark, windows, "station_id string, start_date date, end_date date"
        ),
        [],
        32,
    )
    assert rows(slices_df) == [(day(9), day(12)), (day(20), day(21))]


def test_refresh_reports_every_station_and_is_idempotent(spark, tmp_path):
    stations = [
        make_station("a", [f"m{index}" for index in range(2 * PAGE_SIZE + 1)]),
        make_station("idle"),
    ]
    readings = [
        make_reading("a", at(f"03-0{n} 00:00"), 5 * n, measure=f"m{10 * n}")
        for n in (1, 2)
    ]
    failures = {
        "root/id/stations/cut/measures": (200, '{"items": [{"@id": "cut/r'),
        "root/id/stations/idle/measures": (200, '{"items": [{"@id": "idle/rain"}]}'),
    }
    service = make_http_service(
        [*readings, make_reading("idle", at("02-10 00:00"), 1)], stations, failures
    )
    history = HistoryStore(spark, f"{tmp_path}/history")
    stations_df = create_station_dataframe(spark, ["a", "cut", "idle"])
    history.upsert(
        create_small_dataframe(
            spark, [("a", day(1), 9.0), ("cut", day(1), 2.0)], SERIES_SCHEMA
        )
    )
    for _ in range(2):
        paths = history.store.path, f"{tmp_path}/report"
        report_df = refresh_from_service(
            service, stations_df, *paths, run_time=at("03-03 06:00")
        )
        assert rows(
            report_df,
            "station_id",
            "status",
            "readings",
            "added_days",
            "updated_days",
            "saved_mm",
        ) == [
            ("a", "ok", 2, 1, 1, 15.0),
            ("cut", "bad_json", 0, 0, 0, 2.0),
            ("idle", "ok", 0, 0, 0, 0.0),
        ]
    hints = rows(
        report_df.dropna(subset="hint"),
        "station_id",
        "hint",
        "latest_date",
        "starts_before",
        "ends_after",
    )
    assert hints == [("idle", "available", day(10, 2), False, True)]


@pytest.mark.parametrize(
    "failure", [(500, '{"items": []}'), (None, None), (200, '{"items": [')]
)
def test_failed_request_raises_instead_of_returning_empty_result(measures, failure):
    with pytest.raises(ConnectionError, match="b/rain"):
        make_http_service([], failures={"b/rain/readings": failure}).readings(
            measures, day(1), day(2)
        )


def test_landed_fetches_merge_into_daily_totals_excluding_failed_stations(
    spark, crowded, tmp_path
):
    stations = [
        make_station("a", ["rain", "spare"]),
        make_station("b", ["rain", "broken"]),
        make_station("bare", []),
    ]
    service = make_http_service(
        crowded, stations, failures={"b/broken/readings": (503, "busy")}
    )
    refresh_requests = [
        (n, station_id, at("03-21 05:00"), "historical", None, "2024-03-02", None)
        for n, station_id in enumerate("ax")
    ]
    windows_df = build_fetch_windows(
        table(spark, "stations", stations),
        day(13),
        day(21),
        table(spark, "refresh_requests", refresh_requests),
    )
    assert rows(
        land_fetches(service, windows_df, f"{tmp_path}/landed", at("03-21 06:00"))
    ) == [
        ("a", "ok", 2, 80),
        ("b", "http_error", 2, 0),
        ("bare", "no_measures", 0, 0),
        ("x", "http_error", 0, 0),
    ]
    landed_df = spark.read.parquet(f"{tmp_path}/landed")
    assert {len(responses) for (responses,) in rows(landed_df, "responses")} == {1}
    merged_df = merge_fetches(landed_df, f"{tmp_path}/history", f"{tmp_path}/bad")
    expected_totals = {2: 9.0, **dict.fromkeys(range(3, 11), 2.0), 12: 20.0, 13: 46.0}
    assert rows(merged_df, "station_id", "rain_date", "rainfall_mm") == [
        ("a", day(n), mm) for n, mm in expected_totals.items()
    ]


def test_repeated_landing_with_different_responses_does_not_double_count(
    spark, tmp_path
):
    windows_df = build_fetch_windows(
        create_station_dataframe(spark, ["a"]), day(1), day(1)
    )
    for amount in (2, 2, 3):
        service = make_http_service(
            [make_reading("a", at("03-01 01:00"), amount)], [make_station("a")]
        )
        land_fetches(service, windows_df, f"{tmp_path}/landed", at("03-01 06:00"))
    merged_df = merge_fetches(
        spark.read.parquet(f"{tmp_path}/landed"),
        f"{tmp_path}/history",
        f"{tmp_path}/bad",
    )
    assert rows(merged_df, "rainfall_mm") in ([(2.0,)], [(3.0,)])


def test_web_transport_returns_status_or_none_on_connection_error(monkeypatch):
    def fake_get(session, url, params, timeout):
        if url.endswith("down"):
            raise requests.ConnectionError
        return SimpleNamespace(status_code=404, text=json.dumps(params))

    monkeypatch.setattr(requests.Session, "get", fake_get)
    get = web_transport()
    assert get("https://gauges.example/gone", {"a": 1}) == (404, '{"a": 1}')
    assert get("https://gauges.example/down", {}) == (None, None)
