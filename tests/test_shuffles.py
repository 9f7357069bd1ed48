"""Tests for the operators' shuffle volume and edge-case handling. All test data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import groupby, product
from random import Random

import pytest

from puddlecast.operators import frames
from puddlecast.operators.history_quality import find_gaps
from puddlecast.operators.readings import valid_readings
from puddlecast.operators.series import build_daily_series
from puddlecast.operators.trailing import (
    with_point_in_time_rainfall,
    compute_trailing_24h_peaks,
)
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, at, day, make_reading, rows, table

REPORTS_SCHEMA = "station_id string, observed_at timestamp_ntz, target int"


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task limits so a few thousand rows count as a large table and a thousand per key as skew."""
    monkeypatch.setattr(frames, "HELD_ROWS_PER_TASK", 250)
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1_000)


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of records written by its shuffles."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def typed(spark, readings):
    return valid_readings(
        table(spark, "gauge_readings", [make_reading(*row) for row in readings])
    )


def stored(spark, totals):
    return build_daily_series(
        table(
            spark,
            "rainfall_history",
            [(line_id, *row) for line_id, row in enumerate(totals)],
        )
    )


def generate_random_rows(count: int, values: list, days: int) -> list[tuple]:
    """Generate (station, time, value) rows around the Unix epoch, including null stations, null times and duplicates."""
    choice = Random(count).choice
    start = datetime(1970, 1, 1) - timedelta(days // 2)
    times = [
        start + timedelta(hours=6 * n, seconds=offset)
        for n in range(4 * days)
        for offset in (-1, 0, 1)
    ]
    sampled_rows = [
        (choice(["a", "b", "", None]), choice(times), choice(values))
        for _ in range(count)
    ]
    return [*sampled_rows, *sampled_rows[::7], ("a", None, values[0])]


def expected_rain_total(readings, station, end, days):
    amounts = [
        mm
        for reading_station, time, mm in readings
        if reading_station == station
        and time
        and mm is not None
        and end - timedelta(days) < time <= end
    ]
    return round(sum(amounts), 6) if amounts else None


def test_reports_are_not_shuffled_once_per_lookback_day(spark):
    times = [at("03-01 00:00") + timedelta(hours=n) for n in range(800)]
    reports_df = create_small_dataframe(
        spark, [("a", time, 0) for time in times], REPORTS_SCHEMA
    )
    assert (
        count_shuffled_rows(
            with_point_in_time_rainfall(
                typed(spark, [("a", time, 1) for time in times[::24]]), reports_df
            )
        )
        < 8 * 800
    )


@pytest.mark.parametrize("days", [(1, 2, 3, 5, 7), (1,), (2, 20)])
def test_point_in_time_rainfall_matches_brute_force_on_edge_cases(spark, days):
    readings, reports = generate_random_rows(
        90, [0.0, 0.0, 0.0, 0.2, 3.5, -1.25, None], 30
    ), generate_random_rows(400, [0, 1, 2], 50)
    reports += [
        ("no gauge", datetime(1970, 1, 2), 0),
        ("a", datetime(1970, 1, 5, 9, 0, 0, 500_000), 1),
    ]
    expected = [
        (
            station,
            time,
            target,
            *[
                (
                    expected_rain_total(readings, station, time, n)
                    if time and station is not None
                    else None
                )
                for n in days
            ],
        )
        for station, time, target in reports
    ]
    actual_df = with_point_in_time_rainfall(
        typed(spark, readings),
        create_small_dataframe(spark, reports, REPORTS_SCHEMA),
        days,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_point_in_time_rainfall_handles_empty_inputs(spark):
    single_row = [("a", at("03-01 09:00"), 1)]
    assert rows(
        with_point_in_time_rainfall(
            typed(spark, []), create_small_dataframe(spark, single_row, REPORTS_SCHEMA)
        )
    ) == [(*single_row[0], *[None] * 5)]
    assert (
        rows(
            with_point_in_time_rainfall(
                typed(spark, single_row),
                create_small_dataframe(spark, [], REPORTS_SCHEMA),
            )
        )
        == []
    )


def test_peaks_shuffle_readings_once_and_pre_aggregate_skewed_keys(spark, small_tasks):
    readings = [
        ("a", at("03-01 00:00") + timedelta(minutes=15 * n), 0 if n % 10 else 1)
        for n in range(2_000)
    ]
    skewed_readings = [("b", at("03-05 09:00"), 1)] * 5_000
    assert (
        count_shuffled_rows(compute_trailing_24h_peaks(typed(spark, readings))) < 2_300
    )
    assert (
        count_shuffled_rows(
            compute_trailing_24h_peaks(typed(spark, readings + skewed_readings))
        )
        < 2_300
    )


@pytest.mark.parametrize("flooded", [[], ["a", None]], ids=["even", "flooded"])
def test_peaks_match_brute_force_on_edge_cases(spark, small_tasks, flooded):
    readings = generate_random_rows(600, [0.0, 0.0, 0.0, 0.2, 1.25, -1.25, None], 20)
    readings += [(station, datetime(1970, 1, 3, 6), 0.5) for station in flooded] * 1_500
    totals_by_station_day = {}
    for station, time in {
        (station, time) for station, time, mm in readings if time and mm is not None
    }:
        totals_by_station_day.setdefault((station, time.date()), {})[time] = (
            expected_rain_total(readings, station, time, 1)
        )
    expected = [
        (*key, max(totals.values()), totals[max(totals)], max(totals))
        for key, totals in totals_by_station_day.items()
    ]
    assert_same_rows(
        compute_trailing_24h_peaks(typed(spark, readings)).collect(), expected
    )


def test_peak_can_occur_at_zero_reading_after_negative_reading_leaves_window(spark):
    rainfall_by_time = {
        "03-01 06:00": -2,
        "03-01 18:00": 5,
        "03-02 01:00": 0,
        "03-02 12:00": 0,
        "03-02 23:00": 0,
    }
    peaks_df = compute_trailing_24h_peaks(
        typed(spark, [("a", at(time), mm) for time, mm in rainfall_by_time.items()])
    )
    assert rows(peaks_df) == [
        ("a", day(1), 3, 3, at("03-01 18:00")),
        ("a", day(2), 5, 0, at("03-02 23:00")),
    ]


def test_peaks_are_empty_for_empty_input(spark):
    assert rows(compute_trailing_24h_peaks(typed(spark, []))) == []


def test_find_gaps_shuffles_history_once(spark, small_tasks):
    totals = [
        (station, day(1) + timedelta(n), 1.0)
        for station in "abcdefghij"
        for n in range(201)
        if n != 4
    ]
    assert (
        count_shuffled_rows(
            find_gaps(
                stored(spark, totals), typed(spark, [("a", at("03-05 09:00"), 1)])
            )
        )
        < 2_100
    )


def test_find_gaps_matches_brute_force_on_all_short_series(spark):
    totals, readings, expected = [], [], []
    # An ellipsis marks a date with no row, as opposed to a row with null rainfall.
    for case_id, (values, reading_days) in enumerate(
        product(product([1.0, None, ...], repeat=5), [(1, 2, 4, 5), (3, 6, 7)])
    ):
        station, has_total = str(case_id), {
            n: mm is not None for n, mm in enumerate(values, 2) if mm is not ...
        }
        totals += [(station, day(n), values[n - 2]) for n in has_total]
        readings += [(station, at(f"03-0{n} 09:00"), 0) for n in reading_days] * 2
        day_range = range(min(has_total), max(has_total) + 1) if has_total else []
        gaps = [
            list(group)
            for is_missing, group in groupby(day_range, lambda n: not has_total.get(n))
            if is_missing
        ]
        expected += [
            (
                station,
                day(gap[0]),
                day(gap[-1]),
                len(gap),
                len({*gap} & {*reading_days}),
            )
            for gap in gaps
        ]
    assert_same_rows(
        find_gaps(stored(spark, totals), typed(spark, readings)).collect(), expected
    )


def test_find_gaps_handles_null_keys_duplicate_dates_and_outlier_year(spark):
    totals = [
        (None, day(1), 1.0),
        (None, day(4), 1.0),
        ("b", date(1900, 1, 1), 1.0),
        ("b", day(2), 1.0),
    ]
    totals += [
        ("a", None, 1.0),
        ("a", day(1), 1.0),
        ("a", day(1), float("inf")),
        ("a", day(2), None),
    ]
    totals += [("a", day(2), 0.0), ("c", None, None)]
    readings = [
        (station, at("03-02 09:00"), 1) for station in (None, "a", "no history")
    ]
    readings += [
        ("a", at("03-01 09:00"), None),
        ("a", None, 1),
        ("b", at("03-01 09:00"), 1),
    ]
    assert rows(find_gaps(stored(spark, totals), typed(spark, readings))) == [
        (None, day(2), day(3), 2, 1),
        ("a", day(1), day(1), 1, 0),
        ("b", date(1900, 1, 2), day(1), 45_350, 1),
    ]


def test_find_gaps_handles_empty_inputs(spark):
    assert rows(find_gaps(stored(spark, [("a", day(1), None)]), typed(spark, []))) == [
        ("a", day(1), day(1), 1, 0)
    ]
    assert (
        rows(find_gaps(stored(spark, []), typed(spark, [("a", at("03-01 09:00"), 1)])))
        == []
    )
