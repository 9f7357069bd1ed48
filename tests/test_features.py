"""Tests for feature computation on inputs small enough to verify by hand."""

import pytest

from puddlecast.jobs.feature_table import build_feature_table, refresh_feature_table
from puddlecast.operators.features import (
    FEATURES,
    latest_features,
    wetness,
    with_features,
)
from puddlecast.operators.observations import filter_valid_reports
from puddlecast.operators.readings import (
    filter_readings_by_date,
    aggregate_daily_totals,
    valid_readings,
)
from puddlecast.operators.series import get_latest_rows
from puddlecast.operators.trailing import (
    with_point_in_time_rainfall,
    compute_trailing_24h_peaks,
)
from puddlecast.plans.inputs import Inputs
from puddlecast.schemas import STATION_DAY_KEY
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe
from tests.helpers import (
    SERIES_SCHEMA,
    assert_same_rows,
    at,
    day,
    make_reading,
    report,
    rows,
    table,
)


def make_series_df(spark, totals_by_day):
    return create_small_dataframe(
        spark,
        [
            ("a", day(day_of_month), total)
            for day_of_month, total in totals_by_day.items()
        ],
        SERIES_SCHEMA,
    )


def test_window_frames_are_row_based_and_span_date_gaps(spark):
    series_df = make_series_df(spark, {10: 2.0, 1: 5.0, 2: 10.0})
    assert rows(with_features(series_df), "rain_date", *FEATURES) == [
        (day(1), 5, 5, 5, 5, 5),
        (day(2), 10, 15, 15, 15, 15),
        (day(10), 2, 12, 17, 17, 17),
    ]
    assert rows(latest_features(series_df)) == [("a", day(10), 2, 12, 17, 17, 17)]


def test_latest_features_exactly_match_full_series_computation(spark, data_dir):
    series_df = Inputs(spark, data_dir).series()
    assert rows(latest_features(series_df)) == rows(
        get_latest_rows(with_features(series_df), 1), *STATION_DAY_KEY, *FEATURES
    )


def test_null_total_counts_as_row_in_window_frame(spark):
    assert rows(
        latest_features(make_series_df(spark, {1: 1.0, 2: None, 3: None})), *FEATURES
    ) == [(None, None, 1, 1, 1)]


def test_wetness_decays_by_calendar_day_without_cutoff(spark):
    totals = [
        ("a", day(1, 1), 10.0),
        ("a", day(3, 1), -1.0),
        ("a", day(4, 1), None),
        ("a", day(31, 12), 0.0),
    ]
    values = [
        value
        for _, _, value in rows(
            wetness(create_small_dataframe(spark, totals, SERIES_SCHEMA))
        )
    ]
    assert values == pytest.approx([10, 6.4, 5.12, 10 * 0.8**365], rel=1e-12, abs=0)


def test_outlier_outside_window_does_not_affect_trailing_sums(spark):
    mm_by_time = {
        "03-01 06:00": 1e30,
        "03-01 06:00:01": 0.1,
        "03-02 06:00": 0.2,
        "03-02 06:00:01": 0.4,
    }
    valid_df = valid_readings(
        table(
            spark,
            "gauge_readings",
            [make_reading("a", at(time), mm) for time, mm in mm_by_time.items()],
        )
    )
    assert rows(compute_trailing_24h_peaks(valid_df))[1] == (
        "a",
        day(2),
        0.6,
        0.6,
        at("03-02 06:00:01"),
    )
    reports = [
        report("a", at(time), "Dry") for time in ("03-02 06:00", "03-03 06:00:01")
    ]
    rainfall_df = with_point_in_time_rainfall(
        valid_df, filter_valid_reports(table(spark, "track_observations", reports))
    )
    assert rows(rainfall_df, "rain_24h", "rain_48h") == [(None, 0.6), (0.3, 1e30)]


@pytest.mark.parametrize(
    "window", [(day(26), day(2, 4)), (day(27, 2), day(29, 2)), (day(1, 1), day(2, 1))]
)
def test_incremental_feature_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path, window
):
    inputs = Inputs(spark, awkward_dir)
    path = str(tmp_path / "features")
    build_feature_table(inputs.series(), path)
    refresh_feature_table(inputs.table("gauge_readings"), path, *window)
    totals_df = aggregate_daily_totals(
        valid_readings(filter_readings_by_date(inputs.table("gauge_readings"), *window))
    ).drop("readings")
    updated_df = (
        inputs.series()
        .join(totals_df, STATION_DAY_KEY, "left_anti")
        .unionByName(totals_df)
    )
    assert_same_rows(
        Store(spark, path).read().collect(), with_features(updated_df).collect()
    )
