"""Test that approximate queries stay within their documented error bounds."""

import pytest

from puddlecast.plans import monitoring, monitoring_sql
from tests.helpers import connect_duckdb, rows


def assert_within_bounds(approx_rows, bounds):
    assert len(approx_rows) == len(bounds) > 0
    for row, (*exact_values, lower_bounds, upper_bounds) in zip(
        approx_rows, sorted(bounds), strict=True
    ):
        assert list(row[:-3]) == exact_values
        assert list(row[-3:]) == sorted(row[-3:])
        for lower, estimate, upper in zip(
            lower_bounds, row[-3:], upper_bounds, strict=True
        ):
            assert lower - 1e-6 <= estimate <= upper + 1e-6


def test_feature_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    bounds = (
        connect_duckdb(data_dir).sql(monitoring_sql.FEATURE_QUANTILE_BOUNDS).fetchall()
    )
    assert_within_bounds(
        rows(monitoring.approx_feature_quantiles(spark, data_dir)), bounds
    )
