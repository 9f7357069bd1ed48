"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from puddlecast.schemas import TABLE_SCHEMAS
from puddlecast.sources.tables import create_small_dataframe

SERIES_SCHEMA = "station_id string, rain_date date, rainfall_mm double"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_of_month: int, month: int = 3) -> date:
    return date(2024, month, day_of_month)


def at(text: str) -> datetime:
    """Parse ``MM-DD HH:MM[:SS]`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[name])


def make_reading(
    station: str,
    event_time: datetime | str | None,
    value,
    received_at: datetime | None = None,
    measure="rain",
):
    """Build a raw reading row. The arrival time defaults to the event time unless ``received_at`` is given."""
    event_time_str = (
        f"{event_time.isoformat()}Z" if isinstance(event_time, datetime) else event_time
    )
    arrival_time = received_at or (
        event_time if isinstance(event_time, datetime) else at("03-01 00:00")
    )
    return (
        station,
        f"{station}/{measure}",
        event_time_str,
        None if value is None else str(value),
        arrival_time,
    )


def report(station: str, time: datetime, label: str | None) -> tuple:
    return (
        station,
        f"{time.month}/{time.day}/{time.year} {time.hour}:{time:%M:%S}",
        label,
    )


def make_station(
    name: str,
    measures: Iterable[str] = ("rain",),
    area: str | None = "north",
    period=900,
) -> tuple:
    items = [
        {"@id": f"{name}/{measure}", "parameter": "rainfall", "period": period}
        for measure in measures
    ]
    return name, name, area, json.dumps({"items": items})


def make_response(
    *readings: tuple, status: int | None = 200, body: str | None = None
) -> dict:
    items = [
        {"dateTime": f"{time.isoformat()}Z", "value": value} for time, value in readings
    ]
    return {
        "measure_id": "rain",
        "http_status": status,
        "body": json.dumps({"items": items}) if body is None else body,
    }


def fetch(
    fetch_id: int,
    station: str,
    fetched_at: datetime,
    *responses: dict,
    part_no: int | None = None,
) -> tuple:
    return fetch_id, station, fetched_at, day(1), day(31), list(responses), part_no


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
