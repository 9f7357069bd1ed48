"""Generate a small edge-case dataset for tests. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from puddlecast.functions.labels import LABELS
from puddlecast.schemas import TABLE_SCHEMAS
from tests.helpers import (
    make_response,
    at,
    fetch,
    make_reading,
    report,
    sample_data_dir,
    make_station,
)

STATIONS = [
    "busy",
    "007",
    "7",
    " padded ",
    'a,"b"',
    "ü/../x",
    "Zed",
    "zed",
    "stuck",
    "unregistered",
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-03-28 10:00",
    "2024-03-28T10:00:00",
    "2024-03-28T10:00:00Z\n",
    "2024-03-28T10:00:00.5Z",
    "2024-03-28T24:00:00Z",
    "2024-03-28T23:59:60Z",
    "2024-02-30T10:00:00Z",
    "2024-03-32T10:00:00Z",
    "２０２４-03-28T10:00:00Z",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    " 0.2",
    "0.2\n",
    "0,2",
    "1d",
    "0x1p3",
    "2e-1",
    "+.4",
    "5.",
    "-0.1",
]
INVALID_FORM_TIMESTAMPS = [
    None,
    "",
    "13/1/2024 8:00:00",
    "2/30/2024 8:00:00",
    "3/5/2024 8:00",
    "3/5/2024 24:00:00",
    "3/5/24 8:00:00",
]
MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    '[{"items": []}]',
    '{"items": [{"value": 1}',
    '{"items": []} trailing',
    "<html>",
    "{}{}",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_edge_case_data(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    builders = {
        "stations": _generate_stations,
        "gauge_readings": _generate_readings,
        "rainfall_history": _generate_history,
        "track_observations": _generate_observations,
        "refresh_requests": _generate_requests,
        "landed_fetches": _generate_fetches,
        "condition_styles": lambda _: [
            ("Dry", None, "<b>dry</b> & 'clear'"),
            ("Some puddles", "#123456", None),
        ],
        "service_answers": _generate_service_responses,
    }
    for table_name in TABLE_SCHEMAS:
        path = data_dir / f"{table_name}.parquet"
        if table_name in builders:
            rows = builders[table_name](rng)
            write_table(path, table_name, rng.sample(rows, len(rows)))
        else:
            pq.write_table(
                pq.read_table(f"{sample_data_dir('sf0.001')}/{table_name}.parquet"),
                path,
            )
    return str(data_dir)


def _random_rainfall(dice: random.Random) -> float:
    return dice.choice([0.0, 0.0, 0.2, 0.25, 0.35, 1.0, 1.4, 3.7, 5.0, 9.8])


def _generate_stations(_: random.Random) -> list[tuple]:
    rain_measure = {"@id": "007/rain", "parameter": "rainfall"}
    edge_case_items = [
        rain_measure | {"period": period} for period in (0, -5, 21600, 10800, None)
    ]
    edge_case_items += [
        {"parameter": "rainfall"},
        {"@id": "007/spare", "parameter": "Rainfall"},
        None,
        5,
    ]
    return [
        make_station("busy", ["rain", "spare", "rain"], period=7200),
        ("007", None, "north", json.dumps({"items": edge_case_items}, indent=2)),
        *[
            make_station(station_id, period=10800)
            for station_id in ("7", " padded ", 'a,"b"', "stuck")
        ],
        make_station("ü/../x", area=None, period=None),
        make_station("Zed", area="all"),
        ("zed", "zed", "all", make_station("zed")[3][:-2]),
        ("no catalogue", None, None, None),
        ("no items", None, "south", "{}"),
        make_station("no data", area="south"),
    ]


def _generate_readings(dice: random.Random) -> list[tuple]:
    rows = []
    for station_id in STATIONS:
        for _ in range(1500 if station_id == "busy" else 120):
            # A three-hour grid puts timestamps exactly on day boundaries and on event, span and silence thresholds.
            reading_at = at("02-24 00:00") + timedelta(
                hours=3 * dice.randrange(8 * (30 if station_id == "7" else 39))
            )
            if station_id == "busy":
                reading_at += timedelta(seconds=dice.choice([0, 0, -1, 1, 9000]))
            delay = timedelta(days=dice.choice([0] * 12 + [1, 7, 8, 33]))
            received_at = min(
                reading_at + delay,
                at("03-27 00:00" if station_id == "7" else "04-03 00:00"),
            )
            value = (
                dice.choice(EDGE_CASE_VALUES)
                if dice.random() < 0.15
                else _random_rainfall(dice)
            )
            rows.append(
                make_reading(
                    station_id,
                    reading_at,
                    value,
                    received_at,
                    dice.choice(["rain", "rain", "spare"]),
                )
            )
    rows += [
        make_reading("Zed", timestamp, 1, at("03-28 11:00"))
        for timestamp in INVALID_TIMESTAMPS
    ]
    rows += [
        make_reading("007", timestamp, 1, at("03-28 11:00"))
        for timestamp in (None, "2024-02-30T10:00:00Z", "2024-03-32T")
    ]
    rows += [
        make_reading("Zed", timestamp, 1, at("03-28 11:00"), measure="never valid")
        for timestamp in (None, "soon")
    ]
    rows += [make_reading("busy", at("03-10 02:30"), 0.4)] * 300
    rows += [
        make_reading("busy", datetime(year, 1, 1), 2, at("03-02 00:00"))
        for year in (2000, 2099)
    ]
    rows += [
        make_reading("stuck", at("03-05 00:00:02"), 1, at("03-04 23:59:58.250")),
        make_reading("7", at("03-01 03:00"), 1e6),
    ]
    return rows


def _generate_history(dice: random.Random) -> list[tuple]:
    rows = []
    for station_id in STATIONS:
        for days_ago in range(
            1 + 3 * (station_id == "7") + 20 * (station_id == "zed"),
            900 if station_id == "007" else 150,
        ):
            invalid_value = dice.choice([None, None, float("nan"), float("inf"), -0.04])
            for _ in range(
                dice.choice([0, 1, 1, 1, 1, 1, 2, 20 if station_id == "busy" else 1])
            ):
                rainfall_mm = (
                    0.0
                    if station_id == "stuck" and days_ago % 40
                    else _random_rainfall(dice)
                )
                rows.append(
                    (
                        station_id,
                        date(2024, 4, 2) - timedelta(days_ago),
                        invalid_value if dice.random() < 0.1 else rainfall_mm,
                    )
                )
    rows += [("only nulls", date(2024, 3, day), None) for day in (1, 2, 9)]
    rows += [
        ("negative", date(2024, 3, 26), -0.2),
        ("negative", date(2024, 3, 25), None),
    ]
    rows += [
        ("Zed", date(1969, 12, 30), 199.9),
        *[("busy", date(2024, 4, day), 1.0) for day in range(4, 14)],
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_observations(dice: random.Random) -> list[tuple]:
    rows = []
    for station_id in [*STATIONS[:6], "only nulls", "no data"]:
        for _ in range(1200 if station_id == "busy" else 40):
            timestamp = at("01-01 00:00") + timedelta(hours=3 * dice.randrange(8 * 92))
            rows.append(
                report(
                    station_id,
                    timestamp,
                    dice.choice(
                        [*LABELS.values()] * 6 + [None, "dry", "Lots of puddles"]
                    ),
                )
            )
    rows += [report("Zed", at(f"03-{day:02} 08:00"), "Dry") for day in range(1, 9)]
    rows += [
        report("zed", at(f"02-{day:02} 08:00"), LABELS[day % 2 * 2])
        for day in range(1, 20)
    ]
    rows += [
        report("stuck", at(f"02-{day:02} 08:00"), LABELS[1 + day % 2])
        for day in range(1, 20)
    ]
    rows += [("busy", "03/10/2024 02:30:00", "Some puddles")] * 50
    return rows + [("007", timestamp, "Dry") for timestamp in INVALID_FORM_TIMESTAMPS]


def _generate_requests(dice: random.Random) -> list[tuple]:
    dates = [
        None,
        None,
        "",
        "2024-03-01",
        "2024-03-20",
        "2023-01-01",
        "2024-02-30",
        "2024-3-1",
        "soon",
    ]
    requests = [
        (
            dice.choice([*STATIONS, "no data"]),
            at("03-01 23:59") + timedelta(days=dice.randrange(45)),
            dice.choice(
                [None, "latest", "latest", "historical", "historical", "Latest", ""]
            ),
            dice.choice([None, 0, -2, 3]),
            dice.choice(dates),
            dice.choice(dates),
        )
        for _ in range(90)
    ]
    requests.append(
        ("stuck", at("04-01 00:00"), "historical", None, "1600-01-01", "9999-12-31")
    )
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _generate_fetches(dice: random.Random) -> list[tuple]:
    def make_well_formed_response() -> dict:
        timestamps = [
            at("03-30 00:00") + timedelta(hours=23 * dice.randrange(4))
            for _ in range(dice.randrange(4))
        ]
        return make_response(
            *[
                (
                    timestamp,
                    dice.choice([0.1, 0.1, 0.1, "0.1", 2, None, "n/a", [1], True]),
                )
                for timestamp in timestamps
            ]
        )

    fetch_specs = []
    for i in range(300):
        station_id = "busy" if i % 3 else dice.choice([*STATIONS, "new"])
        fetched_at = at("04-01 22:00") + timedelta(minutes=20 * dice.randrange(90))
        fetch_specs.append(
            (
                station_id,
                fetched_at,
                *[
                    make_well_formed_response()
                    for _ in range(dice.choice([0, 1, 1, 1, 2]))
                ],
            )
        )
    edge_case_responses = [
        make_response(body=body)
        for body in [*MALFORMED_BODIES, "{}", ' {"items": null} ']
    ]
    edge_case_responses += [
        make_response((at("03-31 00:00"), 9), status=status) for status in (None, 500)
    ]
    edge_case_responses += [
        make_response(body=json.dumps({"items": [{"dateTime": timestamp, "value": 1}]}))
        for timestamp in INVALID_TIMESTAMPS
    ]
    edge_case_responses += [
        make_response(
            body='{"items": [7, null, {"value": 1e-2, "dateTime": "2024-03-31T01:00:00Z"}]}'
        )
    ]
    fetch_specs += [
        ("007", at("04-04 06:00"), make_response((at("04-02 00:00"), 50)), response)
        for response in edge_case_responses
    ]
    rows = [fetch(fetch_id, *spec) for fetch_id, spec in enumerate(fetch_specs)]
    return rows + dice.sample(rows, 60)


def _generate_service_responses(dice: random.Random) -> list[tuple]:
    def make_catalogue_body(*measures: str | None) -> str:
        return json.dumps({"items": [{"@id": measure} for measure in measures]})

    def catalogue_url(station_id: str) -> str:
        return f"https://gauges.example/api/id/stations/{station_id}/measures"

    def make_readings_body(month_day: str, value, count: int = 1) -> str:
        return make_response(*[(at(f"{month_day} 09:00"), value)] * count)["body"]

    spike_date = date(2024, 3, 28)
    gap_date = date(2024, 3, 29)
    values = EDGE_CASE_VALUES + [1] * 9
    responses = [
        (
            catalogue_url(station_id),
            None,
            0,
            200,
            make_catalogue_body(f"{station_id}/rain", None, f"{station_id}/rain"),
        )
        for station_id in STATIONS
    ]
    responses += [
        (
            f"{station_id}/rain/readings",
            date(2024, 3, day),
            0,
            200,
            make_readings_body(f"03-{day}", dice.choice(values)),
        )
        for station_id in STATIONS
        for day in range(10 if station_id == "stuck" else 24, 32)
    ]
    responses += [
        (
            catalogue_url("busy"),
            None,
            0,
            200,
            make_catalogue_body(*["busy/rain"] * 10_000),
        ),
        (
            catalogue_url("busy"),
            None,
            10_000,
            200,
            make_catalogue_body("busy/spare", "007/rain"),
        ),
        (catalogue_url("zed"), None, 0, 200, make_catalogue_body("zed/rain")[:-2]),
        (catalogue_url("no items"), None, 0, 200, "{}"),
        (catalogue_url("no data"), None, 0, 503, make_catalogue_body("no data/rain")),
        ("busy/rain/readings", spike_date, 0, None, None),
        (
            "busy/rain/readings",
            spike_date,
            0,
            200,
            make_readings_body("03-28", 0.5, 10_000),
        ),
        (
            "busy/rain/readings",
            spike_date,
            10_000,
            200,
            make_readings_body("03-27", "2"),
        ),
        ("busy/rain/readings", spike_date, 20_000, 500, "never reached"),
        ("busy/spare/readings", gap_date, 10_000, 500, "never reached"),
        (
            "busy/spare/readings",
            None,
            0,
            200,
            make_readings_body("03-20", None, 10_000),
        ),
        ("busy/spare/readings", None, 10_000, 200, make_readings_body("03-15", 1)),
        ("7/rain/readings", gap_date, 0, 200, "[]"),
        ("7/rain/readings", None, 0, 200, make_readings_body("02-02", 1)),
        (" padded /rain/readings", gap_date, 0, 200, "<html>"),
        (" padded /rain/readings", spike_date, 0, 429, make_readings_body("03-28", 1)),
        (" padded /rain/readings", None, 0, 200, "<html>"),
        (
            "Zed/rain/readings",
            spike_date,
            0,
            200,
            '{"items": [{"dateTime": "2024-03-28 10:00"}]}',
        ),
        ("Zed/rain/readings", None, 0, 200, '{"items": [{"dateTime": "soon"}]}'),
        ("ü/../x/rain/readings", date(2024, 3, 9), 0, 200, '{"items": [{}]}'),
    ]
    return [(response_id, *row) for response_id, row in enumerate(responses)]
