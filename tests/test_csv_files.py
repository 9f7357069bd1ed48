"""Test CSV imports against Python's csv module, and export round trips. The malformed files are synthetic."""

import csv
import io
import math
import random
import re
from datetime import datetime
from pathlib import Path

import pytest

from puddlecast.functions.labels import LABELS
from puddlecast.jobs.archive import import_history, import_observations
from puddlecast.plans import ingestion
from puddlecast.sources.csv_files import (
    parse_csv_columns,
    read_history_csv,
    write_history_csv,
)
from puddlecast.sources.store import Store
from puddlecast.sources.tables import read_table, create_small_dataframe
from tests.helpers import (
    SERIES_SCHEMA,
    assert_same_rows,
    at,
    day,
    rows,
    sample_data_dir,
    table,
)


def parse_csv_records(files_df, *columns):
    for path, station_id, text in rows(files_df):
        reader = csv.DictReader(io.StringIO(text or "", newline=""))
        if set(columns) <= set(reader.fieldnames or ()):
            yield from (
                (path, station_id, *[record[column] for column in columns])
                for record in reader
            )


def parsed(text, pattern, convert):
    try:
        return convert(text) if re.fullmatch(pattern, text or "") else None
    except ValueError:
        return None


def test_history_import_matches_reference_parser(spark):
    data_dir, totals = sample_data_dir("sf0.01"), {}
    for _, station_id, date_text, total_text in parse_csv_records(
        read_table(spark, data_dir, "history_files"), "date", "rainfall_mm"
    ):
        if timestamp := parsed(date_text, r"\d{4}-\d\d-\d\d", datetime.fromisoformat):
            amount = parsed(total_text, r"[-+.\deE]+", float)
            totals[station_id, timestamp.date()] = (
                amount if amount is None or math.isfinite(amount) else None
            )
    assert_same_rows(
        ingestion.import_history_files(spark, data_dir).collect(),
        [(*key, totals[key]) for key in totals],
    )


def test_observation_import_matches_reference_parser(spark):
    data_dir = sample_data_dir("sf0.01")
    label_codes = {label: code for code, label in LABELS.items()}
    expected = []
    files_df = read_table(spark, data_dir, "observation_files")
    for path, station_id, timestamp_text, state in parse_csv_records(
        files_df, "Timestamp", "State of the track"
    ):
        timestamp = parsed(
            timestamp_text,
            r"\d+/\d+/\d+ \d+:\d\d:\d\d",
            lambda text: datetime.strptime(text, "%m/%d/%Y %H:%M:%S"),
        )
        if timestamp and state in label_codes:
            expected.append((path, station_id, timestamp, label_codes[state]))
    assert_same_rows(
        ingestion.import_observation_files(spark, data_dir).collect(), expected
    )


def test_fields_round_trip_across_csv_dialects(spark):
    rng = random.Random(0)
    files = []
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "💧"]
    for file_index in range(200):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(rng.sample(["x", "y, z", "other"], 3))
        for _ in range(rng.randrange(5)):
            writer.writerow(
                "".join(rng.choices(fragments, k=size)) for size in (0, 2, 5)
            )
        files.append((f"{file_index}.csv", "s", buffer.getvalue()))
    files.append(("long.csv", "s", 'x,"y, z"\n5" deep,"' + 'a "",\n' * 20_000 + '"'))
    files_df = table(spark, "history_files", files)
    parsed_df = parse_csv_columns(files_df, {"x": "x", "y": "y, z"})
    assert_same_rows(
        rows(parsed_df, "file_path", "station_id", "x", "y"),
        parse_csv_records(files_df, "x", "y, z"),
    )


def test_import_deduplicates_by_path_then_line_and_quarantines_invalid_input(
    spark, tmp_path
):
    files = [
        (
            "B.csv",
            "s",
            "date,rain_7d,rainfall_mm\n2024-03-01,9,1\n2024-03-02,9,2\n2024-03-03,9,3\n",
        ),
        (
            "a.csv",
            "s",
            'rainfall_mm,"date"\r\n5,2024-03-02\r\n\r\n"6",2024-03-03\r\nx,2024-03-02\r\n1,2024-02-30',
        ),
        ("c.csv", "s", "date,rain_7d\n2024-03-01,9\n"),
        ("d.csv", "s", "date,rainfall_mm"),
        ("e.csv", "s", ""),
        ("f.csv", "s", None),
    ]
    history_df = import_history(
        spark,
        table(spark, "history_files", files),
        f"{tmp_path}/history",
        f"{tmp_path}/refused",
    )
    assert rows(history_df) == [
        ("s", day(1), 1.0),
        ("s", day(2), None),
        ("s", day(3), 6.0),
    ]
    assert rows(Store(spark, f"{tmp_path}/refused").read(), "file_path", "reason") == [
        ("a.csv", "bad_date"),
        ("c.csv", "missing_column"),
        ("e.csv", "empty_file"),
        ("f.csv", "empty_file"),
    ]


def test_station_id_is_derived_from_file_path(spark, tmp_path):
    (tmp_path / "rain").mkdir()
    (tmp_path / "rain" / "007 a+b.csv").write_text(
        "\ufeffdate,rainfall_mm\n2024-03-01,0.2\n"
    )
    (tmp_path / "forms" / "007").mkdir(parents=True)
    form_csv = 'Notes,State of the track,Timestamp\n"two\nlines",Dry,3/1/2024 8:00:00\n,dry,3/2/2024 8:00:00\n'
    (tmp_path / "forms" / "007" / "export 1.csv").write_text(form_csv)

    history_df = import_history(
        spark, f"{tmp_path}/rain", f"{tmp_path}/history", f"{tmp_path}/refused"
    )
    assert rows(history_df) == [("007 a+b", day(1), 0.2)]
    reports_df = import_observations(
        spark, f"{tmp_path}/forms", f"{tmp_path}/reports", f"{tmp_path}/refused"
    )
    assert rows(reports_df, "station_id", "observed_at", "target") == [
        ("007", at("03-01 08:00"), 0)
    ]
    assert rows(Store(spark, f"{tmp_path}/refused").read(), "record_no", "reason") == [
        (2, "unknown_label")
    ]


def test_missing_input_directories(spark, tmp_path):
    args = spark, f"{tmp_path}/missing", f"{tmp_path}/out", f"{tmp_path}/refused"
    history_df = import_history(*args)
    assert (history_df.collect(), history_df.schema) == (
        [],
        create_small_dataframe(spark, [], SERIES_SCHEMA).schema,
    )
    with pytest.raises(FileNotFoundError):
        import_observations(*args)
    with pytest.raises(FileNotFoundError):
        read_history_csv(spark, f"{tmp_path}/missing")


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    path, station_ids = f"{tmp_path}/new/export", [
        "007",
        "",
        " a ",
        'b,"c"',
        "d\ne",
        "f\r\ng",
        "#h",
        "i\\",
    ]
    amounts = [0.1 + 0.2, None, 1e-9]
    series = [
        (station_id, day(3 - index), amount)
        for station_id in station_ids
        for index, amount in enumerate(amounts)
    ]
    write_history_csv(
        create_small_dataframe(spark, [("old", day(1), 1.0)], SERIES_SCHEMA), path
    )
    write_history_csv(create_small_dataframe(spark, series, SERIES_SCHEMA), path)
    assert rows(read_history_csv(spark, path)) == sorted(
        (*row, row[1].day) for row in series
    )
    texts = [file.read_text() for file in Path(path).rglob("*.csv")]
    assert all(text.startswith("station_id,date,rainfall_mm\n") for text in texts)
    assert any(
        "007,2024-03-02,\n007,2024-03-03,0.30000000000000004\n" in text
        for text in texts
    )

    (file,) = Path(path).glob("*.csv")
    for source_index, source in enumerate([path, str(file)]):
        imported_df = import_history(
            spark, source, f"{tmp_path}/history {source_index}", f"{tmp_path}/refused"
        )
        assert rows(imported_df) == sorted(series)

    write_history_csv(create_small_dataframe(spark, [], SERIES_SCHEMA), path)
    assert rows(read_history_csv(spark, path)) == []
