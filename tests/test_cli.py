"""End-to-end tests for the CLI commands, in the order a new user would run them."""

import json
from functools import partial

import pytest

from puddlecast import cli
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.http_service import HttpService
from puddlecast.sources.store import Store
from tests.helpers import day, rows, sample_data_dir

FORM_RESPONSES_CSV = """Timestamp,State of the track
3/1/2024 9:00:00,Dry
3/2/2024 9:00:00,Some puddles
3/3/2024 9:00:00,Lots puddles
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_csv_import_to_site_end_to_end(spark, run, tmp_path):
    for name, text in {
        "rain/g1.csv": "date,rainfall_mm\n2024-03-01,5\n2024-03-02,10\n2024-03-03,2\n",
        "forms/g1/answers.csv": FORM_RESPONSES_CSV,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    run("import-history --files @rain --history @history --quarantine @bad-lines")
    run(
        "import-observations --files @forms --observations @reports --quarantine @bad-records"
    )
    run(
        "train --history @history --observations @reports --model @model --quarantine @bad-reports"
    )
    assert "Lots puddles" in run(
        "predict --model @model --history @history --output @predictions"
    )
    assert "#ef4444" in run("report --model @model --history @history --output @report")
    run(
        "site --model @model --history @history --output @site --run-time 2024-03-04T06:00"
    )
    run("export-history --history @history --output @export")
    assert "2024-03-04 06:00 UTC" in (tmp_path / "site" / "station-g1.html").read_text()
    assert "g1" in run("predict --model @model --history @export --output @predictions")


def test_single_gauge_runs_from_csv_files_without_import(run, tmp_path):
    (tmp_path / "gauge.csv").write_text(
        "date,rainfall_mm\n2024-03-01,5\n2024-03-02,10\n2024-03-03,2\n"
    )
    (tmp_path / "answers.csv").write_text(FORM_RESPONSES_CSV)
    run(
        "train --history @gauge.csv --observations @answers.csv --model @model --quarantine @bad-reports"
    )
    assert "Lots puddles" in run(
        "predict --model @model --history @gauge.csv --output @predictions"
    )
    run("site --model @model --history @gauge.csv --output @site")
    assert "Lots puddles" in (tmp_path / "site" / "station-gauge.html").read_text()
    (tmp_path / "empty.csv").write_text("date,rainfall_mm\n")
    for name, error in [("missing", FileNotFoundError), ("empty", ValueError)]:
        with pytest.raises(error):
            run(f"predict --model @model --history @{name}.csv --output @predictions")


def test_predict_stores_all_rows_regardless_of_display_limit(spark, run, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    run(
        f"predict --model {data_dir}/model_weights.parquet --history {data_dir}/rainfall_history.parquet --output @all"
    )
    stations_df = (
        spark.read.parquet(f"{data_dir}/rainfall_history.parquet")
        .select("station_id")
        .distinct()
    )
    assert rows(Store(spark, f"{tmp_path}/all").read(), "station_id") == rows(
        stations_df
    )


@pytest.fixture
def service(monkeypatch):
    def fake_get(url, params):
        # Fake service: station g1 has one measure, with one reading on the requested end date.
        if url.endswith("/measures"):
            return (
                (200, json.dumps({"items": [{"@id": "gauge"}]}))
                if "/g1/" in url
                else (404, "")
            )
        return 200, json.dumps(
            {"items": [{"dateTime": f"{params['enddate']}T01:00:00Z", "value": 80}]}
        )

    monkeypatch.setattr(
        cli, "HttpService", partial(HttpService, connect=lambda: fake_get)
    )
    return "--service-url root --days 0 --output @outcomes"


def test_partial_fetch_failure_stores_successful_stations_and_exits_with_error(
    spark, run, service, tmp_path
):
    with pytest.raises(SystemExit, match="1 stations failed"):
        run(
            f"fetch {service} --station-ids g1 typo --history @history --run-time 2024-03-04T06:00"
        )
    outcomes_df = Store(spark, f"{tmp_path}/outcomes").read()
    assert rows(outcomes_df, "station_id", "status", "added_days") == [
        ("g1", "ok", 1),
        ("typo", "http_error", 0),
    ]
    assert rows(HistoryStore(spark, f"{tmp_path}/history").series()) == [
        ("g1", day(4), 80.0)
    ]


def test_morning_run_reads_landed_files_incrementally(spark, run, service, tmp_path):
    model_path = f"{sample_data_dir('sf0.001')}/model_weights.parquet"
    for day_of_month in (4, 5):
        common_args = f"--landed @landed --run-time 2024-03-0{day_of_month}T06:00"
        assert "ok" in run(f"land {service} --station-ids g1 {common_args}")
        output = run(
            f"morning-run --model {model_path} --history @history --quarantine @bad --output @out {common_args}"
        )
        assert ("g1" in output) == (day_of_month == 4)
        for processed_file in (tmp_path / "landed").glob("*.parquet"):
            processed_file.write_text(
                "corrupted for the test: reading this again would fail"
            )
    assert rows(HistoryStore(spark, f"{tmp_path}/history").series()) == [
        ("g1", day(4), 80.0),
        ("g1", day(5), 80.0),
    ]


def test_refresh_and_query_data_directory(spark, run, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    assert "added" in run(
        f"refresh --data {data_dir} --history @history --quarantine @failed --run-time 2024-04-02"
    )
    run(
        f"query --name stale_stations --data {data_dir} --output @stale --run-time 2024-06-01"
    )
    assert set(
        rows(Store(spark, f"{tmp_path}/stale/result").read().dropna(), "status")
    ) == {("needs_backfill",)}
    catch_up_command = (
        f"catch-up --stream rain-events --data {data_dir} --output @events"
    )
    assert run(catch_up_command) == run(catch_up_command) != ""
    with pytest.raises(SystemExit):
        run(
            f"refresh --data {data_dir} --history @history --quarantine @failed --mode full"
        )
