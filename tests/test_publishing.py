"""Tests for predicting and publishing track conditions."""

import html
import json
import re
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from puddlecast.jobs import publishing
from puddlecast.ml.linear_model import ClassCoefficients, LinearModel, load_model
from puddlecast.ml.onnx_model import predict_with_onnx
from puddlecast.operators import site_index
from puddlecast.plans import conditions, conditions_sql
from puddlecast.sources.folders import Folder
from puddlecast.sources.history import HistoryStore
from puddlecast.sources.publication import publish
from puddlecast.sources.store import Store
from puddlecast.sources.tables import read_table, create_small_dataframe
from tests.helpers import (
    SERIES_SCHEMA,
    make_response,
    at,
    day,
    connect_duckdb,
    fetch,
    rows,
    sample_data_dir,
    table,
)

# Predicts from 3-day rainfall: dry up to 4 mm, some puddles up to 20 mm, and lots of puddles above that.
MODEL = LinearModel(
    [
        ClassCoefficients(0, 0.0, ["rain_3d", "rain_1d"], [0.0, 0.0]),
        ClassCoefficients(1, -4.0, ["rain_1d", "rain_3d"], [0.0, 1.0]),
        ClassCoefficients(2, -24.0, ["rain_3d", "rain_1d"], [2.0, 0.0]),
    ]
)
RUN_TIME = at("03-04 06:00")


@pytest.fixture
def inputs(spark, tmp_path):
    model_path = f"{tmp_path}/model"
    history_path = f"{tmp_path}/history"
    Store(spark, model_path).replace(MODEL.to_table(spark, "live"))
    totals = [
        ("a", day(1), 5.0),
        ("a", day(2), 10.0),
        ("a", day(3), 2.0),
        ("b", day(1), 4.0),
        ("c", day(1), None),
    ]
    HistoryStore(spark, history_path).upsert(
        create_small_dataframe(spark, totals, SERIES_SCHEMA)
    )
    return model_path, history_path


def test_predicts_lowest_class_on_tie_and_null_for_null_rainfall(spark, inputs):
    predictions_df = publishing.predict_conditions(spark, *inputs)
    assert rows(predictions_df, "station_id", "prediction_label") == [
        ("a", "Some puddles"),
        ("b", "Dry"),
        ("c", None),
    ]


def test_probabilities_do_not_overflow(spark):
    extreme_df = create_small_dataframe(
        spark, [(1e9, 1e9)], "rain_1d double, rain_3d double"
    )
    assert rows(extreme_df.select(*MODEL.probabilities().values())) == [(0.0, 0.0, 1.0)]


def test_prediction_requires_valid_model_and_non_empty_history(spark, inputs, tmp_path):
    model_path, history_path, missing_path = *inputs, f"{tmp_path}/missing"
    for paths in [
        (missing_path, history_path),
        (f"{missing_path}.onnx", history_path),
        (model_path, missing_path),
    ]:
        with pytest.raises(FileNotFoundError):
            publishing.predict_conditions(spark, *paths)
    with pytest.raises(LookupError):
        publishing.predict_conditions(spark, *inputs, name="other")
    with pytest.raises(LookupError):
        predict_with_onnx(table(spark, "model_files", []))
    with pytest.raises(ValueError, match="without a label"):
        load_model(
            MODEL.to_table(spark, "live").withColumn(
                "class_code", col("class_code") + 1
            )
        )
    Store(spark, history_path).replace(create_small_dataframe(spark, [], SERIES_SCHEMA))
    with pytest.raises(ValueError, match="empty"):
        publishing.predict_conditions(spark, *inputs)


def test_onnx_model_predicts_a_top_scoring_class(spark, data_dir):
    expected_rows = sorted(
        connect_duckdb(data_dir).sql(conditions_sql.NEAR_BEST_CLASSES).fetchall()
    )
    predictions = rows(conditions.score_onnx_model(spark, data_dir))
    for prediction, (*key, rain_7d, allowed_classes) in zip(
        predictions, expected_rows, strict=True
    ):
        assert list(prediction[:3]) == [*key, pytest.approx(rain_7d)]
        assert prediction[3] in allowed_classes


def test_onnx_predictions_match_coefficient_table_predictions(spark, inputs, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    (tmp_path / "live.onnx").write_bytes(
        dict(rows(read_table(spark, data_dir, "model_files")))["live"]
    )
    expected_df = publishing.predict_conditions(
        spark, f"{data_dir}/model_weights.parquet", inputs[1]
    )
    assert rows(
        publishing.predict_conditions(spark, f"{tmp_path}/live.onnx", inputs[1])
    ) == rows(expected_df)


def test_report_nests_recent_days_and_overwrites_previous_report(
    spark, inputs, tmp_path
):
    for run_time in (
        at("03-03 06:00"),
        datetime.fromisoformat("2024-03-04T07:00+01:00"),
    ):
        publishing.publish_reports(spark, *inputs, None, f"{tmp_path}/report", run_time)
    files = (tmp_path / "report").rglob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert spark.read.json(f"{tmp_path}/report").count() == 3
    wet, _, unknown = sorted(records, key=lambda record: record["station_id"])
    assert (wet["colour"], wet["updated_text"], unknown["colour"]) == (
        "#f59e0b",
        "2024-03-04 06:00 UTC",
        "#6b7280",
    )
    assert [tuple(bar.values()) for bar in wet["recent"]] == [
        ("2024-03-03", 2, 20),
        ("2024-03-02", 10, 100),
        ("2024-03-01", 5, 50),
    ]


def test_status_pages_render_all_report_fields(spark, data_dir):
    pages = {
        page.station_id: page
        for page in conditions.render_status_pages(spark, data_dir).collect()
    }
    reports = (
        connect_duckdb(data_dir).sql(conditions_sql.PUBLISH_STATUS_REPORT).fetchall()
    )
    assert len(pages) == len(reports)
    for station, date, label, colour, description, *totals, _, updated_text in reports:
        page = pages[station]
        amounts = [f"{total:.1f} mm" for total in totals if total is not None]
        assert (page.rain_date, page.prediction_label, page.html[:15]) == (
            date,
            label,
            "<!DOCTYPE html>",
        )
        for expected_text in [
            station,
            str(date),
            label or "",
            colour,
            description,
            *amounts,
            updated_text,
        ]:
            assert html.escape(expected_text) in page.html

    remaining_html = {station: page.html for station, page in pages.items()}
    bars = connect_duckdb(data_dir).sql(conditions_sql.RECENT_RAINFALL_BARS).fetchall()
    for station, _, date, _, width, amount in sorted(bars):
        bar_html, _, remaining_html[station] = (
            remaining_html[station].split(f"<th>{date}</th>")[1].partition("</tr>")
        )
        assert (amount or "no data") in bar_html
        assert f"width: {max(0, width or 0):.1f}%" in bar_html


def crawl_site(site_dir: Path) -> dict[str, str]:
    """Return the HTML of every page reachable from index.html, keyed by file name."""
    pages, pending = {}, {"index.html"}
    while pending:
        name = pending.pop()
        pages[name] = (site_dir / name).read_text()
        pending |= set(re.findall(r'href="([^"]+)"', pages[name])) - pages.keys()
    return pages


def test_site_contains_exactly_the_current_pages(spark, inputs, tmp_path):
    site_dir = tmp_path / "my site"
    publishing.publish_site(spark, *inputs, None, str(site_dir), RUN_TIME)
    totals = [
        (station, day(1), 0.0)
        for station in ("a", "../<b>", "a b", "a+b", "a~20b", "💧" * 40)
    ]
    Store(spark, inputs[1]).replace(
        create_small_dataframe(spark, totals, SERIES_SCHEMA)
    )
    pages_df, entries_df = publishing.publish_site(
        spark, *inputs, None, f"{site_dir}/", RUN_TIME
    )
    published = {file.name: file.read_text() for file in site_dir.rglob("*.html")}
    assert published == crawl_site(site_dir)
    del published["index.html"], published["no-area.html"]
    assert published == dict(
        rows(pages_df.join(entries_df, "station_id"), "page_path", "html")
    )
    assert len(published) == 6 and "station-a.html" in published


def test_index_paginates_each_area_and_links_to_every_track(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(site_index, "ITEMS_PER_PAGE", 2)
    entries = rows(
        conditions.publish_site_index(spark, data_dir, output=f"{tmp_path}/site")
    )
    assert [entry[:6] for entry in entries] == sorted(
        connect_duckdb(data_dir).sql(conditions_sql.SITE_ENTRIES).fetchall()
    )
    pages = crawl_site(tmp_path / "site")
    assert len(pages) == len(list((tmp_path / "site").glob("*.html")))
    for station, _, title, _, _, label, path, entry_html in entries:
        assert sum(entry_html in page for page in pages.values()) == 1
        assert (
            f'href="{path}">{html.escape(title)}<' in entry_html
            and (label or "no data") in entry_html
        )
        assert html.escape(station) in pages[path]


def test_interrupted_publish_preserves_previous_output(spark, tmp_path, monkeypatch):
    def write_page(text, folder):
        Folder(spark, folder).create_text("page", text)
        if text == "unfinished":
            raise InterruptedError

    def fail_on_draft_rename(folder, target, original_rename=Folder.rename_to):
        if folder.location().endswith("draft"):
            raise InterruptedError
        original_rename(folder, target)

    publish(spark, f"{tmp_path}/out", partial(write_page, "first"))
    monkeypatch.setattr(Folder, "rename_to", fail_on_draft_rename)
    for text in ("unfinished", "finished"):
        with pytest.raises(InterruptedError):
            publish(spark, f"{tmp_path}/out", partial(write_page, text))
        assert (tmp_path / "out" / "page").read_text() == "first"


def test_publish_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), print)
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_interrupted_morning_run_preserves_previous_output_and_can_be_retried(
    spark, inputs, tmp_path, monkeypatch
):
    def run_job(run_time, *fetches):
        fetches_df = table(spark, "landed_fetches", fetches)
        return rows(
            publishing.morning_run(
                fetches_df, *inputs, f"{tmp_path}/bad", f"{tmp_path}/out", run_time
            )
        )

    def raise_interrupted(*_):
        raise InterruptedError

    previous_rows = run_job(at("03-03 06:00"))
    new_fetches = [
        fetch(fetch_id, station, RUN_TIME, make_response((at("03-04 01:00"), 30)))
        for fetch_id, station in enumerate("bd")
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "publish_json", raise_interrupted)
        run_job(RUN_TIME, *new_fetches)
    assert ("b", day(4), 30.0) in rows(HistoryStore(spark, inputs[1]).series())
    assert rows(spark.read.json(f"{tmp_path}/out"), "station_id", "rain_7d") == [
        (row[0], row[2]) for row in previous_rows
    ]

    expected = [
        ("a", day(3), 17, 1, 1),
        ("b", day(4), 34, 2, 0),
        ("c", day(1), None, None, None),
        ("d", day(4), 30, 2, None),
    ]
    assert run_job(RUN_TIME, *new_fetches) == expected
    assert run_job(RUN_TIME, *new_fetches) == expected
