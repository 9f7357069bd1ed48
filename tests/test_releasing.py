"""Tests for the jobs that train and deploy a model in a single run."""

import csv
import io
import re
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from puddlecast.functions.labels import LABELS
from puddlecast.jobs.releasing import retrain_and_promote
from puddlecast.ml.linear_model import ClassCoefficients, LinearModel, load_models
from puddlecast.operators.features import FEATURES
from puddlecast.plans import inputs_sql, training
from puddlecast.plans.inputs import Inputs
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe
from tests.awkward_data import write_table
from tests.brute_force_fit import (
    ReferenceModel,
    load_labelled_reports,
    fit_reference_model,
)
from tests.helpers import (
    SERIES_SCHEMA,
    at,
    day,
    connect_duckdb,
    report,
    rows,
    sample_data_dir,
    table,
)


def read_csv_rows(data_dir, table_name, *columns):
    """Yield the station ID and ``columns`` of each record in file path order, parsed with Python's csv module."""
    for file in (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by("file_path")
        .to_pylist()
    ):
        reader = csv.DictReader(io.StringIO(file["csv_text"] or "", newline=""))
        if set(columns) <= set(reader.fieldnames or ()):
            yield from (
                (file["station_id"], *(record[column] or "" for column in columns))
                for record in reader
            )


def parsed(convert, pattern, text):
    try:
        return convert(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def test_training_from_csv_matches_reference_model_predictions(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    history_rows = [
        (
            line_id,
            station,
            parsed(date.fromisoformat, r"\d{4}-\d\d-\d\d", date_text),
            parsed(float, r"[-+.\deE]+", rainfall_text),
        )
        for line_id, (station, date_text, rainfall_text) in enumerate(
            read_csv_rows(data_dir, "history_files", "date", "rainfall_mm")
        )
    ]
    observations = list(
        read_csv_rows(data_dir, "observation_files", "Timestamp", "State of the track")
    )
    write_table(
        tmp_path / "rainfall_history.parquet",
        "rainfall_history",
        [row for row in history_rows if row[2]],
    )
    write_table(
        tmp_path / "track_observations.parquet", "track_observations", observations
    )
    reports = load_labelled_reports(str(tmp_path))
    latest_features_sql = f"WITH {inputs_sql.FEATURES} FROM {inputs_sql.latest_rows_sql('features')} ORDER BY station_id"
    latest_features = connect_duckdb(str(tmp_path)).sql(latest_features_sql).df()
    reference_model = fit_reference_model(reports)

    predictions = rows(
        training.train_and_publish_from_csv(spark, data_dir, output=f"{tmp_path}/out")
    )
    assert [row[:2] for row in predictions] == list(
        zip(
            latest_features["station_id"],
            latest_features["rain_date"].dt.date,
            strict=True,
        )
    )
    for row, probabilities in zip(
        predictions,
        reference_model.probabilities(latest_features.fillna(0)),
        strict=True,
    ):
        if (
            latest_features.set_index("station_id")
            .loc[row[0], list(FEATURES)]
            .isna()
            .any()
        ):
            assert row[3:] == (None, None, None, None, len(reports))
        else:
            assert row[3:6] == pytest.approx(probabilities, abs=1e-6)
            assert row[6:] == (LABELS[probabilities.argmax()], len(reports))
    assert len(list((tmp_path / "out" / "site").glob("station-*.html"))) == len(
        predictions
    )


def test_candidate_and_live_models_are_evaluated_on_holdout_period(spark, data_dir):
    reports = load_labelled_reports(data_dir)
    holdout_mask = reports["rain_month"] >= "2024-03"
    classes = Inputs(spark, data_dir).live_model().classes
    parameters = np.array(
        [[coefficients.intercept, *coefficients.weights] for coefficients in classes]
    )
    live_loss = (
        ReferenceModel([0, 1, 2], classes[0].feature_cols, parameters)
        .losses(reports[holdout_mask])
        .mean()
    )
    candidate_loss = (
        fit_reference_model(reports[~holdout_mask]).losses(reports[holdout_mask]).mean()
    )
    assert rows(training.retrain_and_promote(spark, data_dir)) == [
        (
            "candidate",
            holdout_mask.sum(),
            pytest.approx(candidate_loss),
            candidate_loss < live_loss,
        ),
        (
            "live",
            holdout_mask.sum(),
            pytest.approx(live_loss),
            live_loss <= candidate_loss,
        ),
    ]


@pytest.fixture
def promote(spark, tmp_path):
    """Return a function that runs the promotion job on data with rain and puddles on alternate days.

    Its ``weight`` argument controls how well the live model fits that data.
    """
    series_df = create_small_dataframe(
        spark, [("a", day(n), 9.0 * (n % 2)) for n in range(1, 21)], SERIES_SCHEMA
    )
    reports = [report("a", at(f"03-{n:02} 09:00"), LABELS[n % 2]) for n in range(1, 21)]

    def run_promotion(weight, test_from=day(15), extra_reports=()):
        live_model = LinearModel(
            [
                ClassCoefficients(0, 0.0, ["rain_1d"], [0.0]),
                ClassCoefficients(1, -4 * weight, ["rain_1d"], [weight]),
            ]
        )
        Store(spark, f"{tmp_path}/models").replace(live_model.to_table(spark, "live"))
        observations_df = table(spark, "track_observations", [*reports, *extra_reports])
        retrain_and_promote(
            spark,
            series_df,
            observations_df,
            f"{tmp_path}/models",
            str(tmp_path),
            test_from,
        )
        return live_model, load_models(Store(spark, f"{tmp_path}/models").read())

    return run_promotion


def test_candidate_is_promoted_only_if_it_outperforms_live_model(
    spark, promote, tmp_path
):
    previous_model, models = promote(weight=-1.0)
    assert models == {
        "live": models["candidate"],
        "candidate": models["candidate"],
        "retired-1": previous_model,
    }
    assert rows(Store(spark, f"{tmp_path}/conditions").read(), "prediction_label") == [
        ("Dry",)
    ]
    previous_model, models = promote(weight=10.0)
    assert models.keys() == {"live", "candidate"} and models["live"] == previous_model
    decisions_df = Store(spark, f"{tmp_path}/decisions").read().filter("in_service")
    assert rows(decisions_df, "model_name", "test_rows") == [
        ("candidate", 6),
        ("live", 6),
    ]


def test_promotion_writes_nothing_when_evaluation_fails(spark, promote, tmp_path):
    with pytest.raises(ValueError, match="no reports to test on"):
        promote(1.0, test_from=day(25))
    with pytest.raises(ValueError, match="lacks the tested classes"):
        promote(1.0, extra_reports=[report("a", at("03-19 10:00"), "Lots puddles")])
    assert [folder.name for folder in tmp_path.iterdir()] == ["models"]
    assert load_models(Store(spark, f"{tmp_path}/models").read()).keys() == {"live"}
