"""Test model training against brute-force reference implementations."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import lit

from puddlecast.functions.labels import LABELS
from puddlecast.jobs import training as jobs
from puddlecast.ml import experiments
from puddlecast.ml.linear_model import load_model
from puddlecast.ml.newton import NewtonSearch, compute_loss_derivatives
from puddlecast.ml.station_models import fit_station_models, find_stations_without_model
from puddlecast.ml.training import BINARY_CLASSES, fit_classifier
from puddlecast.operators.features import FEATURES
from puddlecast.operators.observations import (
    VOTE_COLUMNS,
    labelled_days,
    filter_valid_reports,
)
from puddlecast.plans import conditions_sql, training
from puddlecast.plans.inputs import Inputs
from puddlecast.session import checkpoint_dataframe
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe
from tests.brute_force_fit import load_labelled_reports, fit_reference_model
from tests.exact_fit import solve_exact_optimum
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


@pytest.fixture(scope="module")
def reports(data_dir):
    return load_labelled_reports(data_dir)


def split(reports):
    is_holdout = reports["rain_month"] >= "2024-03"
    return reports[~is_holdout], reports[is_holdout]


def make_three_labelled_days(spark, *labels):
    series_df = create_small_dataframe(
        spark,
        [("a", day(1), 5.0), ("a", day(9), 10.0), ("a", day(17), 2.0)],
        SERIES_SCHEMA,
    )
    observations = [
        report("a", at(f"03-{1 + 8 * index:02} 09:00"), label)
        for index, label in enumerate(labels)
    ]
    return checkpoint_dataframe(
        labelled_days(
            series_df,
            filter_valid_reports(table(spark, "track_observations", observations)),
        )
    )


def test_saved_model_matches_reference(spark, data_dir, reports):
    reference = fit_reference_model(reports)
    saved = rows(training.train_and_save_model(spark, data_dir))
    assert [row[:2] for row in saved] == [
        (0, "Dry"),
        (1, "Some puddles"),
        (2, "Lots puddles"),
    ]
    assert np.array([row[2:8] for row in saved]) == pytest.approx(
        reference.parameters, abs=1e-4
    )
    assert saved[0][8:] == (
        len(reports),
        pytest.approx(reference.objective(reports), rel=1e-10),
    )


def test_puddle_detector_matches_binary_reference(spark, data_dir, reports):
    binary_reports = reports.assign(target=np.sign(reports["target"]))
    reference, (saved,) = fit_reference_model(binary_reports), rows(
        training.train_puddle_detector(spark, data_dir)
    )
    assert saved[:6] == pytest.approx(reference.parameters[1], abs=1e-4)
    assert saved[6:] == (
        len(binary_reports),
        binary_reports["target"].sum(),
        pytest.approx(reference.objective(binary_reports), rel=1e-10),
    )


def test_subset_model_predicts_with_selected_features(spark, data_dir, reports):
    reference = fit_reference_model(reports, ["rain_7d", "rain_1d"])
    latest = (
        connect_duckdb(data_dir)
        .sql(conditions_sql.PREDICT_CURRENT_CONDITION)
        .df()
        .set_index("station_id")
    )
    predictions = rows(training.train_subset_and_predict(spark, data_dir))
    assert len(predictions) == len(latest)
    for station_id, _, *probabilities, prediction in predictions:
        if np.isnan(latest["rain_1d"][station_id]):
            assert [*probabilities, prediction] == [None] * 4
        else:
            assert probabilities == pytest.approx(
                reference.probabilities(latest.loc[[station_id]])[0], abs=1e-4
            )
            assert prediction == np.argmax(probabilities)


def test_station_models_match_reference_for_stations_with_multiple_classes(
    spark, data_dir, reports
):
    models = dict(
        list(
            training.train_station_models(spark, data_dir)
            .toPandas()
            .groupby("station_id")
        )
    )
    eligible = {
        station_id: group
        for station_id, group in reports.groupby("station_id")
        if group["target"].nunique() > 1
    }
    assert models.keys() == eligible.keys()
    for station_id, station_reports in eligible.items():
        reference = fit_reference_model(station_reports)
        model = models[station_id].sort_values("class_code")
        assert (list(model["class_code"]), set(model["training_rows"])) == (
            reference.codes,
            {len(station_reports)},
        )
        assert model.iloc[:, 2:8].to_numpy() == pytest.approx(
            reference.parameters, abs=1e-5
        )
        assert model["objective"].to_numpy() == pytest.approx(
            reference.objective(station_reports), rel=1e-10
        )


def test_station_with_enough_reports_uses_station_model(spark, data_dir, reports):
    latest = (
        connect_duckdb(data_dir)
        .sql(conditions_sql.PREDICT_CURRENT_CONDITION)
        .df()
        .set_index("station_id")
    )
    predictions = rows(training.predict_with_station_models(spark, data_dir))
    assert len(predictions) == len(latest)
    assert {uses_station_model for *_, uses_station_model in predictions} == {
        True,
        False,
    }
    for station_id, _, prediction, uses_station_model in predictions:
        station_reports = reports[reports["station_id"] == station_id]
        assert uses_station_model == (
            len(station_reports) >= 30 and station_reports["target"].nunique() > 1
        )
        if np.isnan(latest["rain_1d"][station_id]):
            assert prediction is None
        elif uses_station_model:
            reference = fit_reference_model(station_reports)
            assert (
                prediction
                == reference.codes[
                    reference.probabilities(latest.loc[[station_id]]).argmax()
                ]
            )
        else:
            assert prediction == latest["prediction"][station_id]


def test_single_class_stations_are_recorded_as_skipped(spark, awkward_dir, tmp_path):
    paths = Inputs(spark, awkward_dir).training_paths()
    models_df = jobs.train_per_station(
        spark, *paths, f"{tmp_path}/models", f"{tmp_path}/skipped"
    )
    assert models_df.first().feature_cols == list(FEATURES)
    assert rows(Store(spark, f"{tmp_path}/skipped").read(), "station_id", "reason") == [
        ("Zed", "single_class")
    ]


def test_station_with_extreme_totals_is_marked_unconverged_without_affecting_others(
    spark,
):
    normal_df = make_three_labelled_days(spark, "Dry", "Some puddles", "Lots puddles")
    extreme_df = normal_df.withColumns(
        {"station_id": lit("b"), **dict.fromkeys(FEATURES, lit(1e200))}
    )
    labelled_df = normal_df.unionByName(extreme_df)
    models_df = checkpoint_dataframe(fit_station_models(labelled_df))
    assert (
        rows(models_df, "station_id", "converged")
        == [("a", True)] * 3 + [("b", False)] * 3
    )
    assert rows(find_stations_without_model(labelled_df, models_df)) == []


@pytest.mark.parametrize("spike", [99_999.0, 1e6, 1e9])
def test_global_and_station_models_reach_optimum_despite_outlier(spark, spike):
    rng = np.random.default_rng(3)
    totals = [
        ("a", day(n), spike if n == 12 else float(rng.choice([0, 0, 0.2, 4, 11])))
        for n in range(1, 32)
    ]
    observations = [
        report("a", at(f"03-{rng.integers(1, 32):02} 09:00"), LABELS[n % 3])
        for n in range(70)
    ]
    reports_df = filter_valid_reports(table(spark, "track_observations", observations))
    labelled_df = checkpoint_dataframe(
        labelled_days(create_small_dataframe(spark, totals, SERIES_SCHEMA), reports_df)
    )
    fit = fit_classifier(labelled_df)
    labelled_pdf = labelled_df.toPandas()
    global_params = np.array(
        [[entry.intercept, *entry.weights] for entry in fit.model.classes]
    )
    exact_params, objective = solve_exact_optimum(
        labelled_pdf[list(FEATURES)].to_numpy(),
        labelled_pdf[list(VOTE_COLUMNS)].to_numpy(),
        global_params,
    )
    station_params = [
        [row.intercept, *row.weights]
        for row in fit_station_models(labelled_df).orderBy("class_code").collect()
    ]
    assert global_params == pytest.approx(exact_params, abs=1e-6) and np.array(
        station_params
    ) == pytest.approx(exact_params, abs=1e-6)
    assert fit.objective == pytest.approx(objective, rel=1e-9)


def test_holdout_metrics_match_reference(spark, data_dir, reports):
    train, test = split(reports)
    predicted = fit_reference_model(train).probabilities(test).argmax(axis=1)
    observed = test["target"].to_numpy()
    for class_code, row in enumerate(
        rows(training.holdout_evaluation(spark, data_dir))
    ):
        num_observed = sum(observed == class_code)
        num_predicted = sum(predicted == class_code)
        num_correct = sum((observed == class_code) & (predicted == class_code))
        assert row == (
            class_code,
            num_observed,
            num_predicted,
            num_correct,
            num_correct / num_predicted if num_predicted else None,
            num_correct / num_observed if num_observed else None,
        )


def test_cross_validation_losses_and_best_penalty(spark, data_dir, reports, tmp_path):
    fold_ids = (reports["rain_date"] - pd.Timestamp(0)).dt.days // 7 % 5
    fold_results = rows(
        jobs.tune_penalty(
            spark, *Inputs(spark, data_dir).training_paths(), f"{tmp_path}/best"
        )
    )
    assert [row[:2] for row in fold_results] == [
        (penalty, n) for penalty in (1, 1000, 1000000) for n in range(5)
    ]
    loss_by_penalty = dict.fromkeys(experiments.PENALTIES, 0)
    for penalty, fold_id, test_rows, loss in fold_results:
        losses = fit_reference_model(
            reports[fold_ids != fold_id], penalty=penalty
        ).losses(reports[fold_ids == fold_id])
        assert (test_rows, loss) == (
            len(losses),
            pytest.approx(losses.mean(), rel=1e-8),
        )
        loss_by_penalty[penalty] += losses.sum()
    assert Store(spark, f"{tmp_path}/best").read().first().penalty == min(
        loss_by_penalty, key=loss_by_penalty.get
    )


def test_walk_forward_backtest_trains_on_prior_months(spark, data_dir, reports):
    expected = []
    for month, test in reports.groupby("rain_month"):
        train = reports[reports["rain_month"] < month]
        if train["target"].nunique() == 3:
            expected.append(
                (
                    month,
                    len(train),
                    len(test),
                    pytest.approx(
                        fit_reference_model(train).losses(test).mean(), rel=1e-7
                    ),
                )
            )
    assert rows(training.walk_forward_backtest(spark, data_dir)) == expected


def test_ablation_excludes_each_feature_window_once(spark, data_dir, reports):
    train, test = split(reports)
    expected = []
    for excluded_feature in ("none", *FEATURES):
        loss = (
            fit_reference_model(
                train, [name for name in FEATURES if name != excluded_feature]
            )
            .losses(test)
            .mean()
        )
        expected.append(
            (excluded_feature, len(train), len(test), pytest.approx(loss, rel=1e-8))
        )
    assert rows(training.feature_window_ablation(spark, data_dir)) == expected


def test_challenger_beats_class_prior_baseline_on_holdout(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    train, test = split(load_labelled_reports(data_dir))
    paths = (
        *Inputs(spark, data_dir).training_paths(),
        f"{tmp_path}/forest",
        f"{tmp_path}/losses",
    )
    predictions = (
        jobs.train_challenger(spark, *paths, day(1))
        .toPandas()
        .astype({"rain_date": "datetime64[us]"})
    )
    scored = test.merge(predictions, on=["station_id", "rain_date"])
    probabilities = scored[["p_dry", "p_some", "p_lots"]].to_numpy()
    assert len(scored) == len(test) == predictions["test_rows"].sum()
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)

    loss = -np.log(probabilities[np.arange(len(scored)), scored["target"]]).mean()
    class_priors = train["target"].value_counts(normalize=True)
    assert loss < 0.75 * -np.log(class_priors[test["target"]]).mean()
    saved_losses = dict(rows(Store(spark, paths[3]).read(), "model", "log_loss"))
    assert saved_losses == pytest.approx(
        {"forest": loss, "linear": fit_reference_model(train).losses(test).mean()},
        rel=1e-5,
    )
    assert RandomForestClassificationModel.load(
        *Store(spark, paths[2]).folders()
    ).numFeatures == len(FEATURES)


def test_classifier_fits_three_separable_days_exactly(spark):
    labelled_df = make_three_labelled_days(spark, "Dry", "Some puddles", "Lots puddles")
    predictions_df = labelled_df.select(
        "rain_date", fit_classifier(labelled_df).model.prediction()
    )
    assert rows(predictions_df) == [(day(1), 0), (day(9), 1), (day(17), 2)]


def test_classifier_reproduces_known_coefficients(spark):
    # Daily totals starting 17 October 2025, and the observed class for eleven of those days, keyed by day offset.
    totals = [0, 0, 3.8, 16.2, 0.2, 9.8, 4.4, 0, 0.6, 1.2, 0, 0.2, 7.6]
    totals += [0.2, 10.4, 5.6, 2.4, 0.4, 0, 0, 0.2, 0.8, 0, 0, 7.6, 0.2]
    class_by_day = {
        8: 1,
        9: 1,
        12: 1,
        13: 2,
        17: 2,
        19: 1,
        20: 0,
        21: 0,
        23: 0,
        24: 1,
        25: 2,
    }
    timestamps = [
        datetime(2025, 10, 17, 12) + timedelta(offset) for offset in range(len(totals))
    ]
    series_df = create_small_dataframe(
        spark,
        [("a", ts.date(), mm) for ts, mm in zip(timestamps, totals, strict=True)],
        SERIES_SCHEMA,
    )
    observations_df = table(
        spark,
        "track_observations",
        [report("a", timestamps[n], LABELS[class_by_day[n]]) for n in class_by_day],
    )
    labelled_df = checkpoint_dataframe(
        labelled_days(series_df, filter_valid_reports(observations_df))
    )
    model = fit_classifier(labelled_df).model
    assert [[*entry.weights, entry.intercept] for entry in model.classes] == [
        pytest.approx([-0.0316, -0.1002, -0.1388, -0.6621, -0.0020, 5.4829], abs=1e-3),
        pytest.approx([0.4800, -0.0115, -0.2323, 0.1732, 0.1173, -1.5762], abs=1e-3),
        pytest.approx([-0.4485, 0.1118, 0.3711, 0.4889, -0.1153, -3.9067], abs=1e-3),
    ]
    assert [
        class_code
        for _, class_code in rows(labelled_df.select("rain_date", model.prediction()))
    ] == list(class_by_day.values())


def test_binary_fit_preserves_class_codes_and_zeroes_lower_class_coefficients(spark):
    dry, wet = fit_classifier(
        make_three_labelled_days(spark, "Dry", "Lots puddles", "Lots puddles")
    ).model.classes
    assert (dry.class_code, dry.intercept, dry.weights, wet.class_code) == (
        0,
        0,
        [0] * 5,
        2,
    )


def test_too_few_classes_or_test_rows_raise_errors(spark):
    wet_df = make_three_labelled_days(spark, "Some puddles", "Lots puddles")
    with pytest.raises(ValueError, match="two classes"):
        fit_classifier(wet_df, classes=BINARY_CLASSES)
    with pytest.raises(ValueError, match="two classes"):
        fit_classifier(wet_df.limit(0))
    with pytest.raises(ValueError, match="lack a class"):
        experiments.ablate_features(wet_df, day(9))
    with pytest.raises(ValueError, match="no reports to test on"):
        experiments.ablate_features(
            make_three_labelled_days(spark, "Dry", "Some puddles", "Lots puddles"),
            day(20),
        )
    assert set(rows(experiments.cross_validate(wet_df), "test_rows", "log_loss")) == {
        (1, None)
    }
    assert rows(experiments.validate_walk_forward(wet_df)) == []


def test_training_validates_inputs_quarantines_invalid_reports_and_overwrites_model(
    spark, awkward_dir, tmp_path
):
    history_path, observations_path = Inputs(spark, awkward_dir).training_paths()
    output_paths = f"{tmp_path}/model", f"{tmp_path}/invalid"
    with pytest.raises(ValueError, match="Features must be"):
        jobs.train_model(
            spark, history_path, observations_path, *output_paths, features=["rain_4d"]
        )
    for input_paths in [
        (f"{tmp_path}/none", observations_path),
        (history_path, f"{tmp_path}/none"),
    ]:
        with pytest.raises(FileNotFoundError):
            jobs.train_model(spark, *input_paths, *output_paths)
    for features in (["rain_1d"], ["rain_7d", "rain_2d"]):
        jobs.train_model(
            spark, history_path, observations_path, *output_paths, features=features
        )
    assert [
        entry.feature_cols
        for entry in load_model(Store(spark, output_paths[0]).read()).classes
    ] == [features] * 3
    assert set(rows(Store(spark, output_paths[1]).read(), "reason")) == {
        ("bad_time",),
        ("unknown_label",),
    }


@pytest.mark.parametrize("classes", [2, 3])
def test_newton_search_handles_outliers_duplicates_and_separable_data(classes):
    rng = np.random.default_rng(classes)
    for _ in range(300):
        num_days = rng.integers(classes, 12)
        features = np.cumsum(
            rng.choice([0, 0, 0, 0.2, 5, 200, 9999], (num_days, 5)), axis=1
        )
        label_counts = np.eye(classes)[np.arange(num_days) % classes] * rng.choice(
            [1, 1, 3, 10**6], (num_days, 1)
        )
        optimizer = NewtonSearch(classes, 5)
        while not optimizer.done:
            optimizer.advance(
                compute_loss_derivatives(optimizer.position, features, label_counts)
            )
        for _ in range(20):
            perturbed_params = optimizer.parameters + rng.normal(
                0, 1e-4, optimizer.parameters.shape
            )
            perturbed_params[0] *= classes > 2
            logits = perturbed_params[:, 0] + features @ perturbed_params[:, 1:].T
            losses = np.logaddexp.reduce(logits, axis=1, keepdims=True) - logits
            objective = (label_counts * losses).sum() + (
                perturbed_params[:, 1:] ** 2
            ).sum() / 2
            assert optimizer.objective <= objective * (1 + 1e-9)
