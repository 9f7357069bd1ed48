"""Jobs that train a model and deploy it in a single run."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from puddlecast.jobs.publishing import predict_conditions, publish_site
from puddlecast.jobs.training import split_by_date, train_model, prepare_training_days
from puddlecast.ml.evaluation import sum_log_loss, with_probabilities
from puddlecast.ml.linear_model import LIVE_MODEL_NAME, load_model, with_prediction
from puddlecast.ml.training import fit_classifier
from puddlecast.operators.features import latest_features
from puddlecast.operators.observations import VOTE_COLUMNS
from puddlecast.session import checkpoint_dataframe, run_concurrently
from puddlecast.sources.inputs import Source, read_series
from puddlecast.sources.store import Store
from puddlecast.sources.tables import create_small_dataframe

CANDIDATE_MODEL_NAME = "candidate"
_DECISION_SCHEMA = "test_from date, model_name string, test_rows bigint, log_loss double, in_service boolean"


def train_and_publish(
    spark: SparkSession,
    history: Source,
    observations: Source,
    output_path: str,
    run_time: datetime,
) -> DataFrame:
    """Fit and save a model, predict with the saved model, and publish the site. Return the stored predictions.

    Writes the ``model``, ``quarantine``, ``predictions`` and ``site`` directories under ``output_path``. The history
    is read only once, which matters for CSV input.
    """
    series = checkpoint_dataframe(read_series(spark, history))
    model_path = f"{output_path}/model"
    model_df = train_model(
        spark, series, observations, model_path, f"{output_path}/quarantine"
    )
    model = load_model(model_df)
    training_rows = lit(model_df.first()["training_rows"]).cast("bigint")
    scored_df = with_prediction(
        with_probabilities(latest_features(series), model), model.prediction()
    )
    return run_concurrently(
        spark,
        lambda: Store(spark, f"{output_path}/predictions").replace(
            scored_df.withColumn("training_rows", training_rows)
        ),
        lambda: publish_site(
            spark, model_path, series, None, f"{output_path}/site", run_time
        ),
    )[0]


def retrain_and_promote(
    spark: SparkSession,
    history: Source,
    observations: Source,
    models_path: str,
    output_path: str,
    test_from: date,
) -> DataFrame:
    """Fit a candidate on reports before ``test_from`` and promote it if its holdout log loss beats the live model's.

    The store at ``models_path`` is updated in a single commit that saves the candidate and, on promotion, archives the
    previous model as ``retired-<version>``. The decision is then appended to ``<output_path>/decisions`` and returned,
    and every station's condition is written to ``<output_path>/conditions``. The job fails without writing anything if
    the test set is empty or contains a class that either model lacks.
    """
    store = Store(spark, models_path)
    stored_models_df = store.read()
    live_model = load_model(stored_models_df)
    train_df, test_df = split_by_date(
        prepare_training_days(spark, history, observations), test_from
    )
    test_votes = test_df.agg(*map(F.sum, VOTE_COLUMNS)).first()
    if not (test_classes := {code for code, votes in enumerate(test_votes) if votes}):
        raise ValueError(f"There are no reports to test on from {test_from}")
    models = {
        LIVE_MODEL_NAME: live_model,
        CANDIDATE_MODEL_NAME: fit_classifier(train_df).model,
    }
    for name, model in models.items():
        if missing := test_classes - set(model.codes):
            raise ValueError(
                f"Model {name!r} lacks the tested classes {sorted(missing)}"
            )
    losses = test_df.agg(
        *[sum_log_loss(model).alias(name) for name, model in models.items()]
    ).first()
    winner = (
        CANDIDATE_MODEL_NAME
        if losses[CANDIDATE_MODEL_NAME] < losses[LIVE_MODEL_NAME]
        else LIVE_MODEL_NAME
    )

    models_to_save = {CANDIDATE_MODEL_NAME: models[CANDIDATE_MODEL_NAME]}
    if winner == CANDIDATE_MODEL_NAME:
        models_to_save |= {
            LIVE_MODEL_NAME: models[CANDIDATE_MODEL_NAME],
            f"retired-{store.read_commit().version}": live_model,
        }
    new_models_df = reduce(
        DataFrame.union,
        [model.to_table(spark, name) for name, model in models_to_save.items()],
    )
    store.replace(
        stored_models_df.filter(~col("model_name").isin(*models_to_save)).unionByName(
            new_models_df, allowMissingColumns=True
        )
    )

    rows = [
        (
            test_from,
            name,
            sum(test_votes),
            losses[name] / sum(test_votes),
            name == winner,
        )
        for name in models
    ]
    decision_df = create_small_dataframe(spark, rows, _DECISION_SCHEMA)
    run_concurrently(
        spark,
        lambda: Store(spark, f"{output_path}/decisions").append(decision_df),
        lambda: Store(spark, f"{output_path}/conditions").replace(
            predict_conditions(spark, models_path, history)
        ),
    )
    return decision_df
