"""Train and apply a separate classifier for each station."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    create_map,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from puddlecast.ml.newton import NewtonSearch, as_matrix, compute_loss_derivatives
from puddlecast.operators.features import FEATURES
from puddlecast.operators.frames import spread
from puddlecast.operators.observations import VOTE_COLUMNS, total_votes
from puddlecast.schemas import STATION_DAY_KEY

_STATION_MODEL_SCHEMA = pa.schema(
    {
        "station_id": pa.string(),
        "class_code": pa.int32(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "training_rows": pa.int64(),
        "objective": pa.float64(),
        "converged": pa.bool_(),
    }
)


def fit_station_models(days: DataFrame) -> DataFrame:
    """Fit a model for each station with at least two classes, returning one row of coefficients per station and class.

    A station's group has one row per day regardless of its report count, so it always fits in a single task. Totals of
    about 10^12 mm exhaust double precision; such a station gets the best model found, with ``converged`` set to false.
    """
    station_groups = spread(days.drop("rain_date"), "station_id").groupBy("station_id")
    models_df = station_groups.applyInArrow(
        _fit_station, from_arrow_schema(_STATION_MODEL_SCHEMA)
    )
    return models_df.withColumn("feature_cols", lit(list(FEATURES)))


def find_stations_without_model(days: DataFrame, models: DataFrame) -> DataFrame:
    """Return the stations that :func:`fit_station_models` skipped. The ``reason`` is always ``single_class``."""
    stations_df = days.groupBy("station_id").agg(
        F.sum(total_votes()).alias("training_rows")
    )
    return stations_df.join(models, "station_id", "left_anti").withColumn(
        "reason", lit("single_class")
    )


def predict_per_station(
    features: DataFrame, models: DataFrame, fallback: Column, min_reports: int
) -> DataFrame:
    """Score each day with its station's model if trained on at least ``min_reports``, otherwise with ``fallback``.

    The number of models grows with the number of stations, so they are joined to the features and never collected.
    """
    feature_map = create_map(
        *[entry for name in FEATURES for entry in (lit(name), col(name))]
    )
    terms = zip_with(
        "feature_cols", "weights", lambda name, weight: feature_map[name] * weight
    )
    score = aggregate(terms, col("intercept"), lambda acc, term: acc + term)
    ranking_key = when(col("score").isNotNull(), struct("score", -col("class_code")))
    return (
        features.withColumn("fallback", fallback)
        .join(models.where(col("training_rows") >= min_reports), "station_id", "left")
        .withColumn("score", score)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            coalesce(max_by("class_code", ranking_key), F.max("fallback")).alias(
                "prediction"
            ),
            (count("class_code") > 0).alias("own_model"),
        )
    )


def _fit_station(days: pa.Table) -> pa.Table:
    features = as_matrix(days, FEATURES)
    votes = as_matrix(days, VOTE_COLUMNS)
    class_codes = np.flatnonzero(votes.sum(axis=0))
    if len(class_codes) < 2:
        return _STATION_MODEL_SCHEMA.empty_table()
    search = NewtonSearch(len(class_codes), len(FEATURES))
    while not search.done:
        search.advance(
            compute_loss_derivatives(search.position, features, votes[:, class_codes])
        )
    station_fields = {
        "station_id": days["station_id"][0].as_py(),
        "training_rows": int(votes.sum()),
    }
    fit_metrics = {"objective": search.objective, "converged": bool(search.converged)}
    rows = [
        {
            **station_fields,
            "class_code": code,
            "intercept": intercept,
            "weights": weights,
            **fit_metrics,
        }
        for code, (intercept, *weights) in zip(
            class_codes.tolist(), search.parameters.tolist(), strict=True
        )
    ]
    return pa.Table.from_pylist(rows, _STATION_MODEL_SCHEMA)
