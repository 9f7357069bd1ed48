"""Evaluate predictions against runners' reports. ``days`` holds labelled days; all metrics are weighted by votes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from puddlecast.functions.labels import LABELS
from puddlecast.functions.times import to_month_key, format_month_key
from puddlecast.ml.linear_model import LIVE_MODEL_NAME, LinearModel
from puddlecast.operators.observations import VOTE_COLUMNS, total_votes, votes_for_class

# Per-class probability columns, ordered by class code.
PROBABILITY_COLUMNS = ("p_dry", "p_some", "p_lots")

_MIN_PROBABILITY = 1e-300


def with_probabilities(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add per-class probability columns: zero for classes missing from the model, null for rows it cannot score."""
    probabilities = model.probabilities()
    zero_or_null = probabilities[model.codes[0]] * 0
    return features.withColumns(
        {
            name: probabilities.get(code, zero_or_null)
            for code, name in enumerate(PROBABILITY_COLUMNS)
        }
    )


def log_loss(days: DataFrame) -> DataFrame:
    """Return a single row with the report count and mean log-loss, computed from the probability columns."""
    weighted_loss = -sum(
        col(vote_col) * log(greatest(probability_col, lit(_MIN_PROBABILITY)))
        for vote_col, probability_col in zip(
            VOTE_COLUMNS, PROBABILITY_COLUMNS, strict=True
        )
    )
    report_count = F.sum(total_votes())
    return days.agg(
        report_count.alias("test_rows"),
        (F.sum(weighted_loss) / report_count).alias("log_loss"),
    )


def sum_log_loss(model: LinearModel) -> Column:
    """Return an aggregate of total log-loss over reports of the model's classes, without clipping probabilities."""
    scores = {
        coefficients.class_code: coefficients.column() for coefficients in model.classes
    }
    max_score = reduce(greatest, scores.values())
    log_sum_exp = log(sum(exp(score - max_score) for score in scores.values()))
    return F.sum(
        sum(
            col(VOTE_COLUMNS[code]) * (max_score - score + log_sum_exp)
            for code, score in scores.items()
        )
    )


def _count_reports(votes: Column, predicted_class: int | None = None) -> Column:
    matching_votes = (
        votes
        if predicted_class is None
        else when(col("prediction") == predicted_class, votes)
    )
    return coalesce(F.sum(matching_votes), lit(0))


def confusion_matrix(days: DataFrame, model: LinearModel) -> DataFrame:
    """Count reports per observed and predicted class, including empty cells, with their share of the observed class."""
    cells = [
        struct(
            lit(target).alias("target"),
            lit(prediction).alias("prediction"),
            _count_reports(col(vote_col), prediction).alias("observations"),
            try_divide(
                _count_reports(col(vote_col), prediction), F.sum(vote_col)
            ).alias("target_share"),
        )
        for target, vote_col in enumerate(VOTE_COLUMNS)
        for prediction in LABELS
    ]
    scored = days.withColumn("prediction", model.prediction())
    return scored.agg(array(*cells).alias("cells")).select(inline("cells"))


def precision_and_recall(days: DataFrame, model: LinearModel) -> DataFrame:
    """Compute per-class precision and recall, along with the observed, predicted and correct report counts."""
    class_counts = [
        struct(
            lit(code).alias("class_code"),
            _count_reports(col(vote_col)).alias("test_rows"),
            _count_reports(total_votes(), code).alias("predicted_rows"),
            _count_reports(col(vote_col), code).alias("correct_rows"),
        )
        for code, vote_col in enumerate(VOTE_COLUMNS)
    ]
    return (
        days.withColumn("prediction", model.prediction())
        .agg(array(*class_counts).alias("classes"))
        .select(inline("classes"))
        .withColumn("class_precision", try_divide("correct_rows", "predicted_rows"))
        .withColumn("class_recall", try_divide("correct_rows", "test_rows"))
    )


def compute_monthly_accuracy(
    days: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Compute each model's monthly accuracy and its disagreements with the live model in a single pass."""
    if LIVE_MODEL_NAME not in models:
        raise LookupError(
            f"There is no model named {LIVE_MODEL_NAME!r} to compare with"
        )
    predictions = [
        struct(lit(name).alias("model_name"), model.prediction().alias("prediction"))
        for name, model in models.items()
    ]
    differs_from_live = col("prediction") != col("live_prediction")
    return (
        days.withColumns(
            {
                "rain_month": to_month_key(col("rain_date")),
                "live_prediction": models[LIVE_MODEL_NAME].prediction(),
            }
        )
        .select("*", inline(array(*predictions)))
        .groupBy("model_name", "rain_month")
        .agg(
            F.sum(total_votes()).alias("observations"),
            F.sum(votes_for_class(col("prediction"))).alias("correct"),
            (F.sum(votes_for_class(col("prediction"))) / F.sum(total_votes())).alias(
                "accuracy"
            ),
            _count_reports(when(differs_from_live, total_votes())).alias(
                "differs_from_live"
            ),
        )
        .withColumn("rain_month", format_month_key(col("rain_month")))
    )


def compute_calibration(
    days: DataFrame, model: LinearModel, n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency for each class and probability bin."""
    class_probabilities = [
        struct(lit(code).alias("class_code"), probability.alias("probability"))
        for code, probability in model.probabilities().items()
    ]
    bin_no = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    report_count = F.sum(total_votes())
    return (
        days.select(*VOTE_COLUMNS, array(*class_probabilities).alias("chances"))
        .select(*VOTE_COLUMNS, inline_outer("chances"))
        .groupBy("class_code", bin_no.alias("bin_no"))
        .agg(
            report_count.alias("observations"),
            (F.sum(col("probability") * total_votes()) / report_count).alias(
                "mean_probability"
            ),
            (F.sum(votes_for_class(col("class_code"))) / report_count).alias(
                "observed_share"
            ),
        )
    )
