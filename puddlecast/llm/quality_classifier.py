"""Text quality classifier: an additive model over text statistics, trained on labelled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from puddlecast.llm.additive_model import AdditiveModel, fit_additive_model
from puddlecast.llm.batches import apply_text_udf
from puddlecast.llm.measures import TextMeasures
from puddlecast.llm.relations import sample_by_hash
from puddlecast.operators.frames import spread

# (numerator, denominator) pairs of TextMeasures attributes. A denominator of None means the raw count is used.
FEATURES = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_stops", "n_words"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_capitals", "n_stops"),
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Fit a quality model on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, where 1 is good and 0 is bad.

    Up to ``max_examples`` examples are sampled by id hash. Features are extracted on the executors, so texts are not
    collected to the driver. Null ids and labels other than 0 or 1 (including null) are ignored. Duplicate rows count
    once. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sample_by_hash(matched_labels, "doc_id", max_examples)), "doc_id"
    )
    features = apply_text_udf(_extract_feature_lists, "array<double>", "text").alias(
        "features"
    )
    examples = spread(sampled_docs).select("doc_id", "quality", features).distinct()
    sample = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        feature_matrix, sample["quality"].to_numpy().astype(float)
    )


def predict_quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that each text is high quality. Nulls are scored as empty text (all features 0).

    Texts are never truncated, and each row is scored independently.
    """
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
        text,
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    measures = TextMeasures(texts)

    def compute_feature(numerator: str, denominator: str | None) -> np.ndarray:
        return getattr(measures, numerator) / (
            np.maximum(getattr(measures, denominator), 1) if denominator else 1
        )

    return np.column_stack([compute_feature(*feature) for feature in FEATURES])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), extract_text_features(texts).ravel()
    )
