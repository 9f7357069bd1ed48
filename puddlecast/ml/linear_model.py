"""Linear classifiers, stored as a coefficient table and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, lit, when

from puddlecast.functions.labels import LABELS, decode_label
from puddlecast.schemas import TABLE_SCHEMAS
from puddlecast.sources.tables import create_small_dataframe

LIVE_MODEL_NAME = "live"

# Coefficients are inlined as query plan literals, which works for a few shared models but not for one per station.
_MAX_CLASS_ROWS = 1_000


class ClassCoefficients(NamedTuple):
    """The coefficients for one class of a model. ``weights`` and ``feature_cols`` are aligned by position."""

    class_code: int
    intercept: float
    feature_cols: Sequence[str]
    weights: Sequence[float]

    def column(self) -> Column:
        """Return the class score. Terms are summed in name order, so feature order does not affect the result."""
        terms = [
            col(name) * weight
            for name, weight in sorted(
                zip(self.feature_cols, self.weights, strict=True)
            )
        ]
        return reduce(add, terms, lit(self.intercept))


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with classes ordered by code. Outputs are null if any feature it uses is null."""

    classes: Sequence[ClassCoefficients]

    @property
    def codes(self) -> list[int]:
        return [coefficients.class_code for coefficients in self.classes]

    def prediction(self) -> Column:
        """Return the code of the highest-scoring class, breaking ties by lowest code."""
        scores = [coefficients.column() for coefficients in self.classes]
        argmax = when(reduce(add, scores).isNull(), lit(None).cast("int"))
        for index, code in enumerate(self.codes[:-1]):
            argmax = argmax.when(
                scores[index] >= reduce(greatest, scores[index + 1 :]), code
            )
        return argmax.otherwise(self.codes[-1])

    def probabilities(self) -> dict[int, Column]:
        """Return softmax probabilities by class code, subtracting the maximum score to avoid overflow."""
        scores = [coefficients.column() for coefficients in self.classes]
        exp_scores = [exp(score - reduce(greatest, scores)) for score in scores]
        return {
            code: exp_score / reduce(add, exp_scores)
            for code, exp_score in zip(self.codes, exp_scores, strict=True)
        }

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the coefficients as one row per class, in the schema that :func:`load_model` reads."""
        return create_small_dataframe(
            spark,
            [(name, *coefficients) for coefficients in self.classes],
            TABLE_SCHEMAS["model_weights"],
        )


def load_models(weights: DataFrame) -> dict[str, LinearModel]:
    """Load all models from a coefficient table, keyed by name."""
    rows = weights.orderBy("model_name", "class_code").select(
        "model_name", *ClassCoefficients._fields
    )
    rows = rows.take(_MAX_CLASS_ROWS + 1)
    if len(rows) > _MAX_CLASS_ROWS:
        raise ValueError(
            f"More than {_MAX_CLASS_ROWS} rows of coefficients; select the models to load"
        )
    return {
        name: LinearModel([ClassCoefficients(*row[1:]) for row in class_rows])
        for name, class_rows in groupby(rows, key=lambda row: row.model_name)
    }


def load_model(weights: DataFrame, name: str = LIVE_MODEL_NAME) -> LinearModel:
    """Load one model from a coefficient table. Raise if it is missing or has a class code without a label."""
    model = load_models(weights.filter(col("model_name") == name)).get(name)
    if model is None:
        raise LookupError(f"There is no model named {name!r}")
    if unlabelled_codes := set(model.codes) - set(LABELS):
        raise ValueError(
            f"Model {name!r} has class codes without a label: {sorted(unlabelled_codes)}"
        )
    return model


def with_prediction(features: DataFrame, prediction: Column) -> DataFrame:
    """Add the ``prediction`` and ``prediction_label`` columns."""
    scored = features.withColumn("prediction", prediction)
    return scored.withColumn("prediction_label", decode_label(col("prediction")))
