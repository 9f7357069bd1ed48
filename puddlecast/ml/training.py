"""Train a single global classifier across all stations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from puddlecast.ml.linear_model import ClassCoefficients, LinearModel
from puddlecast.ml.passes import Trial, fit_trials
from puddlecast.operators.features import FEATURES
from puddlecast.operators.observations import VOTE_COLUMNS

# Vote columns for each class code: one class per condition, or dry versus any puddles.
CONDITION_CLASSES = {code: (name,) for code, name in enumerate(VOTE_COLUMNS)}
BINARY_CLASSES = {0: VOTE_COLUMNS[:1], 1: VOTE_COLUMNS[1:]}


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its number of training reports per class, and its final objective value."""

    model: LinearModel
    class_rows: Mapping[int, int]
    objective: float

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the model's coefficient table with its training metrics."""
        class_rows = coalesce(
            *[
                when(col("class_code") == code, count)
                for code, count in self.class_rows.items()
            ]
        )
        return self.model.to_table(spark, name).withColumns(
            {
                "class_rows": class_rows.cast("bigint"),
                "training_rows": lit(sum(self.class_rows.values())).cast("bigint"),
                "objective": lit(self.objective),
            }
        )


def validate_features(features: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``features`` is empty or contains duplicate or unknown names."""
    if (
        not features
        or len(set(features)) < len(features)
        or not set(features) <= set(FEATURES)
    ):
        raise ValueError(
            f"Features must be distinct names out of {list(FEATURES)}, not {list(features)}"
        )


def fit_classifier(
    labelled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    classes: Mapping[int, Sequence[str]] = CONDITION_CLASSES,
    penalty: float = 1.0,
) -> FitResult:
    """Minimise summed log-loss plus ``penalty / 2`` times the squared weights, on unscaled features.

    Only classes present in the data are fitted. With two, the lower is fixed at zero; with three, the intercepts sum
    to zero. ``labelled_df`` is scanned repeatedly, so checkpoint it first. Raises if the fit does not converge.
    """
    validate_features(features)
    counts = labelled_df.agg(
        *[F.sum(sum(map(col, vote_cols))) for vote_cols in classes.values()]
    ).first()
    class_rows = {
        code: count for code, count in zip(classes, counts, strict=True) if count
    }
    if len(class_rows) < 2:
        raise ValueError(
            f"Training needs at least two classes, but found {sorted(class_rows)}"
        )
    class_votes = {f"class_{code}": sum(map(col, classes[code])) for code in class_rows}
    examples_df = labelled_df.withColumns(class_votes).select(
        lit(0).alias("part"), *features, *class_votes
    )
    trial = Trial(
        [0], features=tuple(features), votes=tuple(class_votes), penalty=penalty
    )
    (result,) = fit_trials(examples_df, {"the classifier": trial}).values()
    coefficients = [
        ClassCoefficients(code, intercept, list(features), weights)
        for code, (intercept, *weights) in zip(
            class_rows, result.parameters.tolist(), strict=True
        )
    ]
    return FitResult(LinearModel(coefficients), class_rows, result.objective)
