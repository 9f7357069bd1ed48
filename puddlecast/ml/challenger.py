"""A random forest challenger, trained on the same features to show how much signal the linear model misses."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, get, lit, posexplode

from puddlecast.ml.evaluation import PROBABILITY_COLUMNS
from puddlecast.operators.features import FEATURES
from puddlecast.operators.observations import VOTE_COLUMNS

# Smoothing floor, so that a class with no training examples in a leaf does not get zero probability.
_MIN_PROBABILITY = 0.001


def fit_forest(
    days: DataFrame, num_trees: int = 20, max_depth: int = 6, seed: int = 7
) -> RandomForestClassificationModel:
    """Fit a shallow random forest to labelled days, using vote counts as sample weights."""
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=0.005,
        weightCol="weight",
        seed=seed,
    )
    examples = days.select(
        *FEATURES, posexplode(array(*VOTE_COLUMNS)).alias("label", "weight")
    ).filter("weight > 0")
    return forest.fit(_with_feature_vector(examples))


def with_forest_probabilities(
    days: DataFrame, forest: RandomForestClassificationModel
) -> DataFrame:
    """Add a smoothed, strictly positive probability column for each of the three classes."""
    scored = forest.transform(_with_feature_vector(days))
    probabilities = vector_to_array("probability")
    scale = 1 - len(PROBABILITY_COLUMNS) * _MIN_PROBABILITY
    smoothed = [
        (coalesce(get(probabilities, code), lit(0.0)) * scale + _MIN_PROBABILITY).alias(
            name
        )
        for code, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return scored.select(*days.columns, *smoothed)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
