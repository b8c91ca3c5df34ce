"""Logistic regression helpers shared by the binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRIOR_WEIGHT = 0.01

# Floating-point sums across partitions vary slightly between runs. Rounding keeps scores stable.
_SCORE_DECIMALS = 6


def to_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into the vector column ``features``."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def fit_classifier(train_df: DataFrame, n_features: int) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean ``label`` from ``features``.

    Adds one low-weight, all-zero example per class. These have a negligible effect on a real
    training set, but yield a usable model when a class is missing or the training set is empty.
    """
    pseudo_examples = train_df.sparkSession.range(0, 2, numPartitions=1).select(
        to_feature_vector([F.lit(0)] * n_features), "id", F.lit(_PRIOR_WEIGHT)
    )
    weighted_df = train_df.select(
        "features", F.col("label").cast("long"), F.lit(1.0).alias("weight")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.02, tol=1e-5)
    return estimator.fit(weighted_df.union(pseudo_examples))


def with_score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace ``features`` with ``score``, the predicted probability of the positive class."""
    score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS)
    return model.transform(df).select(
        *df.drop("features").columns, score.alias("score")
    )


def area_under_roc(scored_df: DataFrame, label_col: str) -> float:
    """Return the ROC AUC: the probability that a positive row scores higher than a negative one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(
        scored_df.select("score", F.col(label_col).cast("double"))
    )
