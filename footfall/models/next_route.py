"""Predicting the page that a visitor opens next."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import stable_max_by
from footfall.functions.times import timestamp_literal
from footfall.reports.visits import SESSION_START, page_views_with_lags


def fit_next_route_model(
    requests: DataFrame, routes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Fit a second-order Markov model: the most frequent next handler given the previous two.

    Transitions before ``cutoff`` form the training set and the rest form the test set. Ties are
    broken by choosing the first handler in code point order.
    """
    is_train = F.col("ts") < timestamp_literal(cutoff)
    lagged_views = page_views_with_lags(requests, routes).dropna(subset="one_back")
    transitions = lagged_views.select(
        F.coalesce("two_back", F.lit(SESSION_START)).alias("previous_handler"),
        F.col("one_back").alias("handler"),
        F.col("handler").alias("target"),
        is_train.alias("trains"),
    )
    most_frequent = stable_max_by("n_train", "target", "n_test")
    return (
        transitions.groupBy("previous_handler", "handler", "target")
        .agg(
            F.count_if("trains").alias("n_train"),
            F.count_if(~F.col("trains")).alias("n_test"),
        )
        .groupBy("previous_handler", "handler")
        .agg(
            most_frequent["target"].alias("predicted"),
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            most_frequent["n_test"].alias("n_correct"),
        )
        .filter("n_train > 0")
    )
