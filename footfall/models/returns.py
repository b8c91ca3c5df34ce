"""Predict which clients will return to the site."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import day_of
from footfall.models.classifier import to_feature_vector, fit_classifier, with_score
from footfall.operators.counting import count_distinct_ids
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources.scratch import checkpoint


def predict_returns(
    requests: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Score each client seen before ``cutoff`` by its probability of returning within the horizon.

    The model is trained on a snapshot taken ``horizon_days`` before the cutoff, labelled by whether
    the client returned between then and the cutoff. Later requests are only used to populate
    ``returned``, the ground truth for evaluating ``score``.
    """
    dated_requests = filter_trackable_requests(requests).withColumn(
        "day", day_of(F.col("ts"))
    )
    client_days = checkpoint(
        count_distinct_ids(
            dated_requests, ["client_id", "day"], n_requests="request_id"
        )
    )
    train_df = _build_client_snapshot(
        client_days, cutoff - timedelta(days=horizon_days), horizon_days
    )
    model = fit_classifier(
        train_df.withColumnRenamed("returned", "label"), len(_activity_features())
    )
    return with_score(_build_client_snapshot(client_days, cutoff, horizon_days), model)


def _build_client_snapshot(
    client_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    return (
        client_days.withColumn("days_ago", F.datediff(F.lit(cutoff.isoformat()), "day"))
        .groupBy("client_id")
        .agg(
            _count_requests_before_cutoff().alias("n_before"),
            F.bool_or(F.col("days_ago").between(1 - horizon_days, 0)).alias("returned"),
            *[feature.alias(name) for name, feature in _activity_features().items()],
        )
        .filter("n_before > 0")
        .select(
            "client_id",
            "n_before",
            "returned",
            to_feature_vector(list(map(F.col, _activity_features()))),
        )
    )


def _count_requests_before_cutoff() -> Column:
    return F.sum(F.when(F.col("days_ago") > 0, F.col("n_requests")))


def _activity_features() -> dict[str, Column]:
    """Return log-scaled volume, recency, tenure and frequency features as of the cutoff."""
    days_ago = F.when(F.col("days_ago") > 0, F.col("days_ago"))
    return {
        "volume": F.ln(_count_requests_before_cutoff()),
        "recency": F.ln(F.min(days_ago)),
        "tenure": F.ln(F.max(days_ago)),
        "active_days": F.log1p(F.count(days_ago)),
        "active_last_week": F.log1p(F.count_if(days_ago <= 7)),
        "active_last_fortnight": F.log1p(F.count_if(days_ago <= 14)),
    }
