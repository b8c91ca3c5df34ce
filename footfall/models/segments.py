"""Cluster clients into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import fraction_where
from footfall.functions.times import day_of
from footfall.functions.urls import is_page
from footfall.models.classifier import to_feature_vector
from footfall.operators.copies import deduplicate_requests
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources.scratch import checkpoint

_MAX_INITIALIZATIONS = 5


def segment_clients(
    requests: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each client's ``n_requests``, ``n_days`` and k-means ``segment``.

    The features are the logarithms of those two counts and the fractions of static, POST and error
    requests, each standardised to zero mean and unit variance.
    """
    flags = {
        "static": ~is_page(F.col("path")),
        "post": F.col("http_method") == "POST",
        "error": F.col("status") >= 400,
    }
    flagged = filter_trackable_requests(requests).withColumns(
        {**flags, "day": day_of(F.col("ts"))}
    )
    clients = checkpoint(
        deduplicate_requests(flagged, "client_id", "day", *flags)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("day").alias("n_days"),
            *[fraction_where(F.col(name)).alias(name) for name in flags],
        )
    )
    features = [F.ln("n_requests"), F.ln("n_days"), *map(F.col, flags)]
    feature_stats = clients.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    ).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return clients.select(
            "client_id", "n_requests", "n_days", F.lit(0).alias("segment")
        )

    scaled_features = [
        (x - mean) / stddev if has_variance else F.lit(0)
        for x, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    features_df = clients.select(
        "client_id", "n_requests", "n_days", to_feature_vector(scaled_features)
    )
    # K-means occasionally produces an empty cluster. Retry with a different seed when it does.
    for attempt in range(_MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=n_segments, seed=seed + attempt, tol=0.01, predictionCol="segment"
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features_df).drop("features")
