"""Classification of clients as bots or humans from their requests."""

import logging
from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.aggregates import fraction_where
from footfall.functions.responses import is_client_error
from footfall.functions.urls import is_page
from footfall.models.classifier import (
    area_under_roc,
    to_feature_vector,
    fit_classifier,
    with_score,
)
from footfall.operators.copies import deduplicate_requests
from footfall.sources import VersionedTable
from footfall.sources.scratch import cached

SCORES_TABLE = "bot_scores"
MODELS_TABLE = "bot_models"

log = logging.getLogger(__name__)


def train_bot_classifier(
    requests: DataFrame, bot_labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train on the non-holdout labels, then write and return the ``bot_scores`` table.

    The table has each client's ``score`` and ``role`` (``train``, ``test`` or ``unlabelled``).
    Scores are computed with the model reloaded from storage. The table's ``notes`` metadata records
    the model name and its ``quality`` metrics on the test set.
    """
    spark = requests.sparkSession
    role = (
        F.when(F.col("is_bot").isNull(), "unlabelled")
        .when(F.col("holdout"), "test")
        .otherwise("train")
    )
    labelled_df = build_client_features(requests).join(bot_labels, "client_id", "left")
    with cached(labelled_df.withColumn("role", role)) as clients:
        train_df = clients.filter("role = 'train'").withColumnRenamed("is_bot", "label")
        model_name = f"{MODELS_TABLE}/{uuid4().hex[:12]}"
        fit_classifier(train_df, len(_request_features()) + 1).save(
            f"{output_dir}/{model_name}"
        )

        scored_df = with_score(
            clients, LogisticRegressionModel.load(f"{output_dir}/{model_name}")
        )
        metrics = _evaluate_classifier(scored_df.filter("role = 'test'"))
        log.info("bot classifier on the held-out clients: %s", metrics)
        scores_table = VersionedTable(spark, f"{output_dir}/{SCORES_TABLE}")
        scores_table.replace(
            scored_df.select("client_id", "role", "score"),
            {"model": model_name, "quality": metrics},
        )
    return scores_table.read()


def load_bot_model(spark: SparkSession, output_dir: str) -> LogisticRegressionModel:
    """Load the most recently trained model from ``output_dir``."""
    model_name = VersionedTable(spark, f"{output_dir}/{SCORES_TABLE}").notes["model"]
    return LogisticRegressionModel.load(f"{output_dir}/{model_name}")


def score_clients(requests: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return ``client_id`` and ``score`` for any request log, without retraining."""
    return with_score(build_client_features(requests), model)


def build_client_features(requests: DataFrame) -> DataFrame:
    """Build each client's ``features`` vector: log request count and the rate of each flag."""
    flags = _request_features()
    flagged_requests = deduplicate_requests(
        requests.filter("client_id IS NOT NULL").withColumns(flags), "client_id", *flags
    )
    features = [F.ln(F.count("*")), *[fraction_where(F.col(name)) for name in flags]]
    return flagged_requests.groupBy("client_id").agg(to_feature_vector(features))


def _request_features() -> dict[str, Column]:
    """Return per-request boolean flags. Browsers load assets, use caching and send referrers."""
    return {
        "loads_asset": ~is_page(F.col("path")),
        "uses_cache": F.col("status") == 304,
        "has_referrer": F.col("referrer").contains("://"),
        "has_query": F.col("query_string") != "",
        "posts": F.col("http_method") == "POST",
        "probes": ~F.col("http_method").isin("GET", "POST"),
        "is_refused": is_client_error(F.col("status")),
        "admits_it": F.col("user_agent").rlike("(?i)bot|spider|crawl|fetch|://"),
        "at_night": F.hour("local_ts") < 6,
    }


def _evaluate_classifier(test_df: DataFrame) -> dict:
    n_bots, n_humans = test_df.agg(
        F.count_if("is_bot"), F.count_if(~F.col("is_bot"))
    ).first()
    auc = area_under_roc(test_df, "is_bot") if n_bots and n_humans else None
    return {"n_bots": n_bots, "n_people": n_humans, "area_under_roc": auc}
