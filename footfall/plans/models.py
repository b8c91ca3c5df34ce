"""Plans that train and apply models on the site's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    anomalies,
    bots,
    change_points,
    forecast,
    next_route,
    returns,
    segments,
)
from footfall.models import path_templates as templates
from footfall.models.linkage import link_accounts
from footfall.models.recommendations import recommend_pages
from footfall.plans import sql_parts as sql
from footfall.sources import load_table, load_tables
from footfall.sources.scratch import new_scratch_path

# Train/test split: predictive models train on earlier requests and are evaluated on the rest.
CUTOFF = datetime(2025, 11, 3)


def bot_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train a classifier on labelled clients and predict each client's bot probability."""
    tables = load_tables(spark, root, "requests", "bot_labels")
    return bots.train_bot_classifier(*tables, new_scratch_path(spark, "bot-classifier"))


def return_prediction(
    spark: SparkSession, root: str, as_of: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each client seen before the cutoff returns within a week."""
    return returns.predict_returns(load_table(spark, root, "requests"), as_of.date())


def next_route_model(
    spark: SparkSession, root: str, as_of: datetime = CUTOFF
) -> DataFrame:
    """Predict the next page handler from the last two, evaluating from the cutoff onward."""
    return next_route.fit_next_route_model(
        *load_tables(spark, root, "requests", "routes"), as_of
    )


NEXT_ROUTE_MODEL_SQL = f"""
WITH examples AS (
    SELECT lag(handler, 1, '(start)') OVER visit AS previous_handler, handler,
        lead(handler) OVER visit AS target, lead(ts) OVER visit < TIMESTAMP '{CUTOFF}' AS trains
    FROM {sql.with_session(sql.with_handler(sql.PAGE_VIEWS))}
    WINDOW visit AS (PARTITION BY client_id, session ORDER BY ts, request_id)),
model AS (
    SELECT DISTINCT ON (previous_handler, handler) previous_handler, handler, target AS predicted
    FROM examples WHERE trains GROUP BY ALL ORDER BY count(*) DESC, target)
SELECT previous_handler, handler, predicted, count(*) FILTER (trains) AS n_train,
    count(*) FILTER (NOT trains) AS n_test,
    count(*) FILTER (NOT trains AND target = predicted) AS n_correct
FROM examples JOIN model USING (previous_handler, handler) GROUP BY ALL
"""


def traffic_forecast(
    spark: SparkSession, root: str, as_of: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly request counts for the week starting at the cutoff."""
    return forecast.forecast_traffic(load_table(spark, root, "requests"), as_of)


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster clients into five behavioural segments."""
    return segments.segment_clients(load_table(spark, root, "requests"))


def login_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Compute an anomaly score for each successful login relative to its account."""
    return anomalies.score_login_anomalies(
        *load_tables(spark, root, "logins", "form_posts", "requests")
    )


def page_recommendations(
    spark: SparkSession, root: str, as_of: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unseen pages per client as of the cutoff and flag those viewed afterwards."""
    requests = load_table(spark, root, "requests")
    return recommend_pages(requests, as_of, new_scratch_path(spark, "recommendations"))


# Scores every unseen page for every client, so it also verifies that candidate pruning is lossless.
PAGE_RECOMMENDATIONS_SQL = f"""
WITH views AS (
    SELECT client_id, ts, path FROM {sql.PAGE_VIEWS}
    WHERE client_id IS NOT NULL AND http_method = 'GET' AND status = 200),
firsts AS (
    SELECT client_id, path, min(ts) AS first_at
    FROM views WHERE ts < TIMESTAMP '{CUTOFF}' GROUP BY ALL),
popular AS (
    SELECT path, row_number() OVER (ORDER BY count(*) DESC, path) AS page,
        floor(count(*) / sum(count(*)) OVER () * 1e9) AS popular_vote
    FROM firsts GROUP BY path),
seen AS (
    SELECT client_id, page,
        row_number() OVER (PARTITION BY client_id ORDER BY first_at, page) AS place
    FROM firsts JOIN popular USING (path)),
pairs AS (
    SELECT a.page, b.page AS other, count(*) AS n
    FROM seen a JOIN seen b USING (client_id)
    WHERE abs(a.place - b.place) BETWEEN 1 AND 8 GROUP BY ALL),
neighbours AS (
    SELECT page, other, floor(n / (sum(n) OVER (PARTITION BY page) + 50) * 1e9) AS vote
    FROM pairs QUALIFY row_number() OVER (PARTITION BY page ORDER BY n DESC, other) <= 25),
votes(client_id, page, vote) AS (
    SELECT client_id, other, sum(vote) FROM seen JOIN neighbours USING (page) GROUP BY ALL),
unseen AS (
    FROM (FROM (SELECT DISTINCT client_id FROM seen), popular)
    ANTI JOIN seen USING (client_id, page)),
later AS (
    SELECT DISTINCT client_id, path, true AS viewed FROM views
    WHERE ts >= TIMESTAMP '{CUTOFF}' AND ts < TIMESTAMP '{CUTOFF}' + INTERVAL 7 DAY)
SELECT client_id, (row_number() OVER best_first)::INT AS position, path, viewed IS NOT NULL AS hit
FROM unseen LEFT JOIN votes USING (client_id, page) LEFT JOIN later USING (client_id, path)
WINDOW best_first AS (PARTITION BY client_id ORDER BY coalesce(vote, 0) + popular_vote DESC, page)
QUALIFY row_number() OVER best_first <= 10
"""


def latency_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Split each page handler's history at change points into segments of stable latency."""
    return change_points.detect_latency_change_points(
        *load_tables(spark, root, "requests", "routes")
    )


def path_templates(spark: SparkSession, root: str) -> DataFrame:
    """Map each requested path to a URL template inferred from the request log."""
    return templates.infer_path_templates(load_table(spark, root, "requests"))


PATH_TEMPLATES_SQL = f"""
WITH RECURSIVE walked(path, n_requests, settled, rest) AS (
    SELECT path, count(*), []::VARCHAR[], string_split(path, '/')
    FROM {sql.DISTINCT_REQUESTS} WHERE path IS NOT NULL GROUP BY path
    UNION ALL
    SELECT path, n_requests, list_append(settled, if(folds, '*', rest[1])), rest[2:]
    FROM (
        SELECT *, rest[1] <> '' AND count(DISTINCT rest[1]) OVER siblings > 20
            AND 100 * sum(n_requests) OVER alike < sum(n_requests) OVER siblings AS folds
        FROM walked WHERE len(rest) > 0
        WINDOW siblings AS (PARTITION BY settled), alike AS (PARTITION BY settled, rest[1])))
SELECT path, array_to_string(settled, '/') AS template, n_requests,
    count(*) OVER (PARTITION BY settled) AS n_paths
FROM walked WHERE len(rest) = 0
"""


def account_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Use record linkage to assign each account to a person and find its best-matching account."""
    return link_accounts(
        load_table(spark, root, "accounts"), new_scratch_path(spark, "linkage")
    )
