"""Query plans for the session reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql_parts as sql
from footfall.reports import visit_paths, visits
from footfall.sources import load_table, load_tables


def landing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Compute sessions, bounces, page views and mean session duration per landing page."""
    return visits.landing_pages(load_table(spark, root, "requests"))


LANDING_PAGES_SQL = f"""
SELECT first_row.path AS entry_path, count(*) AS n_sessions,
    count(*) FILTER (n_events = 1) AS n_bounces, sum(n_events)::BIGINT AS n_views,
    avg(epoch_us(last_row.ts) - epoch_us(first_row.ts)) / 1e6 AS mean_seconds
FROM {sql.sessions(sql.PAGE_VIEWS)} GROUP BY ALL
"""


def session_sources(spark: SparkSession, root: str) -> DataFrame:
    """Count sessions by traffic source: campaign, external referrer or direct."""
    return visits.session_sources(
        *load_tables(spark, root, "requests", "allowed_hosts")
    )


SESSION_SOURCES_SQL = f"""
WITH entries AS (
    SELECT n_events, lower({sql.field_value("first_row.query_string", "utm_source")}) AS campaign,
        {sql.normalize_host("regexp_extract(first_row.referrer, '^https?://([^/?#]*)', 1)")} AS host
    FROM {sql.sessions()}),
credited AS (
    SELECT *, CASE WHEN campaign <> '' THEN 'campaign'
        WHEN host <> '' AND NOT {sql.is_allowed_host("host")} THEN 'referral'
        ELSE 'direct' END AS channel
    FROM entries)
SELECT channel,
    CASE channel WHEN 'campaign' THEN campaign WHEN 'referral' THEN host
        ELSE 'direct' END AS source,
    count(*) AS n_sessions, sum(n_events)::BIGINT AS n_requests
FROM credited GROUP BY ALL
"""


def route_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Count transitions between page handlers, including session entries and exits."""
    return visits.route_transitions(*load_tables(spark, root, "requests", "routes"))


ROUTE_TRANSITIONS_SQL = f"""
WITH walks AS (
    SELECT list(handler ORDER BY ts, request_id) AS handlers
    FROM {sql.with_session(sql.with_handler(sql.PAGE_VIEWS))} GROUP BY client_id, session),
moves AS (
    SELECT unnest(['(start)'] || handlers) AS from_handler,
        unnest(handlers || ['(end)']) AS to_handler
    FROM walks)
SELECT from_handler, to_handler, count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_handler) AS share
FROM moves GROUP BY from_handler, to_handler
"""


def login_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Count the sessions per day that opened the login page, submitted the form and logged in."""
    return visits.login_funnel(*load_tables(spark, root, "requests", "logins"))


LOGIN_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT *, bool_or(path = '/login' AND http_method = 'GET')
        OVER (PARTITION BY client_id, session ORDER BY ts, request_id) AS has_opened
    FROM {sql.with_session()}),
visits AS (
    SELECT client_id, min(ts)::DATE AS day, max(ts) AS last_ts, bool_or(has_opened) AS opened,
        min(ts) FILTER (has_opened AND path = '/login' AND http_method = 'POST') AS posted_at
    FROM steps GROUP BY client_id, session)
SELECT day, count(*) AS n_sessions, count(*) FILTER (opened) AS n_opened,
    count(posted_at) AS n_posted,
    count(*) FILTER (EXISTS (
        FROM logins WHERE succeeded AND logins.client_id = visits.client_id
            AND ts BETWEEN posted_at AND last_ts + INTERVAL 30 MINUTE)) AS n_signed_in
FROM visits GROUP BY day
"""


def concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return visits.concurrent_sessions(load_table(spark, root, "requests"))


CONCURRENT_SESSIONS_SQL = f"""
WITH spans AS (SELECT session_start, session_end FROM {sql.sessions()}),
openings AS (
    SELECT midnight::DATE AS day, greatest(session_start, midnight) AS instant
    FROM spans,
        unnest(range(session_start::DATE::TIMESTAMP, session_end, INTERVAL 1 DAY)) d(midnight)),
levels AS (
    SELECT *,
        (SELECT count(*) FROM spans
            WHERE session_start <= instant AND instant < session_end) AS level
    FROM openings)
SELECT day, count(*) AS n_sessions, max(level) AS peak_sessions,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels GROUP BY day
"""


def frequent_visit_paths(spark: SparkSession, root: str) -> DataFrame:
    """Mine frequent sequential patterns of two to five page handlers across sessions."""
    return visit_paths.frequent_visit_paths(
        *load_tables(spark, root, "requests", "routes")
    )


def _extend_paths_sql(length: int) -> str:
    return f""",
paths_{length} AS (
    SELECT visit, list_append(handlers, handler) AS handlers, min(moves.step) AS step
    FROM paths_{length - 1} shorter JOIN moves USING (visit) WHERE moves.step > shorter.step
    GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY list_append(shorter.handlers, handler))
        >= greatest(10, (SELECT count(*) FROM paths_0) / 100))"""


FREQUENT_VISIT_PATHS_SQL = f"""
WITH moves AS (
    SELECT [client_id, session] AS visit, handler, row_number() OVER own AS step
    FROM {sql.with_session(sql.with_handler(sql.PAGE_VIEWS))}
    WINDOW own AS (PARTITION BY client_id, session ORDER BY ts, request_id)
    QUALIFY handler IS DISTINCT FROM lag(handler) OVER own),
paths_0 AS (SELECT DISTINCT visit, []::VARCHAR[] AS handlers, 0 AS step FROM moves)
{"".join(map(_extend_paths_sql, range(1, 6)))}
SELECT handlers, count(*) AS n_sessions, count(*) / (SELECT count(*) FROM paths_0) AS share
FROM (FROM paths_2 UNION ALL FROM paths_3 UNION ALL FROM paths_4 UNION ALL FROM paths_5)
GROUP BY handlers
"""
