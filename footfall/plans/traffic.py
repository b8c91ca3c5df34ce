"""Query plans for the traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql_parts as sql
from footfall.reports import traffic
from footfall.sources import load_table, load_tables


def route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Count requests and distinct clients per day and page handler."""
    return traffic.route_traffic(*load_tables(spark, root, "requests", "routes"))


ROUTE_TRAFFIC_SQL = f"""
SELECT ts::DATE AS day, handler, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients
FROM {sql.with_handler()} WHERE ts IS NOT NULL GROUP BY ALL
"""


def route_health(spark: SparkSession, root: str) -> DataFrame:
    """Compute error counts and exact latency percentiles per day and page handler."""
    return traffic.route_health(*load_tables(spark, root, "requests", "routes"))


ROUTE_HEALTH_SQL = f"""
SELECT * EXCLUDE (ms),
    ms[(50 * len(ms) + 99) // 100] AS p50_ms,
    ms[(95 * len(ms) + 99) // 100] AS p95_ms,
    ms[(99 * len(ms) + 99) // 100] AS p99_ms
FROM (
    SELECT ts::DATE AS day, handler, count(*) AS n_requests,
        count(*) FILTER (status BETWEEN 400 AND 499) AS n_client_errors,
        count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_errors,
        list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS ms
    FROM {sql.with_handler()} WHERE ts IS NOT NULL GROUP BY ALL)
"""


def traffic_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up traffic by allowed host, day and status class, with subtotals and a grand total."""
    return traffic.traffic_rollup(
        *load_tables(spark, root, "requests", "allowed_hosts")
    )


TRAFFIC_ROLLUP_SQL = f"""
SELECT (3 - grouping(host) - grouping(day) - grouping(status_class))::INT AS depth,
    host, day, status_class, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM (
    SELECT {sql.normalize_host("r.host")} AS host, ts::DATE AS day, client_id, bytes_sent,
        coalesce(floor(status / 100), 0)::INT AS status_class
    FROM {sql.DISTINCT_REQUESTS} r WHERE ts IS NOT NULL)
WHERE {sql.is_allowed_host("host")}
GROUP BY ROLLUP (host, day, status_class) HAVING count(*) > 0
"""


def top_paths_daily(spark: SparkSession, root: str) -> DataFrame:
    """Return the top ten pages per day, ranked by distinct clients."""
    return traffic.top_paths_daily(load_table(spark, root, "requests"))


TOP_PATHS_DAILY_SQL = f"""
SELECT day,
    row_number() OVER (
        PARTITION BY day ORDER BY n_clients DESC, n_views DESC, path)::INT AS position,
    path, n_clients, n_views
FROM (
    SELECT ts::DATE AS day, path, count(DISTINCT client_id) AS n_clients, count(*) AS n_views
    FROM {sql.PAGE_VIEWS} WHERE ts IS NOT NULL AND http_method = 'GET' AND status = 200
    GROUP BY ALL)
QUALIFY position <= 10
"""


def local_hour_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Count requests and clients by weekday and hour in the visitor's local time zone."""
    return traffic.local_hour_traffic(load_table(spark, root, "requests"))


LOCAL_HOUR_TRAFFIC_SQL = f"""
SELECT zone, isodow(wall)::INT AS local_weekday, hour(wall)::INT AS local_hour,
    count(*) AS n_requests, count(DISTINCT client_id) AS n_clients
FROM (
    SELECT name AS zone, timezone(name, timezone('UTC', ts)) AS wall, client_id
    FROM {sql.DISTINCT_REQUESTS} JOIN pg_timezone_names() ON name = coalesce(tz, 'UTC') WHERE ts IS NOT NULL)
GROUP BY ALL
"""


def error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Detect outages (consecutive hours with a high 5xx rate) and count the affected clients."""
    return traffic.error_incidents(load_table(spark, root, "requests"))


ERROR_INCIDENTS_SQL = f"""
WITH timed AS (
    SELECT date_trunc('hour', ts) AS hour, status BETWEEN 500 AND 599 AS failed, client_id
    FROM {sql.DISTINCT_REQUESTS} WHERE ts IS NOT NULL),
bad AS (
    SELECT hour FROM timed GROUP BY hour
    HAVING count(*) FILTER (failed) >= 2 AND 5 * count(*) FILTER (failed) >= count(*)),
starts AS (SELECT hour AS started_at FROM bad WHERE hour - INTERVAL 1 HOUR NOT IN (FROM bad))
SELECT started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS n_requests,
    count(*) FILTER (failed) AS n_errors, count(DISTINCT client_id) FILTER (failed) AS n_clients_hit
FROM timed JOIN bad USING (hour) ASOF JOIN starts ON hour >= started_at GROUP BY started_at
"""


def static_file_usage(spark: SparkSession, root: str) -> DataFrame:
    """Summarize traffic and cache hits per static file, including unused and missing files."""
    return traffic.static_file_usage(
        *load_tables(spark, root, "requests", "static_files")
    )


STATIC_FILE_USAGE_SQL = f"""
SELECT file_path,
    CASE WHEN n_apps IS NULL THEN 'missing' WHEN count(request_id) = 0 THEN 'unused'
        ELSE 'used' END AS state,
    coalesce(n_apps, 0) AS n_apps, count(request_id) AS n_requests,
    count(*) FILTER (status = 304) AS n_cached, coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM (SELECT file_path, count(DISTINCT app) AS n_apps FROM static_files GROUP BY ALL) shipped
FULL JOIN (SELECT *, path[9:] AS file_path FROM {sql.DISTINCT_REQUESTS} WHERE path LIKE '/static/%')
    USING (file_path)
GROUP BY file_path, shipped.n_apps
"""


def log_delays(spark: SparkSession, root: str) -> DataFrame:
    """Count late, early and duplicate request deliveries to the log collector per day."""
    return traffic.log_delays(load_table(spark, root, "requests"))


LOG_DELAYS_SQL = """
SELECT ts::DATE AS day, count(DISTINCT request_id) AS n_requests, count(*) - n_requests AS n_copies,
    count(DISTINCT request_id) FILTER (logged_at < ts) AS n_ahead,
    count(DISTINCT request_id) FILTER (logged_at > ts + INTERVAL 1 MINUTE) AS n_over_minute,
    count(DISTINCT request_id) FILTER (logged_at > ts + INTERVAL 1 HOUR) AS n_over_hour,
    count(DISTINCT request_id) FILTER (logged_at > ts + INTERVAL 1 DAY) AS n_over_day
FROM requests WHERE ts IS NOT NULL GROUP BY day
"""
