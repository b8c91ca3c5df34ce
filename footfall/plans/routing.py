"""Plans for reports on routes, hosts and query strings."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql_parts as sql
from footfall.reports import routing
from footfall.sources import load_tables


def rejected_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Summarize traffic to hosts that are not on the allow list."""
    return routing.rejected_hosts(
        *load_tables(spark, root, "requests", "allowed_hosts")
    )


REJECTED_HOSTS_SQL = f"""
SELECT host, count(*) AS n_requests, count(DISTINCT ip) AS n_ips,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT coalesce({sql.normalize_host("r.host")}, '') AS host, ip, ts FROM {sql.DISTINCT_REQUESTS} r)
WHERE NOT {sql.is_allowed_host("host")} GROUP BY host
"""


def unmatched_paths(spark: SparkSession, root: str) -> DataFrame:
    """Find requested paths that match no route and suggest trailing-slash or lowercase fixes."""
    return routing.unmatched_paths(*load_tables(spark, root, "requests", "routes"))


UNMATCHED_PATHS_SQL = f"""
SELECT *, CASE
    WHEN {sql.is_routed("(path || '/')")} THEN path || '/'
    WHEN path LIKE '%/' AND {sql.is_routed("left(path, -1)")} THEN left(path, -1)
    WHEN {sql.is_routed("lower(path)")} THEN lower(path) END AS suggestion
FROM (
    SELECT path, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients
    FROM {sql.DISTINCT_REQUESTS} WHERE path IS NOT NULL GROUP BY path)
WHERE NOT {sql.is_routed("path")}
"""


def route_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Count the requests each route matches and actually handles, and identify shadowed routes."""
    return routing.route_coverage(*load_tables(spark, root, "requests", "routes"))


ROUTE_COVERAGE_SQL = f"""
WITH routed AS (SELECT path, {sql.route_field("path", "priority")} AS winner FROM {sql.DISTINCT_REQUESTS})
SELECT priority, handler,
    (SELECT count(*) FROM routed WHERE {sql.route_matches("path", "own")}) AS n_matched,
    (SELECT count(*) FROM routed WHERE winner = own.priority) AS n_won,
    (SELECT min(priority) FROM routes
        WHERE priority < own.priority AND (kind = 'prefix' AND starts_with(own.pattern, pattern)
            OR kind = 'exact' AND own.kind = 'exact' AND pattern = own.pattern)) AS hidden_by
FROM routes own
"""


def query_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Summarize query parameters per handler, counting values with malformed percent-encoding."""
    return routing.query_parameters(*load_tables(spark, root, "requests", "routes"))


QUERY_PARAMETERS_SQL = f"""
SELECT handler, name, count(DISTINCT request_id) AS n_requests, count(*) AS n_pairs,
    count(*) - count(value) AS n_malformed, count(DISTINCT value) AS n_values
FROM (
    SELECT *, {sql.url_decode("pair[length(name) + 2:]")} AS value
    FROM (
        SELECT *, split_part(pair, '=', 1) AS name
        FROM (SELECT *, unnest(string_split(query_string, '&')) AS pair FROM {sql.with_handler()})))
WHERE name <> '' GROUP BY ALL
"""
