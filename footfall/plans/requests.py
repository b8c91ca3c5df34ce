"""Plans that run individual operators and load jobs on the request log."""

from pyspark.sql import DataFrame, SparkSession

from footfall import operators
from footfall.jobs import access_log, request_log
from footfall.operators.asof import get_successful_logins
from footfall.operators.copies import deduplicate_requests
from footfall.plans import sql_parts as sql
from footfall.sources import load_table, load_tables, save_table
from footfall.sources.scratch import new_scratch_path


def table_io(spark: SparkSession, root: str) -> DataFrame:
    """The request log, saved partitioned by status and loaded back by name."""
    output_dir = new_scratch_path(spark, "tables")
    save_table(
        load_table(spark, root, "requests"),
        output_dir,
        "requests",
        partition_by=["status"],
    )
    return load_table(spark, output_dir, "requests")


TABLE_IO_SQL = "SELECT * FROM requests"


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Assign consecutive surrogate keys to requests in timestamp order."""
    requests = deduplicate_requests(load_table(spark, root, "requests"), "ts")
    return operators.assign_ids(requests, ["ts", "request_id"])


ASSIGN_IDS_SQL = f"""
SELECT request_id, ts, row_number() OVER (ORDER BY ts NULLS LAST, request_id) AS id
FROM {sql.DISTINCT_REQUESTS}
"""


def to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Convert each row's device-local timestamp to UTC using that row's time zone."""
    converted = operators.to_utc(load_table(spark, root, "requests"), "local_ts", "tz")
    return converted.select("request_id", "zone_known", "ts_utc")


# Around a DST transition, use the pre-transition offset unless only the later offset is valid.
TO_UTC_SQL = """
SELECT request_id, zone IS NOT NULL AS zone_known, timezone('UTC', CASE
    WHEN timezone(zone, early) <> local_ts AND timezone(zone, late) = local_ts THEN late
    ELSE early END) AS ts_utc
FROM (
    SELECT request_id, local_ts, name AS zone,
        timezone(name, local_ts - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS early,
        timezone(name, local_ts + INTERVAL 24 HOUR) - INTERVAL 24 HOUR AS late
    FROM requests LEFT JOIN pg_timezone_names() ON name = coalesce(tz, 'UTC'))
"""


def resolve_routes(spark: SparkSession, root: str) -> DataFrame:
    """Look up the handler and template of the first matching route for each row."""
    requests, routes = load_tables(spark, root, "requests", "routes")
    return operators.resolve_routes(
        requests.select("request_id", "path"), "path", routes
    )


RESOLVE_ROUTES_SQL = f"""
SELECT request_id, path,
    {sql.route_field("path", "handler")} AS handler,
    {sql.route_field("path", "template")} AS template
FROM requests
"""


def filter_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the rows whose host is on the allow list."""
    requests, allowed_hosts = load_tables(spark, root, "requests", "allowed_hosts")
    return operators.filter_hosts(
        requests.select("request_id", "host"), "host", allowed_hosts
    )


FILTER_HOSTS_SQL = f"""
SELECT request_id, host FROM requests WHERE {sql.is_allowed_host(sql.normalize_host("host"))}
"""


def attach_login(spark: SparkSession, root: str) -> DataFrame:
    """Attach the active login and account to each request with an as-of join."""
    requests, logins = load_tables(spark, root, "requests", "logins")
    requests = deduplicate_requests(requests, "client_id", "ts")
    return operators.attach_login(requests, get_successful_logins(logins)).drop(
        "client_id", "ts"
    )


ATTACH_LOGIN_SQL = f"SELECT request_id, login_id, account_id FROM {sql.with_login()}"


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """Split each client's requests into sessions at inactivity gaps of more than 30 minutes."""
    requests = deduplicate_requests(
        load_table(spark, root, "requests"), "client_id", "ts"
    )
    return operators.sessionize(requests)


SESSIONIZE_SQL = (
    f"SELECT client_id, session_start, session_end, n_events FROM {sql.sessions()}"
)


def request_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Validate each request's host and resolve its route, template and login."""
    output_dir = new_scratch_path(spark, "dispatch")
    request_log.dispatch_request_log(spark, root, output_dir)
    dispatched = load_table(spark, output_dir, request_log.DISPATCHED_TABLE)
    quarantined = load_table(spark, output_dir, request_log.HOST_QUARANTINE_TABLE)
    columns = ["request_id", "outcome", "handler", "template", "login_id"]
    return dispatched.select(columns).union(quarantined.select(columns))


REQUEST_DISPATCH_SQL = f"""
SELECT request_id,
    CASE WHEN NOT allowed THEN 'bad_host'
        WHEN {sql.is_routed("path")} THEN 'served' ELSE 'not_found' END AS outcome,
    CASE WHEN allowed THEN {sql.route_field("path", "handler")} END AS handler,
    CASE WHEN allowed THEN {sql.route_field("path", "template")} END AS template,
    login_id
FROM (SELECT *, {sql.is_allowed_host(sql.normalize_host("host"))} AS allowed FROM {sql.with_login()})
"""


def access_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load requests from the access log and return each line's parse status and parsed fields."""
    access_lines = load_table(spark, root, "access_lines")
    output_dir = new_scratch_path(spark, "access-log")
    access_log.load_access_log(access_lines, output_dir)
    return access_log.reconcile_access_lines(access_lines, output_dir).select(
        "line_id",
        "verdict",
        "ts",
        "http_method",
        "path",
        "query_string",
        "status",
        "bytes_sent",
    )


ACCESS_LOG_LOAD_SQL = rf"""
WITH cleaned AS (
    SELECT line_id, rtrim(regexp_replace(raw_line, '\x1b\[[0-9;]*m', '', 'g'), {sql.WHITESPACE}) AS line
    FROM access_lines),
matched AS (
    SELECT line_id, unnest(regexp_extract(line,
        '^\[(\d\d/[A-Z][a-z][a-z]/\d{{4}} \d\d:\d\d:\d\d)\] '
            || '"([A-Z]+) ([^ ]+) HTTP/\d\.\d" (\d{{3}}) (\d{{1,18}}|-)$',
        ['time', 'method', 'target', 'code', 'size']))
    FROM cleaned),
parsed AS (
    SELECT line_id, try_strptime(time, '%d/%b/%Y %H:%M:%S') AS ts, method AS http_method,
        split_part(target, '?', 1) AS path,
        CASE WHEN '?' IN target THEN target[instr(target, '?') + 1:] END AS query_string,
        code::INT AS status, nullif(size, '-')::BIGINT AS bytes_sent
    FROM matched WHERE ts >= TIMESTAMP '0001-01-01')
SELECT line_id,
    CASE WHEN ts IS NOT NULL THEN 'parsed' WHEN line <> '' THEN 'malformed'
        ELSE 'blank' END AS verdict,
    ts, http_method, path, query_string, status, bytes_sent
FROM cleaned LEFT JOIN parsed USING (line_id)
"""
