"""Plans for reports on client activity over time."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql_parts as sql
from footfall.plans.requests import TO_UTC_SQL
from footfall.reports import audience, clocks
from footfall.sources import load_table


def active_clients(spark: SparkSession, root: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active client counts for each day of the log."""
    return audience.active_clients(load_table(spark, root, "requests"))


ACTIVE_CLIENTS_SQL = """
WITH seen AS (
    SELECT DISTINCT client_id, ts::DATE AS seen_on,
        min(ts::DATE) OVER (PARTITION BY client_id) AS since
    FROM requests WHERE client_id IS NOT NULL AND ts IS NOT NULL),
days AS (
    SELECT unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS day
    FROM seen)
SELECT day, count(DISTINCT client_id) FILTER (seen_on = day) AS n_day,
    count(DISTINCT client_id) FILTER (seen_on > day - 7) AS n_7_days,
    count(DISTINCT client_id) AS n_28_days,
    count(DISTINCT client_id) FILTER (since = day) AS n_new
FROM days LEFT JOIN seen ON seen_on BETWEEN day - 27 AND day GROUP BY day
"""


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Compute weekly retention rates for client cohorts defined by first-seen week."""
    return audience.weekly_retention(load_table(spark, root, "requests"))


WEEKLY_RETENTION_SQL = """
WITH weeks AS (
    SELECT DISTINCT client_id, date_trunc('week', ts)::DATE AS week
    FROM requests WHERE client_id IS NOT NULL AND ts IS NOT NULL),
cohorts AS (
    SELECT client_id, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY client_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS n_active,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (client_id) GROUP BY cohort_week, week, cohort_size
"""


def client_sample(spark: SparkSession, root: str) -> DataFrame:
    """Return all requests for a deterministic 10% sample of clients."""
    return audience.sample_by_client(load_table(spark, root, "requests"))


def client_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Find clients whose clock skew from the server consistently exceeds five minutes."""
    return clocks.client_clock_skew(load_table(spark, root, "requests"))


CLIENT_CLOCK_SKEW_SQL = f"""
WITH converted AS (SELECT DISTINCT request_id, ts_utc FROM ({TO_UTC_SQL})),
skews AS (
    SELECT client_id, epoch_us(ts_utc) - epoch_us(ts) AS skew
    FROM {sql.DISTINCT_REQUESTS} JOIN converted USING (request_id))
SELECT client_id, count(*) AS n_requests, count(*) FILTER (abs(skew) > 300_000_000) AS n_far,
    min(skew) AS min_skew_us, list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_us,
    max(skew) AS max_skew_us
FROM skews WHERE client_id IS NOT NULL AND skew IS NOT NULL
GROUP BY client_id HAVING n_requests >= 3 AND 10 * n_far >= 9 * n_requests
"""
