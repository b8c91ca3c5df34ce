"""Query plans for the security and abuse detection reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql_parts as sql
from footfall.reports import security
from footfall.sources import load_table, load_tables


def admin_access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check whether an active staff account was logged in for each admin page served."""
    tables = load_tables(spark, root, "requests", "logins", "accounts", "account_edits")
    return security.admin_access_audit(*tables)


ADMIN_ACCESS_AUDIT_SQL = f"""
WITH served AS (FROM {sql.DISTINCT_REQUESTS} WHERE status = 200 AND path LIKE '/admin/%')
SELECT request_id, s.account_id, CASE
    WHEN s.account_id IS NULL THEN 'anonymous'
    WHEN op = 'delete' OR op IS NULL AND a.account_id IS NULL THEN 'no_account'
    WHEN if(op IS NULL, a.is_active, e.is_active) IS NOT TRUE THEN 'inactive'
    WHEN if(op IS NULL, a.is_staff, e.is_staff) IS NOT TRUE THEN 'not_staff'
    ELSE 'allowed' END AS verdict
FROM {sql.with_login("served")} s
LEFT JOIN accounts a ON a.account_id = s.account_id
LEFT JOIN LATERAL (
    FROM account_edits WHERE account_edits.account_id = s.account_id AND edited_at <= s.ts
    ORDER BY edited_at DESC, edit_id DESC LIMIT 1) e ON true
"""


def failed_login_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Find bursts of five or more failed logins per account, flagging those ending in success."""
    return security.failed_login_bursts(load_table(spark, root, "logins"))


FAILED_LOGIN_BURSTS_SQL = """
WITH attempts AS (
    SELECT *,
        (NOT lag(succeeded) OVER w AND ts - lag(ts) OVER w <= INTERVAL 10 MINUTE)
            IS NOT TRUE AS begins,
        (lead(succeeded) OVER w AND lead(ts) OVER w - ts <= INTERVAL 10 MINUTE) IS TRUE AS gets_in
    FROM logins WHERE account_id IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY ts, login_id)),
failures AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY account_id ORDER BY ts, login_id) AS run
    FROM attempts WHERE NOT succeeded)
SELECT account_id, first(login_id ORDER BY ts, login_id) AS first_login_id, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS n_failures, count(DISTINCT client_id) AS n_clients,
    bool_or(gets_in) AS then_succeeded
FROM failures GROUP BY account_id, run HAVING count(*) >= 5
"""


def credential_stuffing(spark: SparkSession, root: str) -> DataFrame:
    """Find IP addresses that tried ten or more distinct email addresses in a day."""
    tables = load_tables(spark, root, "form_posts", "requests", "logins")
    return security.credential_stuffing(*tables)


CREDENTIAL_STUFFING_SQL = f"""
SELECT p.ts::DATE AS day, ip, count(*) AS n_posts, count(DISTINCT address) AS n_addresses,
    count(DISTINCT nullif(password, '')) AS n_passwords,
    count(*) FILTER (post_id IN (SELECT post_id FROM logins WHERE succeeded)) AS n_succeeded
FROM {sql.DECODED_POSTS} p JOIN {sql.DISTINCT_REQUESTS} USING (request_id)
WHERE p.ts IS NOT NULL AND ip IS NOT NULL GROUP BY day, ip HAVING n_addresses >= 10
"""


def leaked_passwords(spark: SparkSession, root: str) -> DataFrame:
    """Find emails exposed with a password in a request URL, and the accounts to reset."""
    return security.leaked_passwords(*load_tables(spark, root, "requests", "accounts"))


LEAKED_PASSWORDS_SQL = f"""
WITH queries AS (SELECT ts, query_string AS body FROM {sql.DISTINCT_REQUESTS}),
owners AS (SELECT {sql.address("email")} AS address, account_id, is_staff FROM accounts),
leaks AS (
    SELECT address, count(*) AS n_requests, max(ts) AS last_leaked
    FROM {sql.decode_posts("queries")} WHERE password <> '' AND address IS NOT NULL GROUP BY ALL)
FROM leaks LEFT JOIN owners USING (address)
"""


def request_rate_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Return each IP's peak one-minute request rate and its count of requests over 20 a minute."""
    return security.request_rate_peaks(load_table(spark, root, "requests"))


REQUEST_RATE_PEAKS_SQL = f"""
SELECT ip, count(*) AS n_requests, max(rate) AS peak_rate,
    first(ts ORDER BY rate DESC, ts) AS peak_ts, count(*) FILTER (rate > 20) AS n_over
FROM (
    SELECT ip, ts, count(*) OVER (
        PARTITION BY ip ORDER BY epoch_us(ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM {sql.DISTINCT_REQUESTS} WHERE ip IS NOT NULL AND ts IS NOT NULL)
GROUP BY ip
"""
