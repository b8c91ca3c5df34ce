"""Plans for account reports and user table maintenance jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import login_sessions
from footfall.jobs.account_history import write_account_history
from footfall.jobs.users import UserTable
from footfall.plans import sql_parts as sql
from footfall.reports import accounts
from footfall.sources import load_table, load_tables
from footfall.sources.scratch import new_scratch_path

PURGE_TIME = datetime(2025, 11, 9)


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Summarize request activity per account, including dormant accounts."""
    return accounts.summarize_account_activity(
        *load_tables(spark, root, "requests", "logins", "accounts")
    )


ACCOUNT_ACTIVITY_SQL = f"""
SELECT account_id, count(request_id) AS n_requests, count(DISTINCT client_id) AS n_clients,
    count(DISTINCT ts::DATE) AS n_days, max(ts) AS last_seen
FROM accounts LEFT JOIN {sql.with_login()} USING (account_id) GROUP BY account_id
"""


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Find accounts that share an email address and select the one to keep for each address."""
    return accounts.find_duplicate_accounts(load_table(spark, root, "accounts"))


DUPLICATE_ACCOUNTS_SQL = f"""
SELECT account_id, address, count(*) OVER (PARTITION BY address) AS n_accounts,
    first(account_id) OVER (
        PARTITION BY address ORDER BY is_active DESC, last_login DESC NULLS LAST, account_id
    ) AS keeper_id
FROM (SELECT *, {sql.address("email")} AS address FROM accounts)
WHERE address IS NOT NULL QUALIFY n_accounts > 1
"""


def identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group accounts into connected components linked by shared clients."""
    return accounts.identity_groups(load_table(spark, root, "logins"))


IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT client_id, account_id FROM logins
    WHERE succeeded AND client_id IS NOT NULL AND account_id IS NOT NULL),
reach AS (
    SELECT account_id, client_id FROM links
    UNION
    SELECT reach.account_id, onward.client_id
    FROM reach JOIN links USING (client_id)
    JOIN links onward ON onward.account_id = links.account_id)
SELECT reach.account_id, min(links.account_id) AS group_id,
    count(DISTINCT links.account_id) AS n_accounts, count(DISTINCT client_id) AS n_clients
FROM reach JOIN links USING (client_id) GROUP BY reach.account_id
"""


def account_register(spark: SparkSession, root: str) -> DataFrame:
    """Register accounts from valid posts with new email addresses and return the inserted rows."""
    users = _create_user_table(spark, root)
    users.register(*load_tables(spark, root, "form_posts", "common_values"))
    registered = users.accounts().dropna(subset="post_id")
    address = F.col("email").alias("address")
    return registered.select("account_id", address, "post_id", "date_joined")


ACCOUNT_REGISTER_SQL = f"""
WITH unknown AS MATERIALIZED (
    FROM {sql.DECODED_POSTS} posts
    WHERE ts IS NOT NULL AND regexp_full_match(address, '{sql.EMAIL_PATTERN}')
      AND NOT EXISTS (FROM accounts WHERE {sql.address("accounts.email")} = posts.address)),
firsts AS (
    SELECT DISTINCT ON (address) address, post_id, ts FROM unknown
    WHERE length(password) >= 8 AND NOT regexp_full_match(password, '[0-9]+')
      AND NOT {sql.is_common("password")} AND NOT {sql.is_similar_to_any("password", "[address]")}
    ORDER BY ts, post_id)
SELECT (SELECT coalesce(max(account_id), 0) FROM accounts)
        + row_number() OVER (ORDER BY ts, post_id) AS account_id,
    address, post_id, ts AS date_joined
FROM firsts
"""


def account_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into a persisted user table and return the resulting accounts."""
    users = _create_user_table(spark, root)
    users.merge_edits(load_table(spark, root, "account_edits"))
    profile_cols = ["username", "first_name", "last_name", "email"]
    permission_cols = ["is_staff", "is_active"]
    return users.accounts().select(
        "account_id", *profile_cols, *permission_cols, "date_joined", "origin"
    )


ACCOUNT_MERGE_SQL = f"""
SELECT account_id, username, first_name, last_name, email, is_staff, is_active, date_joined,
    'kept' AS origin
FROM accounts ANTI JOIN account_edits USING (account_id)
UNION ALL
SELECT e.account_id, e.username, first_name, last_name, e.email, e.is_staff, e.is_active,
    coalesce(date_joined, (
        SELECT min(edited_at) FROM account_edits
        WHERE account_id = e.account_id AND op <> 'delete')),
    CASE WHEN a.account_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM {sql.LATEST_EDITS} e LEFT JOIN accounts a ON a.account_id = e.account_id WHERE op <> 'delete'
"""


def last_login_update(spark: SparkSession, root: str) -> DataFrame:
    """Update a persisted user table from login events and return each account's last login."""
    return _create_user_table(spark, root).update_last_login(
        load_table(spark, root, "logins")
    )


LAST_LOGIN_UPDATE_SQL = """
SELECT account_id, greatest(a.last_login, latest) AS last_login,
    greatest(a.last_login, latest) IS DISTINCT FROM a.last_login AS changed
FROM accounts a
LEFT JOIN (SELECT account_id, max(ts) AS latest FROM logins WHERE succeeded GROUP BY ALL)
    USING (account_id)
"""


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Build the SCD Type 2 account history, with a validity interval for each version."""
    tables = load_tables(spark, root, "accounts", "account_edits")
    return write_account_history(*tables, new_scratch_path(spark, "history"))


ACCOUNT_HISTORY_SQL = """
WITH states AS (
    SELECT account_id, NULL AS edited_at, NULL AS edit_id,
        struct_pack(username, email, is_staff, is_active) AS state
    FROM accounts
    UNION
    SELECT account_id, edited_at, edit_id,
        CASE WHEN op <> 'delete' THEN struct_pack(username, email, is_staff, is_active) END
    FROM account_edits),
changes AS (
    FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY account_id ORDER BY edited_at NULLS FIRST, edit_id)),
stretches AS (
    SELECT *, count(state) OVER history AS version, lead(edited_at) OVER history AS valid_to
    FROM changes
    WINDOW history AS (PARTITION BY account_id ORDER BY edited_at NULLS FIRST, edit_id))
SELECT account_id, version::INT AS version, edited_at AS valid_from, valid_to, state.*
FROM stretches WHERE state IS NOT NULL
"""


def login_session_expiry(
    spark: SparkSession, root: str, as_of: datetime = PURGE_TIME
) -> DataFrame:
    """Write the login sessions table, purge expired sessions and return the remaining rows."""
    output_dir = new_scratch_path(spark, "login-sessions")
    login_sessions.write_login_sessions(
        load_table(spark, root, "logins"), as_of, output_dir
    )
    login_sessions.purge_login_sessions(spark, as_of, output_dir)
    return load_table(spark, output_dir, login_sessions.LOGIN_SESSIONS_TABLE).drop(
        "expiry_week"
    )


LOGIN_SESSION_EXPIRY_SQL = f"""
FROM (
    SELECT DISTINCT ON (client_id)
        client_id, login_id, account_id, ts + INTERVAL 14 DAY AS expires_at
    FROM logins WHERE succeeded AND client_id IS NOT NULL AND ts <= TIMESTAMP '{PURGE_TIME}'
    ORDER BY ts DESC, login_id DESC)
WHERE expires_at > TIMESTAMP '{PURGE_TIME}'
"""


def _create_user_table(spark: SparkSession, root: str) -> UserTable:
    return UserTable.start_from(
        load_table(spark, root, "accounts"), new_scratch_path(spark, "users")
    )
