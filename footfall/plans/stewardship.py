"""Query plans for data governance: account erasure, log export and data quality audits."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.erasure import erase_accounts
from footfall.jobs.export import export_requests
from footfall.jobs.table_audit import audit_tables
from footfall.plans import sql_parts as sql
from footfall.sources.schemas import LINKED_TABLE_KEYS, FOREIGN_KEYS, SCHEMAS
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import load_linked_tables, load_table

# Spark redacts the values of config keys that contain "secret".
EXPORT_KEY_SETTING = "spark.footfall.export.secret"
_EPHEMERAL_KEY = secrets.token_hex()


def account_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erase deleted accounts' rows from stored copies of the tables and return the audit log."""
    return erase_accounts(
        load_linked_tables(spark, root), new_scratch_path(spark, "erasure")
    )


ACCOUNT_ERASURE_SQL = f"""
WITH erased AS (SELECT account_id FROM {sql.LATEST_EDITS} WHERE op = 'delete'),
attempts AS (FROM logins SEMI JOIN erased USING (account_id)),
posts AS (
    FROM (SELECT post_id, min(account_id) AS account_id FROM attempts GROUP BY ALL)
    JOIN form_posts USING (post_id)),
leads AS (
    SELECT request_id, min(account_id) AS account_id
    FROM (SELECT request_id, account_id FROM posts
          UNION ALL
          SELECT request_id, account_id FROM {sql.with_login()} SEMI JOIN erased USING (account_id))
    GROUP BY ALL)
SELECT *, count(*) AS n_rows FROM (
    SELECT 'accounts' AS table_name, account_id AS row_id, account_id
    FROM accounts SEMI JOIN erased USING (account_id)
    UNION ALL SELECT 'account_edits', edit_id, account_id
    FROM account_edits SEMI JOIN erased USING (account_id) WHERE op <> 'delete'
    UNION ALL SELECT 'logins', login_id, account_id FROM attempts
    UNION ALL SELECT 'form_posts', post_id, account_id FROM posts
    UNION ALL SELECT 'requests', request_id, account_id FROM requests JOIN leads USING (request_id))
GROUP BY ALL
"""


def request_log_export(spark: SparkSession, root: str) -> DataFrame:
    """Export a pseudonymized request log, truncating IPs and stripping login fields from URLs.

    The key comes from ``spark.footfall.export.secret``, falling back to a random per-process key.
    """
    key = spark.conf.get(EXPORT_KEY_SETTING, _EPHEMERAL_KEY).encode()
    requests = load_table(spark, root, "requests")
    return export_requests(requests, key, new_scratch_path(spark, "export")).drop("day")


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit the linked tables for duplicates, orphaned foreign keys, missing values and skew."""
    return audit_tables(
        load_linked_tables(spark, root), new_scratch_path(spark, "audit")
    )


def _column_audit_sql(table: str, column: str) -> str:
    parent_table = FOREIGN_KEYS.get((table, column))
    orphan_count = f"count({column}) FILTER ({column} NOT IN (SELECT {column} FROM {parent_table}))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
    (SELECT count(*) FROM {table}) - count(*) AS n_copies, count(*) - count({column}) AS n_null,
    count(*) FILTER (trim({column}::VARCHAR, {sql.WHITESPACE}) = '') AS n_blank,
    count(DISTINCT {column}) AS n_distinct, coalesce(max(n_same), 0) AS n_top,
    {orphan_count if parent_table else "NULL::BIGINT"} AS n_dangling
FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS n_same
      FROM (SELECT DISTINCT * FROM {table}))
"""


TABLE_AUDIT_SQL = "UNION ALL".join(
    _column_audit_sql(table, column_ddl.split()[0])
    for table in LINKED_TABLE_KEYS
    for column_ddl in SCHEMAS[table].split(",")
)
