"""CLI commands that run the batch and streaming jobs on input and output directories."""

from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.defaults import LOGIN_LIFETIME, SESSION_GAP
from footfall.functions.times import MINUTE
from footfall.jobs import (
    access_log,
    login_sessions,
    passwords,
    request_log,
    route_report,
)
from footfall.jobs.account_history import write_account_history
from footfall.jobs.asset_check import check_page_assets
from footfall.jobs.erasure import erase_accounts
from footfall.jobs.export import export_requests
from footfall.jobs.form_intake import ingest_posts
from footfall.jobs.session_table import update_sessions
from footfall.jobs.table_audit import audit_tables
from footfall.jobs.users import UserTable
from footfall.models.bots import train_bot_classifier
from footfall.models.linkage import link_accounts
from footfall.models.recommendations import recommend_pages
from footfall.reports.overlap import upsert_audience_sketches
from footfall.sources import VersionedTable, load_table, load_tables
from footfall.sources.schemas import SCHEMAS
from footfall.sources.tables import load_linked_tables
from footfall.streaming import accounts, lockout, logins, posts, requests
from footfall.streaming.inbox import write_end_marker, read_inbox

ARGUMENT_HELP = {
    "tables": "the folder of the site's tables",
    "output": "the folder in which the job keeps its own tables",
    "landed": "the folder of JSON-lines files",
    "inbox": "the folder with a subfolder of arriving Parquet files for each streamed table",
    "table": "the name of a table",
    "batch": "a name for this batch; one that is done already is skipped",
    "as_of": "a time in UTC, such as 2025-11-09T06:00",
    "key_file": "a file on this machine that holds the secret key of the pseudonyms",
    "gap": "the longest pause within a session, such as 30m",
    "login_lifetime": "how long a sign-in holds, such as 14d",
    "every": "keep running and look for new files this often, such as 1m",
    "batch_bytes": "work off a backlog in batches of about this many bytes",
    "lateness": "how far out of time order rows may come, such as 3d; later ones are set aside",
}


def load_requests(spark: SparkSession, landed: str, output: str) -> None:
    """Load JSON Lines request logs into a table partitioned by day and a quarantine table."""
    request_log.load_request_log(spark, landed, output)


def load_access_log(spark: SparkSession, tables: str, output: str) -> None:
    """Parse server access logs into a table partitioned by day and a quarantine table."""
    access_log.load_access_log(load_table(spark, tables, "access_lines"), output)


def dispatch(
    spark: SparkSession,
    tables: str,
    output: str,
    login_lifetime: timedelta = LOGIN_LIFETIME,
) -> None:
    """Enrich each request with its host check result, route, template and login."""
    request_log.dispatch_request_log(spark, tables, output, login_lifetime)


def update_session_table(
    spark: SparkSession,
    tables: str,
    output: str,
    batch: str,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Merge a named batch of requests into the session table."""
    update_sessions(load_table(spark, tables, "requests"), batch, output, gap)


def refresh_route_report(
    spark: SparkSession, tables: str, output: str, batch: str
) -> None:
    """Recompute the stored route report for the days affected by a named batch of requests."""
    input_dfs = load_tables(spark, tables, "requests", "routes")
    route_report.refresh_route_report(*input_dfs, batch, output)


def update_client_sketches(spark: SparkSession, tables: str, output: str) -> None:
    """Merge requests into the stored client sketches per day and handler."""
    route_report.merge_client_sketches(
        *load_tables(spark, tables, "requests", "routes"), output
    )


def take_in_forms(spark: SparkSession, tables: str, output: str) -> None:
    """Validate login form posts and split them into accepted and quarantine tables."""
    ingest_posts(load_table(spark, tables, "form_posts"), output)


def audit_passwords(spark: SparkSession, tables: str, output: str) -> None:
    """Check every submitted password against the password policy."""
    input_dfs = load_tables(spark, tables, "form_posts", "accounts", "common_values")
    passwords.audit_passwords(*input_dfs, output)


def extend_deny_list(spark: SparkSession, tables: str, output: str) -> None:
    """Add widely used passwords to the deny list, and store its Bloom filter."""
    passwords.extend_deny_list(
        *load_tables(spark, tables, "form_posts", "common_values"), output
    )
    deny_list_table = VersionedTable(spark, f"{output}/{passwords.DENY_LIST_TABLE}")
    passwords.write_deny_list_filter(deny_list_table.read(), output)


def merge_accounts(spark: SparkSession, tables: str, output: str) -> None:
    """Merge the change feed into the stored user table."""
    _init_user_table(spark, tables, output).merge_edits(
        load_table(spark, tables, "account_edits")
    )


def register_accounts(spark: SparkSession, tables: str, output: str) -> None:
    """Insert an account into the user table for each new email address with a valid form post."""
    input_dfs = load_tables(spark, tables, "form_posts", "common_values")
    _init_user_table(spark, tables, output).register(*input_dfs)


def update_last_login(spark: SparkSession, tables: str, output: str) -> None:
    """Update the last login times in the stored user table."""
    _init_user_table(spark, tables, output).update_last_login(
        load_table(spark, tables, "logins")
    )


def build_account_history(spark: SparkSession, tables: str, output: str) -> None:
    """Write the full version history of each account."""
    write_account_history(
        *load_tables(spark, tables, "accounts", "account_edits"), output
    )


def store_logins(
    spark: SparkSession,
    tables: str,
    output: str,
    as_of: datetime,
    login_lifetime: timedelta = LOGIN_LIFETIME,
) -> None:
    """Build the login session store as of a UTC timestamp."""
    attempts_df = load_table(spark, tables, "logins")
    login_sessions.write_login_sessions(attempts_df, as_of, output, login_lifetime)


def purge_logins(spark: SparkSession, output: str, as_of: datetime) -> None:
    """Delete stored login sessions that have expired as of a UTC timestamp."""
    login_sessions.purge_login_sessions(spark, as_of, output)


def check_assets(spark: SparkSession, tables: str, output: str) -> None:
    """Report static files that current pages reference but would fail to load."""
    check_page_assets(*load_tables(spark, tables, "site_pages", "static_files"), output)


def train_bots(spark: SparkSession, tables: str, output: str) -> None:
    """Train and save the bot classifier, and score every client."""
    train_bot_classifier(*load_tables(spark, tables, "requests", "bot_labels"), output)


def recommend(spark: SparkSession, tables: str, output: str, as_of: datetime) -> None:
    """Recommend ten unseen pages per client based on page views before a UTC timestamp."""
    recommend_pages(load_table(spark, tables, "requests"), as_of, output)


def link_persons(spark: SparkSession, tables: str, output: str) -> None:
    """Link accounts that likely belong to the same person."""
    link_accounts(load_table(spark, tables, "accounts"), output)


def update_audiences(spark: SparkSession, tables: str, output: str) -> None:
    """Merge requests into the stored audience sketches per handler."""
    upsert_audience_sketches(*load_tables(spark, tables, "requests", "routes"), output)


def erase(
    spark: SparkSession,
    tables: str,
    output: str,
    login_lifetime: timedelta = LOGIN_LIFETIME,
) -> None:
    """Write copies of the linked tables without deleted accounts' rows, and record the erasures."""
    erase_accounts(load_linked_tables(spark, tables), output, login_lifetime)


def export(spark: SparkSession, tables: str, output: str, key_file: str) -> None:
    """Export the request log with clients pseudonymized and login fields removed."""
    key = Path(key_file).read_bytes().strip()
    export_requests(load_table(spark, tables, "requests"), key, output)


def audit(spark: SparkSession, tables: str, output: str) -> None:
    """Audit linked tables for duplicates, missing and dominant values, and dangling references."""
    audit_tables(load_linked_tables(spark, tables), output)


def compact(spark: SparkSession, output: str, table: str) -> None:
    """Compact a table's small appends and print the directories it no longer references."""
    versioned_table = VersionedTable(spark, f"{output}/{table}")
    versioned_table.compact()
    print(*versioned_table.unused_folders(), sep="\n")


def stream_requests(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append incoming requests for allowed hosts, deduplicated and enriched with their handler."""
    lookup_dfs = load_tables(spark, tables, "allowed_hosts", "routes")
    request_stream = _read_inbox_stream(spark, inbox, "requests", batch_bytes)
    return requests.start_request_load(request_stream, *lookup_dfs, output, every)


def stream_hourly_traffic(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain hourly counts per handler from incoming requests."""
    routes_df = load_table(spark, tables, "routes")
    request_stream = _read_inbox_stream(spark, inbox, "requests", batch_bytes)
    return requests.start_hourly_traffic(request_stream, routes_df, output, every)


def stream_sessions(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Sessionize incoming requests and append each session when it closes."""
    return requests.start_sessionization(
        _read_inbox_stream(spark, inbox, "requests", batch_bytes), output, every
    )


def stream_request_logins(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Enrich each incoming request with its client's current login."""
    # Logins are never rate-limited because they must not lag behind the requests they apply to.
    streams = _read_inbox_stream(
        spark, inbox, "requests", batch_bytes
    ), _read_inbox_stream(spark, inbox, "logins", None)
    return logins.start_login_enrichment(*streams, output, every)


def stream_login_alerts(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
    lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Raise an alert when an account has five failed logins within ten minutes."""
    login_stream = _read_inbox_stream(spark, inbox, "logins", batch_bytes)
    return logins.start_failed_login_alerts(
        login_stream, output, every, lateness=lateness
    )


def stream_lockouts(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = 256 << 20,
    lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Lock an account after five failed logins, doubling the lockout duration each time."""
    login_stream = _read_inbox_stream(spark, inbox, "logins", batch_bytes)
    return lockout.start_account_lockout(login_stream, output, every, lateness=lateness)


def stream_forms(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Validate incoming form posts and split them into accepted and quarantine tables."""
    return posts.start_form_validation(
        _read_inbox_stream(spark, inbox, "form_posts", batch_bytes), output, every
    )


def stream_post_outcomes(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
    lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Join incoming form posts to their corresponding login attempts."""
    streams = [
        _read_inbox_stream(spark, inbox, table, batch_bytes)
        for table in ("form_posts", "logins")
    ]
    return posts.start_post_outcomes(*streams, output, every, lateness=lateness)


def stream_accounts(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Merge incoming account edits into the stored user table."""
    edit_stream = _read_inbox_stream(spark, inbox, "account_edits", batch_bytes)
    return accounts.start_account_merge(
        edit_stream, load_table(spark, tables, "accounts"), output, every
    )


def end_input(spark: SparkSession, inbox: str, table: str) -> None:
    """Signal the end of input for a table so that pending windows are finalized."""
    input_dir = f"{inbox}/{table}"
    if table == "requests":
        requests_df = spark.read.schema(SCHEMAS[table]).parquet(
            input_dir, recursiveFileLookup=True
        )
        requests.flush_sessions(requests_df, input_dir)
    else:
        write_end_marker(spark, input_dir)


def _init_user_table(spark: SparkSession, tables: str, output: str) -> UserTable:
    users = UserTable(spark, output)
    if users.table.exists:
        return users
    return UserTable.start_from(load_table(spark, tables, "accounts"), output)


def _read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, batch_bytes: int | None
) -> DataFrame:
    return read_inbox(spark, f"{inbox}/{table}", table, batch_bytes)


COMMANDS = (
    load_requests,
    load_access_log,
    dispatch,
    update_session_table,
    refresh_route_report,
    update_client_sketches,
    take_in_forms,
    audit_passwords,
    extend_deny_list,
    merge_accounts,
    register_accounts,
    update_last_login,
    build_account_history,
    store_logins,
    purge_logins,
    check_assets,
    train_bots,
    recommend,
    link_persons,
    update_audiences,
    erase,
    export,
    audit,
    compact,
    stream_requests,
    stream_hourly_traffic,
    stream_sessions,
    stream_request_logins,
    stream_login_alerts,
    stream_lockouts,
    stream_forms,
    stream_post_outcomes,
    stream_accounts,
    end_input,
)
