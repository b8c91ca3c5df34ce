"""Build the login session table and purge expired sessions."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_LIFETIME
from footfall.functions.times import (
    interval_literal,
    timestamp_literal,
    week_start_date,
)
from footfall.operators.asof import get_successful_logins
from footfall.sources import VersionedTable

LOGIN_SESSIONS_TABLE = "login_sessions"

log = logging.getLogger(__name__)


def write_login_sessions(
    logins: DataFrame,
    as_of: datetime,
    output_folder: str,
    lifetime: timedelta = LOGIN_LIFETIME,
) -> None:
    """Write each client's latest successful login at or before ``as_of`` to ``login_sessions``.

    The table is partitioned by expiry week to keep purging cheap.
    """
    expires_at = F.col("latest.ts") + interval_literal(lifetime)
    sessions = (
        get_successful_logins(logins)
        .filter(F.col("ts") <= timestamp_literal(as_of))
        .groupBy("client_id")
        .agg(F.max(F.struct("ts", "login_id", "account_id")).alias("latest"))
        .select(
            "client_id",
            "latest.login_id",
            "latest.account_id",
            expires_at.alias("expires_at"),
            week_start_date(expires_at).alias("expiry_week"),
        )
    )
    table = VersionedTable(
        logins.sparkSession, f"{output_folder}/{LOGIN_SESSIONS_TABLE}", "expiry_week"
    )
    table.replace(sessions)


def purge_login_sessions(
    spark: SparkSession, as_of: datetime, output_folder: str
) -> int:
    """Delete the sessions that expire at or before ``as_of`` and return the number deleted."""
    table = VersionedTable(spark, f"{output_folder}/{LOGIN_SESSIONS_TABLE}")
    weeks = [
        week for week in table.partitions if date.fromisoformat(week) <= as_of.date()
    ]
    candidates = table.read(weeks)
    is_expired = F.col("expires_at") <= timestamp_literal(as_of)
    n_purged = candidates.filter(is_expired).count()
    if n_purged:
        table.restate(candidates.filter(~is_expired), weeks)
    log.info("purged %d sessions that had expired by %s", n_purged, as_of)
    return n_purged
