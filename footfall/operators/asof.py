"""As-of (point-in-time) joins."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_LIFETIME
from footfall.functions.times import interval_literal
from footfall.operators.ordering import RangePartitionedOrder


def asof_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    lifetime: timedelta | None = None,
) -> DataFrame:
    """Left join each row of ``df`` to the latest ``history`` row for its key as of its timestamp.

    A history row is valid from its ``ts`` (inclusive) and, if ``lifetime`` is set, until
    ``ts + lifetime`` (exclusive). Timestamp ties go to the larger integer ``tiebreak``. Null keys
    and timestamps never match. Unmatched rows get nulls in the added columns.

    The tables are unioned and sorted, and the last history row is forward-filled, so the cost
    scales with the sum of their sizes rather than the product, even for a hot key. Partitions are
    best balanced when the first column of ``df`` is its id.
    """
    value_cols = [name for name in history.columns if name not in (key, ts)]
    if conflicting_cols := set(value_cols) & set(df.columns):
        raise ValueError(f"both tables have the columns {sorted(conflicting_cols)}")

    right_df = history.dropna(subset=[key, ts]).select(
        key,
        ts,
        F.lit(False).alias("_asks"),
        F.col(tiebreak).cast("long").alias("_tie"),
        F.struct(ts, *value_cols).alias("_fact"),
    )
    # Hash the first column to spread rows with the same key and timestamp, including null ones.
    left_df = df.withColumns({"_asks": F.lit(True), "_tie": F.xxhash64(df.columns[0])})
    timeline = left_df.unionByName(right_df, allowMissingColumns=True)

    order = RangePartitionedOrder(timeline, [key], [ts, "_asks", "_tie"])
    filled = order.latest(timeline, "_fact", F.col("_fact")).filter("_asks")
    matched_row = F.col("_fact")
    if lifetime is not None:
        matched_row = F.when(
            F.col(ts) < matched_row[ts] + interval_literal(lifetime), matched_row
        )
    return filled.select(
        *df.columns, *[matched_row[name].alias(name) for name in value_cols]
    )


def attach_login(
    df: DataFrame,
    logins: DataFrame,
    key: str = "client_id",
    ts: str = "ts",
    login_id: str = "login_id",
    ttl: timedelta = LOGIN_LIFETIME,
) -> DataFrame:
    """Join each row to its client's latest login with ``login.ts <= ts < login.ts + ttl``.

    ``logins`` must contain only successful logins; see :func:`get_successful_logins`.
    """
    return asof_join(df, logins, key, ts, tiebreak=login_id, lifetime=ttl)


def get_successful_logins(logins: DataFrame) -> DataFrame:
    """Return ``client_id``, ``ts``, ``login_id`` and ``account_id`` of successful logins."""
    successful = logins.filter("succeeded").dropna(subset=["client_id", "ts"])
    return successful.select("client_id", "ts", "login_id", "account_id")
