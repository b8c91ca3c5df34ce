"""Stateful streaming account lockout based on login attempts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from footfall.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    day_of,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from footfall.sources import VersionedTable
from footfall.streaming.inbox import with_event_time
from footfall.streaming.late_rows import LateRowSource, start_stream_with_late_rows
from footfall.streaming.lock_rules import (
    CHANGE_SCHEMA,
    STATE_SCHEMA,
    LockoutPolicy,
    LockTracker,
)

LOCKS_TABLE = "account_locks"
LATE_ATTEMPTS_TABLE = "late_attempts"

# A Python call costs far more than updating one account, so 256 consecutive IDs share a group key.
_GROUP_BITS = 8

# Watermarks start in 1970 and pandas timestamps end in 2262, so the event time used for state
# timeouts is clamped to fit that range. The lockout rules still use the original timestamps.
_MIN_EVENT_TIME_MICROS = DAY // MICROSECOND
_MAX_EVENT_TIME = datetime(2200, 1, 1)


def start_account_lockout(
    logins: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    policy: LockoutPolicy | None = None,
    lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Maintain ``account_locks`` with one row per lock and its running count of blocked attempts.

    Attempts may arrive in any order within a batch, and up to ``lateness`` out of order across
    batches. A later attempt still counts, effective from the account's finalized time, unless the
    watermark has passed it, in which case it is appended to ``late_attempts``. Per-account state
    holds a few numeric fields and the attempts from the last ``lateness``, and is evicted once it
    can no longer affect the result.

    The rules are sequential, so a single task sorts all of an account's attempts in a batch, using
    24 bytes per attempt. Limit the batch size when processing a large backlog.
    """
    if lateness < timedelta(milliseconds=1):
        raise ValueError(
            "lateness must be at least a millisecond, the step of a watermark"
        )
    tracker = LockTracker(policy or LockoutPolicy(), lateness, _MIN_EVENT_TIME_MICROS)
    attempts = logins.dropna(subset=["account_id", "ts"])
    clamped_ts = F.least(
        F.greatest("ts", from_epoch_micros(F.lit(_MIN_EVENT_TIME_MICROS))),
        timestamp_literal(_MAX_EVENT_TIME),
    )
    encoded_attempts = attempts.select(
        F.shiftright("account_id", _GROUP_BITS).alias("group"),
        "account_id",
        epoch_micros(F.col("ts")).alias("at"),
        "login_id",
        F.col("succeeded").cast("long"),
        clamped_ts.alias("ts"),
    )
    changes = (
        with_event_time(encoded_attempts, "clock", lateness)
        .drop("ts")
        .groupBy("group")
        .applyInPandasWithState(
            tracker.step,
            CHANGE_SCHEMA,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    late_source = LateRowSource(LATE_ATTEMPTS_TABLE, attempts, clamped_ts)
    return start_stream_with_late_rows(
        changes,
        [late_source],
        output_dir,
        LOCKS_TABLE,
        trigger_interval,
        write=_upsert_locks,
    )


def _upsert_locks(locks: VersionedTable, changes: DataFrame, batch_id: int) -> None:
    """Apply lock changes by overwriting the affected partitions, keyed by lock start date."""
    if batch_id <= locks.notes.get("last_batch", -1):
        return
    timestamp_cols = {
        name: from_epoch_micros(F.col(name)) for name in ("locked_at", "locked_until")
    }
    changes = changes.withColumns(timestamp_cols).select(
        "login_id",
        "account_id",
        F.col("level").cast("int"),
        *timestamp_cols,
        "n_blocked",
        "n_blocked_successes",
        day_of(F.col("locked_at")).alias("day"),
        "withdrawn",
    )
    locks.partition_by = "day"
    affected_days = locks.partitions_of(changes)
    rows = changes.where("NOT withdrawn").drop("withdrawn")
    if locks.exists:
        rows = rows.unionByName(
            locks.read(affected_days).join(changes, "login_id", "left_anti")
        )
    locks.restate(rows, affected_days, {"last_batch": batch_id})
