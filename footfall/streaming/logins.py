"""Streaming jobs for login events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.defaults import LOGIN_LIFETIME
from footfall.functions.times import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    day_of,
    format_duration,
    epoch_micros,
    from_instant,
    interval_literal,
    time_bucket_index,
    time_bucket_start,
)
from footfall.operators.asof import attach_login, get_successful_logins
from footfall.operators.copies import deduplicate_requests
from footfall.operators.joins import lookup_join
from footfall.sources import VersionedTable
from footfall.sources.pruning import build_key_range_filter
from footfall.sources.scratch import cached
from footfall.streaming.inbox import is_end_marker, start, with_event_time
from footfall.streaming.late_rows import LateRowSource, start_stream_with_late_rows

ALERTS_TABLE = "failed_login_alerts"
LATE_FAILURES_TABLE = "late_failures"
REQUEST_LOGINS_TABLE = "request_logins"
CURRENT_LOGINS_TABLE = "current_logins"

_SLIDE_DURATION = 5 * MINUTE


def start_failed_login_alerts(
    logins: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    min_failures: int = 5,
    lateness: timedelta = MINUTE,
) -> StreamingQuery:
    """Append a row to ``failed_login_alerts`` per account and window reaching ``min_failures``.

    Windows are ten minutes long and slide every five minutes. A window is emitted once logins
    ``lateness`` past its end have arrived, or when the inbox is closed. A failure that arrives
    after one of its windows was finalized is excluded from that window and appended to
    ``late_failures``.
    """
    # Map successes to null instead of filtering them out, so they still advance the watermark.
    failed_at = F.when(~F.col("succeeded"), F.col("ts"))
    attempts = logins.filter(
        F.expr("ts IS NOT NULL AND account_id IS NOT NULL") | is_end_marker()
    )
    alerts = (
        with_event_time(attempts, "at", lateness)
        .groupBy(
            "account_id",
            F.window(
                "at",
                format_duration(2 * _SLIDE_DURATION),
                format_duration(_SLIDE_DURATION),
            ),
        )
        .agg(
            F.count(failed_at).alias("n_failures"),
            F.max(failed_at).alias("last_failure"),
        )
        .filter(F.col("n_failures") >= min_failures)
        .select(
            "account_id",
            from_instant(F.col("window.start")).alias("window_start"),
            "n_failures",
            "last_failure",
        )
    )
    first_window_end = time_bucket_start(
        time_bucket_index(F.col("ts"), _SLIDE_DURATION) + 1, _SLIDE_DURATION
    )
    late_source = LateRowSource(
        LATE_FAILURES_TABLE, attempts.filter("NOT succeeded"), first_window_end
    )
    return start_stream_with_late_rows(
        alerts, [late_source], output_dir, ALERTS_TABLE, trigger_interval
    )


def start_login_enrichment(
    requests: DataFrame,
    logins: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    lifetime: timedelta = LOGIN_LIFETIME,
) -> StreamingQuery:
    """Append deduplicated requests to ``request_logins``, enriched with the client's active login.

    Assumes that request batches arrive in event-time order and that a login arrives no later than
    the requests it applies to. Logins may arrive early, and order within a batch doesn't matter.
    """
    request_events = requests.filter(~is_end_marker()).select(
        "request_id", "client_id", "ts"
    )
    events = request_events.unionByName(
        get_successful_logins(logins), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_login = F.col("login_id").isNotNull()
            new_logins = batch.filter(is_login).drop("request_id")
            enrich_batch_with_logins(
                batch.filter(~is_login), new_logins, batch_id, output_dir, lifetime
            )

    return start(
        events.writeStream.foreachBatch(process_batch),
        output_dir,
        REQUEST_LOGINS_TABLE,
        trigger_interval,
    )


def enrich_batch_with_logins(
    requests: DataFrame,
    new_logins: DataFrame,
    batch_id: int,
    output_dir: str,
    lifetime: timedelta,
) -> None:
    """Process one micro-batch for :func:`start_login_enrichment`.

    Logins are stored in the ``current_logins`` table rather than in per-client streaming state, so
    a client that dominates a batch is still spread across many tasks. Requests are written before
    logins are evicted, which makes it safe to replay a batch after a failure at any point.
    """
    spark = requests.sparkSession
    logins_table = VersionedTable(spark, f"{output_dir}/{CURRENT_LOGINS_TABLE}", "day")
    logins_table.sort_by = "client_id"
    logins = new_logins
    if logins_table.exists:
        clients = requests.select("client_id").distinct()
        candidate_logins = (
            logins_table.read()
            .filter(build_key_range_filter(requests, "client_id"))
            .drop("day")
        )
        logins = new_logins.unionByName(
            lookup_join(candidate_logins, clients, "client_id", "left_semi")
        )

    day = day_of(F.col("ts"))
    enriched = attach_login(
        deduplicate_requests(requests, "client_id", "ts"), logins, ttl=lifetime
    )
    output_table = VersionedTable(spark, f"{output_dir}/{REQUEST_LOGINS_TABLE}", "day")
    output_table.append_new(enriched.withColumn("day", day), ["request_id"])
    if batch_id > logins_table.notes.get("last_batch", -1):
        _update_logins(logins_table, new_logins, requests, batch_id, lifetime)


def _update_logins(
    logins_table: VersionedTable,
    new_logins: DataFrame,
    requests: DataFrame,
    batch_id: int,
    lifetime: timedelta,
) -> None:
    """Append ``new_logins`` and evict logins that no future request can match.

    The cutoff is the earlier of this batch's minimum request time and the previous batch's maximum,
    so bad timestamps in a single batch cannot cause early eviction. Day partitions whose logins had
    all expired by the cutoff are dropped. Whenever the table doubles in size, it is also compacted
    to each client's latest login as of the cutoff plus any later ones. Its size therefore scales
    with the number of clients rather than the number of logins.
    """
    day = day_of(F.col("ts"))
    ts_micros = epoch_micros(F.col("ts"))
    min_ts, max_ts = requests.agg(F.min(ts_micros), F.max(ts_micros)).first()
    prev_max_ts = logins_table.notes.get("asked_until")
    size = logins_table.size(logins_table.partitions)
    metadata = {
        "last_batch": batch_id,
        "asked_until": prev_max_ts if max_ts is None else max_ts,
        "thinned_size": min(logins_table.notes.get("thinned_size") or size, size),
    }
    if min_ts is None or prev_max_ts is None:
        return logins_table.append(new_logins.withColumn("day", day), metadata)

    cutoff = min(min_ts, prev_max_ts)
    first_retained_day = (EPOCH + cutoff * MICROSECOND - lifetime).date().isoformat()
    expired_partitions = [
        name for name in logins_table.partitions if name < first_retained_day
    ]
    if expired_partitions:
        logins_table.restate(logins_table.read([]), expired_partitions)
    if size < 2 * metadata["thinned_size"]:
        return logins_table.append(new_logins.withColumn("day", day), metadata)

    logins = new_logins.unionByName(logins_table.read().drop("day"))
    latest_login = F.max(F.struct("ts", "login_id", "account_id")).alias("last")
    latest_at_cutoff = (
        logins.filter(ts_micros <= cutoff).groupBy("client_id").agg(latest_login)
    )
    compacted = logins.filter(ts_micros > cutoff).unionByName(
        latest_at_cutoff.select("client_id", "last.*")
    )
    logins_table.replace(
        compacted.withColumn("day", day), metadata | {"thinned_size": None}
    )
