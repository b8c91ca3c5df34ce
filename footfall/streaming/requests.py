"""Streaming jobs for request logs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.defaults import SESSION_GAP
from footfall.functions.aggregates import total_bytes
from footfall.functions.responses import is_server_error
from footfall.functions.times import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    from_instant,
    hour_start,
    interval_literal,
    week_start_date,
)
from footfall.operators.copies import deduplicate_requests
from footfall.operators.hosts import AllowList
from footfall.operators.routing import Router, with_handler
from footfall.operators.sessions import (
    filter_trackable_requests,
    sessionize_watermarked,
)
from footfall.session import ROCKSDB_STATE_SETTINGS, session_settings
from footfall.sources import VersionedTable
from footfall.sources.scratch import cached
from footfall.streaming.copies import deduplicate_on_arrival, deduplicate_on_watermark
from footfall.streaming.inbox import (
    write_end_marker,
    is_end_marker,
    start,
    start_append_stream,
    with_event_time,
)

ROUTED_REQUESTS_TABLE = "routed_requests"
HOURLY_TRAFFIC_TABLE = "hourly_traffic"
SESSIONS_TABLE = "closed_sessions"
UNTIMELY_REQUESTS_TABLE = "untimely_requests"

_WATERMARK_STEP = timedelta(milliseconds=1)
_HOURLY_SUM_COLUMNS = ("n_requests", "n_server_errors", "total_bytes")


def start_request_load(
    requests: DataFrame,
    allowed_hosts: DataFrame,
    routes: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Append deduplicated requests for allowed hosts to ``routed_requests``, with their handlers.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
    Instead, each batch is deduplicated against the target table, reading only the stored IDs near
    its own. Hosts and routes are read once, when the stream starts.
    """
    allow_list = AllowList(allowed_hosts)
    router = Router(routes)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        routed = router.with_handler(allow_list.check(batch).filter("host_allowed"))
        host = F.col("host_name").alias("host")
        deduplicated = deduplicate_requests(routed, "ts", "client_id", host, "handler")
        table = VersionedTable(
            batch.sparkSession, f"{output_dir}/{ROUTED_REQUESTS_TABLE}", "day"
        )
        table.append_new(
            deduplicated.withColumn("day", day_of(F.col("ts"))), ["request_id"]
        )

    return start(
        requests.writeStream.foreachBatch(process_batch),
        output_dir,
        ROUTED_REQUESTS_TABLE,
        trigger_interval,
    )


def start_hourly_traffic(
    requests: DataFrame,
    routes: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    max_lag: timedelta = 4 * DAY,
    max_lead: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain request, server error and byte totals per hour and handler in ``hourly_traffic``.

    Rows arrive in ``logged_at`` order. Those whose ``ts`` is more than ``max_lag`` behind it or
    ``max_lead`` ahead of it are dropped. This bounds lateness, so deduplication state can expire.
    That state is still large on a busy site, so it is stored in RocksDB and excludes request paths.
    """
    timely_requests = requests.filter(is_timely(max_lag, max_lead))
    routed = with_event_time(
        with_handler(timely_requests, routes), "at", max_lag + max_lead + SECOND
    )
    routed = routed.select("request_id", "at", "handler", "status", "bytes_sent")
    deduplicated = deduplicate_on_arrival(routed, "request_id", "at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_with_ts = batch.withColumn("ts", from_instant(F.col("at")))
        merge_hourly_counts(batch_with_ts, batch_id, output_dir)

    writer = deduplicated.writeStream.outputMode("update").foreachBatch(process_batch)
    with session_settings(requests.sparkSession, ROCKSDB_STATE_SETTINGS):
        return start(writer, output_dir, HOURLY_TRAFFIC_TABLE, trigger_interval)


def merge_hourly_counts(routed: DataFrame, batch_id: int, output_dir: str) -> None:
    """Merge a batch into the hourly totals, recording its ID so that replays are idempotent."""
    table = VersionedTable(
        routed.sparkSession, f"{output_dir}/{HOURLY_TRAFFIC_TABLE}", "week"
    )
    time_keys = {
        "hour_start": hour_start(F.col("ts")),
        "week": week_start_date(F.col("ts")),
    }
    counts = (
        routed.withColumns(time_keys)
        .groupBy(*time_keys, "handler")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_server_error(F.col("status"))).alias("n_server_errors"),
            total_bytes(),
        )
    )
    with cached(counts):
        # A replayed batch must still be evaluated, or the stream won't commit its state.
        affected_weeks = table.partitions_of(counts)
        if table.exists and (
            not affected_weeks or batch_id <= table.notes["last_batch"]
        ):
            return
        combined = (
            counts.unionByName(table.read(affected_weeks)) if table.exists else counts
        )
        totals = combined.groupBy(*time_keys, "handler").agg(
            *[F.sum(c).alias(c) for c in _HOURLY_SUM_COLUMNS]
        )
        table.restate(totals, affected_weeks, {"last_batch": batch_id})


def start_sessionization(
    requests: DataFrame,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
    max_lag: timedelta = HOUR,
) -> list[StreamingQuery]:
    """Append each session to ``closed_sessions`` once the ``max_lag`` watermark has passed it.

    Rows arrive in ``logged_at`` order. Those whose ``ts`` is ahead of ``logged_at``, or more than
    ``max_lag`` behind it, go to ``untimely_requests`` and never advance the watermark, so one bad
    timestamp cannot close sessions early. A row that lags by exactly ``max_lag`` is valid, but
    Spark drops rows at the watermark. The watermark is therefore delayed by an extra millisecond,
    which the end marker from :func:`flush_sessions` makes up for.
    """
    timely = is_timely(max_lag, max_lead=timedelta(0))
    end_marker_ts = F.col("logged_at") + interval_literal(_WATERMARK_STEP)
    events = requests.filter((timely & F.isnotnull("client_id")) | is_end_marker())
    events = events.withColumn(
        "ts", F.when(is_end_marker(), end_marker_ts).otherwise(F.col("ts"))
    )
    events = with_event_time(events, "at", max_lag + _WATERMARK_STEP)
    events = deduplicate_on_watermark(events.select("request_id", "client_id", "at"))
    sessions = sessionize_watermarked(events, "client_id", "at", gap)
    untimely_requests = requests.filter(~timely & ~is_end_marker())
    return [
        start_append_stream(sessions, output_dir, SESSIONS_TABLE, trigger_interval),
        start_append_stream(
            untimely_requests, output_dir, UNTIMELY_REQUESTS_TABLE, trigger_interval
        ),
    ]


def flush_sessions(
    delivered_requests: DataFrame, inbox_dir: str, max_lag: timedelta = HOUR
) -> None:
    """Write an end marker to signal the end of input to :func:`start_sessionization`.

    The marker's ``logged_at`` is the time of the latest timely event in ``delivered_requests``.
    """
    events = filter_trackable_requests(delivered_requests).filter(
        is_timely(max_lag, max_lead=timedelta(0))
    )
    write_end_marker(
        delivered_requests.sparkSession,
        inbox_dir,
        events.agg(F.max("ts").alias("logged_at")),
    )


def is_timely(max_lag: timedelta, max_lead: timedelta) -> Column:
    """Return whether ``ts`` is between ``logged_at - max_lag`` and ``logged_at + max_lead``."""
    logged_at = F.col("logged_at")
    return F.col("ts").between(
        logged_at - interval_literal(max_lag), logged_at + interval_literal(max_lead)
    )
