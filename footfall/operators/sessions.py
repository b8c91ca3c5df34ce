"""Sessionize each client's events by inactivity gap.

Time is bucketed into slots the length of the gap. Events in the same slot always share a session,
so a regular aggregation first reduces them to one span. Only the spans are then sorted, and with a
30-minute gap a client has at most 48 of them per day, regardless of event volume.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import SESSION_GAP
from footfall.functions.times import (
    format_duration,
    from_instant,
    interval_literal,
    time_bucket_index,
    to_instant,
)
from footfall.operators.copies import deduplicate_requests


def sessionize(
    df: DataFrame,
    key: str = "client_id",
    ts: str = "ts",
    gap: timedelta = SESSION_GAP,
    watermark: timedelta | None = None,
) -> DataFrame:
    """Return one row per session of a batch or stream, with ``session_start`` and ``n_events``.

    ``session_end`` is the last event time plus ``gap``. Events exactly ``gap`` apart share a
    session, and events with a null key or timestamp are dropped. A stream requires a ``watermark``,
    the maximum allowed lateness; in append mode a session is emitted once the watermark reaches
    its end.
    """
    events = df.dropna(subset=[key, ts])
    if not df.isStreaming:
        return merge_spans(aggregate_slot_spans(events, key, ts, gap), key)
    if watermark is None:
        raise ValueError("sessions on a stream need a watermark")
    event_times = events.select(key, to_instant(F.col(ts)).alias(ts))
    return sessionize_watermarked(
        event_times.withWatermark(ts, format_duration(watermark)), key, ts, gap
    )


def sessionize_requests(
    requests: DataFrame,
    minima: Mapping[str, Column] | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Deduplicate and sessionize a raw request log.

    Each entry of ``minima`` adds a column with the minimum of an expression over the session's
    requests; see :func:`request_order_struct`.
    """
    minima = minima or {}
    value_columns = [value.alias(name) for name, value in minima.items()]
    events = deduplicate_requests(
        filter_trackable_requests(requests), "client_id", "ts", *value_columns
    )
    spans = aggregate_slot_spans(events, "client_id", "ts", gap, minima=list(minima))
    return merge_spans(spans, "client_id", minima=list(minima))


def filter_trackable_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests that can be sessionized: those with non-null ``client_id`` and ``ts``."""
    return requests.filter(F.col("client_id").isNotNull() & F.col("ts").isNotNull())


def request_order_struct(*fields: str | Column) -> Column:
    """Wrap ``fields`` in a struct whose minimum is the first request and maximum is the last."""
    return F.struct("ts", "request_id", *fields)


def aggregate_slot_spans(
    events: DataFrame,
    key: str,
    ts: str,
    gap: timedelta,
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one span (a partial session) per key and time slot."""
    return (
        events.groupBy(key, time_bucket_index(F.col(ts), gap).alias("_slot"))
        .agg(
            F.min(ts).alias("session_start"),
            (F.max(ts) + interval_literal(gap)).alias("session_end"),
            F.count("*").alias("n_events"),
            *_min_max_aggregates(minima, maxima),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, minima: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's adjacent or overlapping spans or sessions into complete sessions."""
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("session_start") > max_previous_end, F.lit(True))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_begins", is_new_session)
        .withColumn("_session", F.count_if("_begins").over(cumulative_window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            *_min_max_aggregates(minima, maxima),
        )
        .drop("_session")
    )


def sessionize_watermarked(
    events: DataFrame, key: str, event_time_col: str, gap: timedelta
) -> DataFrame:
    """Like :func:`sessionize`, for a stream that already has a watermark on ``event_time_col``."""
    return (
        events.groupBy(key, F.session_window(event_time_col, format_duration(gap)))
        .agg(F.count("*").alias("n_events"))
        .select(
            key,
            from_instant(F.col("session_window.start")).alias("session_start"),
            from_instant(F.col("session_window.end")).alias("session_end"),
            "n_events",
        )
    )


def _min_max_aggregates(minima: Sequence[str], maxima: Sequence[str]) -> list[Column]:
    return [F.min(name).alias(name) for name in minima] + [
        F.max(n).alias(n) for n in maxima
    ]
