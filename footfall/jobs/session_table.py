"""Incrementally maintain the session table from log batches, including late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.defaults import SESSION_GAP
from footfall.functions.times import day_of, interval_literal
from footfall.jobs.batches import (
    get_committed_batches,
    build_commit_metadata,
    append_to_ledger,
)
from footfall.operators.copies import deduplicate_requests
from footfall.operators.sessions import (
    request_order_struct,
    merge_spans,
    aggregate_slot_spans,
    filter_trackable_requests,
)
from footfall.sources import VersionedTable, load_table

SESSIONS_TABLE = "sessions"
LEDGER_TABLE = "session_requests"

# Each session stores its first and last request to break ties when a later batch is merged.
_ENTRY_EXIT_AGGREGATES = {"minima": ["entry"], "maxima": ["exit"]}


def update_sessions(
    requests: DataFrame, batch_id: str, output_folder: str, gap: timedelta = SESSION_GAP
) -> None:
    """Merge the requests of batch ``batch_id`` into the ``sessions`` table.

    New requests can extend, move or merge stored sessions. The table is partitioned by session end
    day, and only partitions the batch can affect are rewritten. Committed batches are skipped, so
    all batches can safely be replayed after a failure.
    """
    spark = requests.sparkSession
    sessions_table = VersionedTable(
        spark, f"{output_folder}/{SESSIONS_TABLE}", "end_day"
    )
    if sessions_table.notes.get("gap", str(gap)) != str(gap):
        raise ValueError(
            f"the stored sessions were built with a gap of {sessions_table.notes['gap']}"
        )
    if batch_id in get_committed_batches(sessions_table):
        return

    ledger = VersionedTable(spark, f"{output_folder}/{LEDGER_TABLE}", "day")
    day = day_of(F.col("ts")).alias("day")
    events = deduplicate_requests(
        filter_trackable_requests(requests), "client_id", "ts", "path", day
    )
    days = append_to_ledger(ledger, events, batch_id)
    new_events = ledger.read(days).filter(F.col("batch") == batch_id)
    new_events = new_events.withColumns(
        {"entry": request_order_struct("path"), "exit": request_order_struct("path")}
    )
    spans = aggregate_slot_spans(
        new_events, "client_id", "ts", gap, **_ENTRY_EXIT_AGGREGATES
    )

    affected_partitions = _find_affected_partitions(sessions_table, days, gap)
    if affected_partitions:
        spans = spans.unionByName(
            sessions_table.read(affected_partitions).drop("end_day")
        )
    merged = merge_spans(spans, "client_id", **_ENTRY_EXIT_AGGREGATES)
    merged = merged.withColumn("end_day", day_of(F.col("session_end")))
    sessions_table.restate(
        merged,
        affected_partitions,
        {**build_commit_metadata(sessions_table, batch_id), "gap": str(gap)},
    )


def read_stored_sessions(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the stored sessions with their entry and exit paths."""
    return load_table(spark, output_folder, SESSIONS_TABLE).select(
        "client_id",
        "session_start",
        "session_end",
        "n_events",
        F.col("entry.path").alias("entry_path"),
        F.col("exit.path").alias("exit_path"),
    )


def _find_affected_partitions(
    sessions_table: VersionedTable, days: list[str], gap: timedelta
) -> list[str]:
    """Return the partitions with a session that a request on one of ``days`` could merge into."""
    candidate_partitions = [
        end_day
        for end_day in sessions_table.partitions
        if days and end_day >= min(days)
    ]
    if not candidate_partitions:
        return []
    first_day = day_of(F.col("session_start") - interval_literal(gap))
    overlaps_batch = F.exists(
        F.lit(days).cast("array<date>"),
        lambda day: day.between(first_day, F.col("end_day")),
    )
    return sessions_table.partitions_of(
        sessions_table.read(candidate_partitions).filter(overlaps_batch)
    )
