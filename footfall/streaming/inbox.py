"""Helpers for reading file streams and starting streaming queries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import format_duration, timestamp_literal, to_instant
from footfall.session import session_settings
from footfall.sources import VersionedTable
from footfall.sources.schemas import SCHEMAS

END_OF_INPUT = datetime(9000, 1, 1)

# Makes each task merge its own events into sessions before the shuffle by client.
_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def read_inbox(
    spark: SparkSession, path: str, table: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``path``, using the schema of ``table``.

    With ``max_bytes_per_trigger``, a backlog is processed in batches of about that size, oldest
    files first.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def write_end_marker(
    spark: SparkSession, path: str, summary: DataFrame | None = None
) -> None:
    """Write an end-of-input marker to signal that no more files will arrive in ``path``.

    A watermark only advances when later rows arrive, so the last windows of a finite input would
    stay open. The marker row has a far-future timestamp, plus the columns of the single-row
    ``summary`` if given. Rows that arrive after it count as late.
    """
    marker_df = (
        spark.range(0, 1, numPartitions=1).drop("id") if summary is None else summary
    )
    marker_df.withColumn("ts", timestamp_literal(END_OF_INPUT)).write.mode(
        "append"
    ).parquet(path)


def is_end_marker() -> Column:
    """Return a condition matching the marker row written by :func:`write_end_marker`."""
    return F.col("ts").eqNullSafe(timestamp_literal(END_OF_INPUT))


def with_event_time(
    rows: DataFrame, column_name: str, watermark_delay: timedelta
) -> DataFrame:
    """Add ``ts`` as the time-zone-aware column ``column_name`` and set a watermark on it."""
    event_time_df = rows.withColumn(column_name, to_instant(F.col("ts")))
    return event_time_df.withWatermark(column_name, format_duration(watermark_delay))


def checkpoint_path(output_folder: str, table_name: str) -> str:
    """Return the checkpoint location of the query that writes ``table_name``."""
    return f"{output_folder}/_checkpoints/{table_name}"


def append_batch(
    table: VersionedTable, rows: DataFrame, batch_id: int, **notes: str
) -> None:
    """Append a batch idempotently. Its ID is committed with the rows, so replays are skipped."""
    if batch_id > table.notes.get("last_batch", -1):
        table.append(rows, {"last_batch": batch_id, **notes})


def start(
    writer: DataStreamWriter,
    output_folder: str,
    table_name: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Start the query that writes ``table_name``, with its checkpoint under ``output_folder``."""
    trigger = (
        {"processingTime": format_duration(trigger_interval)}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_dir = checkpoint_path(output_folder, table_name)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_append_stream(
    rows: DataFrame,
    output_folder: str,
    table_name: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Append a stream, exactly once, to the table that ``load_table`` reads as ``table_name``."""
    writer = rows.writeStream.format("parquet").option(
        "path", f"{output_folder}/{table_name}.parquet"
    )
    with session_settings(rows.sparkSession, {_MERGE_LOCAL_SESSIONS_CONF: True}):
        return start(writer, output_folder, table_name, trigger_interval)
