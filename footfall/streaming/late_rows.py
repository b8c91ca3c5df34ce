"""Writing a watermarked stream's results along with its late input rows.

Spark silently drops rows that are behind the watermark. Here the input is unioned with the results
in the same query, so each batch can write exactly the dropped rows to a side output.
"""

import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import epoch_micros
from footfall.sources import VersionedTable
from footfall.sources.files import Folder
from footfall.sources.scratch import cached
from footfall.streaming.inbox import append_batch, checkpoint_path, start

_OFFSET_LOG_VERSION = "v1"


class LateRowSource(NamedTuple):
    """Input ``rows`` to write to ``table`` if the watermark has reached their ``deadline``."""

    table: str
    rows: DataFrame
    deadline: Column


def start_stream_with_late_rows(
    results: DataFrame,
    late_sources: Sequence[LateRowSource],
    output_folder: str,
    table_name: str,
    trigger_interval: timedelta | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    write: Callable[[VersionedTable, DataFrame, int], None] = append_batch,
) -> StreamingQuery:
    """Apply ``transform`` to each batch of ``results`` and write it exactly once to ``table_name``.

    Late rows from each of ``late_sources`` are appended to that source's table.
    """
    streams = [results.select(F.struct("*").alias(table_name))] + [
        df.select(F.struct("*").alias(table), epoch_micros(deadline).alias("deadline"))
        for table, df, deadline in late_sources
    ]
    tables = [table_name, *(table for table, _, _ in late_sources)]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        watermark = _read_late_event_watermark(
            spark, checkpoint_path(output_folder, table_name), batch_id
        )
        with cached(
            batch_df.filter(F.isnotnull(table_name) | (F.col("deadline") <= watermark))
        ) as output_df:
            for table, n_rows in zip(
                tables, output_df.agg(*map(F.count, tables)).first(), strict=True
            ):
                target_table = VersionedTable(spark, f"{output_folder}/{table}")
                table_filter = F.isnotnull(table) if n_rows else F.lit(False)
                table_df = output_df.filter(table_filter).select(f"{table}.*")
                if target_table.exists and not n_rows:
                    continue
                if table == table_name:
                    write(target_table, transform(table_df), batch_id)
                else:
                    append_batch(target_table, table_df, batch_id)

    union_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    return start(
        union_df.writeStream.foreachBatch(write_batch),
        output_folder,
        table_name,
        trigger_interval,
    )


def _read_late_event_watermark(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> int:
    """Return a batch's late-row cutoff in epoch microseconds: the previous batch's watermark.

    A query's progress reports are lost when it stops, so this is read from its offset log.
    """
    if batch_id == 0:
        return 0
    offset_log = Folder(spark, f"{checkpoint_dir}/offsets")
    version, metadata, *_ = offset_log.read_text(str(batch_id - 1)).split("\n")
    if version != _OFFSET_LOG_VERSION:
        raise RuntimeError(
            f"{offset_log.path} has the format {version}, not {_OFFSET_LOG_VERSION}"
        )
    return 1_000 * json.loads(metadata)["batchWatermarkMs"]
