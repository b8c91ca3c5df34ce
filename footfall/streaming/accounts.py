"""Streaming jobs that consume the change feed of the user table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.jobs.users import UserTable
from footfall.sources.user_rows import USERS_TABLE
from footfall.streaming.inbox import start


def start_account_merge(
    account_edits: DataFrame,
    accounts: DataFrame,
    output_folder: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Merge out-of-order edits into the ``users`` table, which is initialized from ``accounts``.

    Each account tracks its latest edit, so late edits, duplicates and replayed batches are safe.
    Batches are appended and merged on read until enough have accumulated to compact the table.
    """
    UserTable.start_from(accounts, output_folder)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        UserTable(batch_df.sparkSession, output_folder).append_edits(batch_df)

    return start(
        account_edits.writeStream.foreachBatch(merge_batch),
        output_folder,
        USERS_TABLE,
        trigger_interval,
    )
