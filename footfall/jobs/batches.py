"""Idempotent batch ingestion: each request is counted once despite duplicates and retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources import VersionedTable


def get_committed_batches(table: VersionedTable) -> list[str]:
    """Return the ids of the batches committed to ``table``, oldest first."""
    return table.notes.get("batches", [])


def build_commit_metadata(table: VersionedTable, batch_id: str) -> dict:
    """Build the metadata for a write to ``table`` that also marks ``batch_id`` as committed."""
    return {"batches": [*get_committed_batches(table), batch_id]}


def append_to_ledger(
    ledger: VersionedTable, requests: DataFrame, batch_id: str
) -> list[str]:
    """Append a batch's distinct ``requests`` to a day-partitioned ledger and return its days.

    The ledger's ``batch`` column records which batch first delivered each request, so a job that
    fails after this step identifies the same new requests on retry.
    """
    return ledger.append_new(
        requests.withColumn("batch", F.lit(batch_id)), ["request_id"]
    )
