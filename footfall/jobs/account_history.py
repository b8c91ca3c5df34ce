"""Rebuild account history (SCD Type 2) from the exported snapshot and the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordering import RangePartitionedOrder
from footfall.sources import VersionedTable
from footfall.sources.user_rows import EDITED_COLUMNS

HISTORY_TABLE = "account_history"


def write_account_history(
    accounts: DataFrame, account_edits: DataFrame, output_folder: str
) -> DataFrame:
    """Write the result of :func:`build_account_versions` to ``account_history`` and return it."""
    table = VersionedTable(accounts.sparkSession, f"{output_folder}/{HISTORY_TABLE}")
    table.replace(build_account_versions(accounts, account_edits))
    return table.read()


def build_account_versions(accounts: DataFrame, account_edits: DataFrame) -> DataFrame:
    """Return one row per interval in which an account existed with unchanged values.

    ``version`` starts at 1. ``valid_from`` is null for the snapshot version and ``valid_to`` is
    null for the current version. No-op edits do not create a version.
    """
    state = F.struct(*EDITED_COLUMNS)
    edits = account_edits.distinct().select(
        "account_id",
        "edited_at",
        "edit_id",
        F.when(F.col("op") != "delete", state).alias("state"),
    )
    # Snapshot rows have no timestamp, so they sort before all edits. A null state means the account
    # does not exist.
    snapshot = accounts.select("account_id", state.alias("state"))
    states = edits.unionByName(snapshot, allowMissingColumns=True)

    order = RangePartitionedOrder(
        account_edits, ["account_id"], ["edited_at", "edit_id"]
    )
    changes = order.previous(states, ["before"], F.col("state")).filter(
        "NOT state <=> before"
    )
    starts_version = F.col("state").isNotNull().cast("int")
    changes = order.running_sums(changes, n_begun=starts_version)

    # Each change opens a new version and closes the previous one, where those exist.
    start_event = F.struct(
        F.col("n_begun").alias("version"), F.lit(True).alias("begins")
    )
    end_event = F.struct(
        (F.col("n_begun") - starts_version).alias("version"),
        F.lit(False).alias("begins"),
    )
    return (
        changes.select("*", F.inline(F.array(start_event, end_event)))
        .filter("if(begins, state, before) IS NOT NULL")
        .groupBy("account_id", F.col("version").cast("int").alias("version"))
        .agg(
            F.max(F.when(F.col("begins"), F.col("edited_at"))).alias("valid_from"),
            F.max(F.when(~F.col("begins"), F.col("edited_at"))).alias("valid_to"),
            F.max(F.when(F.col("begins"), F.col("state"))).alias("state"),
        )
        .select("account_id", "version", "valid_from", "valid_to", "state.*")
    )
