"""Incrementally maintain the daily route report and its HyperLogLog client sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.batches import (
    get_committed_batches,
    build_commit_metadata,
    append_to_ledger,
)
from footfall.reports.estimates import daily_client_sketches
from footfall.reports.traffic import daily_requests
from footfall.sources import VersionedTable

REPORT_TABLE = "route_traffic"
LEDGER_TABLE = "route_requests"
SKETCHES_TABLE = "client_sketches"


def refresh_route_report(
    requests: DataFrame, routes: DataFrame, batch_id: str, output_folder: str
) -> None:
    """Update the ``route_traffic`` table with the log batch ``batch_id``.

    Distinct client counts are not additive, so each day in the batch is recomputed from a narrow
    ledger of its requests. Other day partitions are not rewritten.
    """
    spark = requests.sparkSession
    report_table = VersionedTable(spark, f"{output_folder}/{REPORT_TABLE}", "day")
    if batch_id in get_committed_batches(report_table):
        return

    ledger = VersionedTable(spark, f"{output_folder}/{LEDGER_TABLE}", "day")
    days = append_to_ledger(
        ledger, daily_requests(requests, routes, "client_id"), batch_id
    )
    daily_counts = (
        ledger.read(days)
        .groupBy("day", "handler")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("client_id").alias("n_clients"),
            F.count_if(F.col("batch") == batch_id).alias("n_added"),
        )
    )
    report_table.restate(
        daily_counts.withColumn("batch", F.lit(batch_id)),
        days,
        build_commit_metadata(report_table, batch_id),
    )


def read_route_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the report; ``refreshed`` and ``n_added`` show how the latest batch affected each row."""
    report_table = VersionedTable(spark, f"{output_folder}/{REPORT_TABLE}")
    report = report_table.read()
    is_refreshed = F.col("batch") == get_committed_batches(report_table)[-1]
    n_added = F.when(is_refreshed, F.col("n_added")).otherwise(0)
    return report.withColumns({"n_added": n_added, "refreshed": is_refreshed}).drop(
        "batch"
    )


def merge_client_sketches(
    requests: DataFrame, routes: DataFrame, output_folder: str
) -> DataFrame:
    """Merge ``requests`` into ``client_sketches``, one per day and handler, and return the table.

    Adding a client to a sketch is idempotent, so batches may overlap or be replayed.
    """
    table = VersionedTable(requests.sparkSession, f"{output_folder}/{SKETCHES_TABLE}")
    sketches = daily_client_sketches(requests, routes)
    if table.exists:
        combined = sketches.unionByName(table.read())
        sketches = combined.groupBy("day", "handler").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    table.replace(sketches)
    return table.read()
