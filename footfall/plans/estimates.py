"""Plans for approximate reports. Their tests check error bounds against exact results."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.route_report import merge_client_sketches
from footfall.reports import estimates, overlap
from footfall.sources import load_table, load_tables
from footfall.sources.scratch import new_scratch_path


def approx_route_clients(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct clients per handler by day, week and all time from stored daily sketches."""
    tables = load_tables(spark, root, "requests", "routes")
    sketches = merge_client_sketches(
        *tables, new_scratch_path(spark, "client-sketches")
    )
    return estimates.clients_by_period(sketches)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate latency quantiles per page handler over the full raw log."""
    return estimates.latency_quantiles(*load_tables(spark, root, "requests", "routes"))


def approx_heavy_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Find the IP addresses that send the most traffic (heavy hitters) using fixed memory."""
    return estimates.heavy_hitter_ips(load_table(spark, root, "requests"))


def audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimate shared and exclusive clients for each pair of page handlers from stored sketches."""
    tables = load_tables(spark, root, "requests", "routes")
    sketches = overlap.upsert_audience_sketches(
        *tables, new_scratch_path(spark, "audiences")
    )
    return overlap.audience_overlap(sketches)
