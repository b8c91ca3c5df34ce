"""Approximate metrics from mergeable sketches. The log is scanned once; only sketches shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import day_of, week_start_date
from footfall.operators.routing import with_handler
from footfall.operators.sessions import filter_trackable_requests
from footfall.sources.scratch import checkpoint

_NUM_MERGE_GROUPS = 512


def latency_quantiles(
    requests: DataFrame,
    routes: DataFrame,
    permilles: Sequence[int] = (500, 900, 950, 990, 999),
    sketch_size: int = 16_384,
) -> DataFrame:
    """Estimate latency quantiles per handler with KLL sketches, without deduplicating requests.

    Each quantile is an observed duration. At the default sketch size, the rank error is about
    0.01% of the handler's row count.
    """
    probabilities = F.lit([permille / 1000 for permille in permilles])
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", probabilities).cast(
        "array<int>"
    )
    quantile_map = F.map_from_arrays(F.lit(list(permilles)), quantiles)
    return (
        with_handler(requests.filter("duration_ms IS NOT NULL"), routes)
        .groupBy("handler", task_group())
        .agg(F.kll_sketch_agg_bigint("duration_ms", sketch_size).alias("sketch"))
        .groupBy("handler")
        .agg(F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_bigint("sketch"))
        .select(
            "handler",
            "n_values",
            F.explode(quantile_map).alias("permille", "approx_ms"),
        )
        .select("handler", "permille", "n_values", "approx_ms")
    )


def heavy_hitter_ips(
    requests: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find IP addresses that account for at least ``share`` of all rows, including duplicates.

    Fixed-size frequent-items sketches bound each count's error to ``error / 2`` of the total row
    count, so there are no false negatives and no IP below ``share - error`` is reported.
    """
    if not 0 < error < share <= 1:
        raise ValueError("error must be above 0 and below share")
    # As a fraction of its rows, a sketch miscounts by at most 2.7 / num_counters and omits at
    # most 1 / num_counters.
    num_counters = F.lit(math.ceil(8 / error))
    top_ips = F.call_function("approx_top_k", F.col("ip"), num_counters, num_counters)
    # Carry the total row count alongside the per-IP counts, using a null IP as a sentinel key.
    total_entry = F.struct(
        F.lit(None).cast("string").alias("item"), F.count("*").alias("count")
    )
    counts = (
        requests.filter("ip IS NOT NULL")
        .groupBy(task_group())
        .agg(F.array_append(top_ips, total_entry).alias("counts"))
        .select(F.inline("counts").alias("ip", "count"))
        .groupBy("ip")
        .agg(F.sum("count").alias("approx_requests"))
    )
    counts = checkpoint(counts)
    (n_rows,) = counts.filter("ip IS NULL").agg(F.sum("approx_requests")).first()
    return counts.dropna().filter(
        F.col("approx_requests") >= (share - error / 2) * (n_rows or 0)
    )


def daily_client_sketches(
    requests: DataFrame, routes: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of client IDs per day and handler.

    At the default size, a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return (
        with_handler(filter_trackable_requests(requests), routes)
        .groupBy(day_of(F.col("ts")).alias("day"), "handler")
        .agg(F.hll_sketch_agg("client_id", lg_config_k).alias("sketch"))
    )


def clients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct clients per handler from daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start_date(F.col("day")),
        "all": F.col("first_day"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.withColumn("first_day", sketches.agg(F.min("day")).scalar())
        .select(F.explode(periods).alias("grain", "period_start"), "handler", "sketch")
        .groupBy("grain", "period_start", "handler")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_clients"))
    )


def task_group() -> Column:
    """Bucket input partitions for two-stage aggregation, so no one task merges every sketch."""
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("task_group")
