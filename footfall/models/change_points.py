"""Change point detection on the hourly latency of each page handler.

Spark aggregates the log to a count and a sum per handler and hour, so a series grows with the time
range rather than with traffic volume. Each series is then segmented exactly within a single task.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, time_bucket_index, time_bucket_start
from footfall.operators.copies import deduplicate_requests
from footfall.operators.routing import with_handler

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_SCHEMA = (
    "handler string, first bigint, last bigint, n_requests bigint, total double"
)


def detect_latency_change_points(
    requests: DataFrame, routes: DataFrame, penalty: float = 4.0
) -> DataFrame:
    """Split each handler's non-empty hours into segments of stable latency.

    Latency is measured as ``ln(1 + duration_ms)``. Requests with a null timestamp or a null or
    negative duration are excluded. The segmentation minimizes the squared error around the segment
    means (``mean_log_ms``) plus ``penalty * ln(N)`` per segment, where ``N`` is the handler's
    request count. A higher penalty yields fewer change points.
    """
    valid_requests = with_handler(
        requests.filter("ts IS NOT NULL AND duration_ms >= 0"), routes
    )
    hour = time_bucket_index(F.col("ts"), HOUR).alias("hour")
    hourly_stats = (
        deduplicate_requests(valid_requests, "handler", hour, "duration_ms")
        .groupBy("handler", "hour")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum(F.log1p("duration_ms")).alias("total"),
        )
    )

    def segment_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("hour")
        counts = series["n_requests"].to_numpy()
        totals = series["total"].to_numpy()
        starts = find_optimal_segmentation(
            counts, totals, penalty * np.log(counts.sum())
        )
        segments = {
            "handler": series["handler"].take(starts),
            "first": series["hour"].take(starts),
            "last": series["hour"].take(np.append(starts[1:], len(series)) - 1),
            "n_requests": np.add.reduceat(counts, starts),
            "total": np.add.reduceat(totals, starts),
        }
        return pa.table(segments)

    return (
        hourly_stats.groupBy("handler")
        .applyInArrow(segment_series, _SEGMENT_SCHEMA)
        .select(
            "handler",
            time_bucket_start(F.col("first"), HOUR).alias("started_at"),
            time_bucket_start(F.col("last") + 1, HOUR).alias("ended_at"),
            "n_requests",
            (F.col("total") / F.col("n_requests")).alias("mean_log_ms"),
        )
    )


def find_optimal_segmentation(
    counts: np.ndarray, totals: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the segment start indices that minimize squared error plus ``penalty`` per segment.

    Point ``i`` aggregates ``counts[i]`` values that sum to ``totals[i]``. Uses PELT (Killick,
    Fearnhead and Eckley, 2012): a candidate start whose cost exceeds the best by more than the
    penalty can never be optimal and is pruned. The total sum of squares is the same for every
    segmentation, so it is omitted from the cost.
    """
    # Centering keeps the prefix sums small, so their differences stay exact for billions of values.
    centered = totals - counts * (totals.sum() / counts.sum())
    cum_counts, cum_sums = (
        np.append(0, np.cumsum(values)) for values in (counts, centered)
    )
    min_cost = np.zeros(len(cum_counts))
    last_start = np.zeros(len(cum_counts), int)
    candidates = np.array([0])
    for end in range(1, len(cum_counts)):
        explained_ss = (cum_sums[end] - cum_sums[candidates]) ** 2 / (
            cum_counts[end] - cum_counts[candidates]
        )
        costs = min_cost[candidates] - explained_ss
        best_idx = costs.argmin()
        min_cost[end], last_start[end] = costs[best_idx] + penalty, candidates[best_idx]
        candidates = np.append(candidates[costs <= min_cost[end]], end)

    segment_starts = [last_start[-1]]
    while segment_starts[-1]:
        segment_starts.append(last_start[segment_starts[-1]])
    return np.array(segment_starts[::-1])
