"""Client clock skew detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import MICROSECOND, MINUTE, elapsed
from footfall.operators.copies import deduplicate_requests
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import RangePartitionedOrder
from footfall.operators.sessions import filter_trackable_requests
from footfall.operators.zones import to_utc
from footfall.sources.scratch import materialize


def client_clock_skew(
    requests: DataFrame,
    tolerance: timedelta = 5 * MINUTE,
    min_requests: int = 3,
    min_percent: int = 90,
) -> DataFrame:
    """Find clients whose clock skew exceeds ``tolerance`` on at least ``min_percent`` of requests.

    Skew is device time in UTC minus server time, so it is positive when the device clock is ahead.
    Requests with an unknown time zone are excluded. For an even count, the median is the lower of
    the two middle values. Only flagged clients' rows are sorted, and range partitioning spreads a
    high-volume client's sort across tasks.
    """
    skew = elapsed(F.col("ts"), F.col("ts_utc"), MICROSECOND).alias("skew")
    raw_skews = to_utc(filter_trackable_requests(requests), "local_ts", "tz").select(
        "request_id", "client_id", skew
    )
    skews = materialize(deduplicate_requests(raw_skews.dropna(), "client_id", "skew"))

    n_requests = F.col("n_requests")
    client_stats = skews.groupBy("client_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.abs("skew") > tolerance // MICROSECOND).alias("n_far"),
        F.min("skew").alias("min_skew_us"),
        F.max("skew").alias("max_skew_us"),
    )
    is_skewed = (n_requests >= min_requests) & (
        100 * F.col("n_far") >= min_percent * n_requests
    )
    flagged = materialize(
        lookup_join(skews, client_stats.filter(is_skewed), "client_id", "inner")
    )
    return (
        RangePartitionedOrder(flagged, ["client_id"], ["skew", "request_id"])
        .running_sums(flagged, place=F.lit(1))
        .filter("place = (n_requests + 1) div 2")
        .withColumnRenamed("skew", "median_skew_us")
        .select(
            "client_id",
            "n_requests",
            "n_far",
            "min_skew_us",
            "median_skew_us",
            "max_skew_us",
        )
    )
