"""Reports on traffic volume, timing, errors and latency."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import STATIC_URL
from footfall.functions.aggregates import total_bytes
from footfall.functions.responses import is_client_error, is_server_error
from footfall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    hour_start,
    interval_literal,
)
from footfall.functions.urls import is_page
from footfall.operators.copies import deduplicate_requests
from footfall.operators.counting import count_distinct_ids
from footfall.operators.hosts import check_hosts
from footfall.operators.joins import lookup_join
from footfall.operators.pinning import with_pinned
from footfall.operators.routing import with_handler
from footfall.operators.zones import to_local
from footfall.sources.scratch import materialize

_DELAY_THRESHOLDS = {"n_over_minute": MINUTE, "n_over_hour": HOUR, "n_over_day": DAY}


def route_traffic(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Count requests and distinct clients per day and handler, including unmatched requests."""
    routed = with_handler(_with_day(requests), routes)
    return count_distinct_ids(
        routed, ["day", "handler"], n_requests="request_id", n_clients="client_id"
    )


def daily_requests(requests: DataFrame, routes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate timestamped requests to ``request_id``, ``day``, ``handler`` and ``columns``."""
    return deduplicate_requests(
        with_handler(_with_day(requests), routes), "day", "handler", *columns
    )


def route_health(
    requests: DataFrame, routes: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute error counts and exact nearest-rank latency percentiles per day and handler.

    Percentiles are computed from a histogram, so each window partition holds one row per distinct
    duration rather than one row per request.
    """
    histogram = (
        daily_requests(requests, routes, "status", "duration_ms")
        .groupBy("day", "handler", "duration_ms")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_client_error(F.col("status"))).alias("n_client_errors"),
            F.count_if(is_server_error(F.col("status"))).alias("n_server_errors"),
            F.count("duration_ms").alias("n_timed"),
        )
    )
    group_window = Window.partitionBy("day", "handler")
    cumulative = histogram.withColumns(
        {
            "up_to_here": F.sum("n_timed").over(group_window.orderBy("duration_ms")),
            "in_all": F.sum("n_timed").over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = 100 * F.col("up_to_here") >= percent * F.col("in_all")
        return F.min(F.when(reaches_rank, F.col("duration_ms"))).alias(f"p{percent}_ms")

    count_aggs = [
        F.sum(name).alias(name)
        for name in ("n_requests", "n_client_errors", "n_server_errors")
    ]
    return cumulative.groupBy("day", "handler").agg(
        *count_aggs, *map(compute_percentile, percentiles)
    )


def traffic_rollup(requests: DataFrame, allowed_hosts: DataFrame) -> DataFrame:
    """Roll up requests, clients and bytes for allowed hosts by host, day and status class.

    ``depth`` is the number of dimensions a row is grouped by, with 0 for the grand total.
    Aborted requests have status class 0.
    """
    allowed_requests = check_hosts(
        requests.filter("ts IS NOT NULL"), allowed_hosts
    ).filter("host_allowed")
    status_class = F.coalesce(F.floor(F.col("status") / 100), F.lit(0)).cast("int")
    dimensions = {
        "host": F.col("host_name"),
        "day": day_of(F.col("ts")),
        "status_class": status_class,
    }
    allowed_requests = allowed_requests.withColumns(dimensions)
    # Pre-aggregate per client, because a rollup replicates each row once per grouping set.
    per_client = (
        deduplicate_requests(allowed_requests, *dimensions, "client_id", "bytes_sent")
        .groupBy(*dimensions, "client_id")
        .agg(F.count("*").alias("n_requests"), total_bytes())
    )
    return (
        per_client.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_requests").alias("n_requests"),
            F.count_distinct("client_id").alias("n_clients"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .select("depth", *dimensions, "n_requests", "n_clients", "total_bytes")
    )


def top_paths_daily(requests: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` pages by distinct clients, breaking ties by views, then path."""
    views = _with_day(requests).filter("http_method = 'GET' AND status = 200")
    views = views.filter(is_page(F.col("path")))
    rank_window = Window.partitionBy("day").orderBy(
        F.desc("n_clients"), F.desc("n_views"), "path"
    )
    return (
        count_distinct_ids(
            views, ["day", "path"], n_clients="client_id", n_views="request_id"
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("day", "position", "path", "n_clients", "n_views")
    )


def local_hour_traffic(requests: DataFrame) -> DataFrame:
    """Count requests and clients by weekday (1 is Monday) and hour in the visitor's time zone."""
    with_zone = requests.filter("ts IS NOT NULL").withColumn(
        "zone", F.coalesce("tz", F.lit("UTC"))
    )
    with_local_time = with_pinned(
        to_local(with_zone, "ts", "zone").filter("zone_known"), clock=F.col("ts_local")
    )
    time_cols = {"local_weekday": F.weekday("clock") + 1, "local_hour": F.hour("clock")}
    return count_distinct_ids(
        with_local_time.withColumns(time_cols),
        ["zone", *time_cols],
        n_requests="request_id",
        n_clients="client_id",
    )


def error_incidents(
    requests: DataFrame, min_errors: int = 2, min_percent: int = 20
) -> DataFrame:
    """Group consecutive unhealthy hours into incidents and count the affected clients.

    An hour is unhealthy if its server errors reach both ``min_errors`` and ``min_percent`` of its
    requests. The log is scanned once and pre-aggregated by hour and affected client.
    """
    is_error = is_server_error(F.col("status"))
    group_cols = {
        "hour": hour_start(F.col("ts")),
        "client_hit": F.when(is_error, F.col("client_id")),
    }
    valid_requests = requests.filter("ts IS NOT NULL").withColumns(group_cols)
    failed_request_id = F.when(is_error, F.col("request_id"))
    counts = materialize(
        count_distinct_ids(
            valid_requests,
            list(group_cols),
            n_requests="request_id",
            n_errors=failed_request_id,
        )
    )
    unhealthy_hours = (
        counts.groupBy("hour")
        .agg(*[F.sum(name).alias(name) for name in ("n_requests", "n_errors")])
        .filter(F.col("n_errors") >= min_errors)
        .filter(100 * F.col("n_errors") >= min_percent * F.col("n_requests"))
    )
    # The unpartitioned window is safe: one row per unhealthy hour, at most 8,784 per year of logs.
    incident_key = F.col("hour") - interval_literal(HOUR) * F.row_number().over(
        Window.orderBy("hour")
    )
    incident_window = Window.partitionBy("run")
    incident_cols = {
        "started_at": F.min("hour").over(incident_window),
        "ended_at": F.max("hour").over(incident_window) + interval_literal(HOUR),
        "n_requests": F.sum("n_requests").over(incident_window),
        "n_errors": F.sum("n_errors").over(incident_window),
    }
    incident_hours = unhealthy_hours.withColumn("run", incident_key).withColumns(
        incident_cols
    )
    return (
        lookup_join(counts.select(*group_cols), incident_hours, "hour", "inner")
        .groupBy(*incident_cols)
        .agg(F.count_distinct("client_hit").alias("n_clients_hit"))
    )


def static_file_usage(requests: DataFrame, static_files: DataFrame) -> DataFrame:
    """Summarise traffic per static file, marking each as ``used``, ``unused`` or ``missing``."""
    file_path = F.substr("path", F.lit(len(STATIC_URL) + 1)).alias("file_path")
    static_requests = requests.filter(F.col("path").startswith(STATIC_URL))
    requested_files = (
        deduplicate_requests(static_requests, file_path, "status", "bytes_sent")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("status") == 304).alias("n_cached"),
            total_bytes(),
        )
    )
    deployed_files = static_files.groupBy("file_path").agg(
        F.count_distinct("app").alias("n_apps")
    )
    state = (
        F.when(F.col("n_apps").isNull(), "missing")
        .when(F.col("n_requests").isNull(), "unused")
        .otherwise("used")
    )
    metric_cols = ["n_apps", "n_requests", "n_cached", "total_bytes"]
    files = deployed_files.join(requested_files, "file_path", "full")
    return files.select("file_path", state.alias("state"), *metric_cols).fillna(
        0, metric_cols
    )


def log_delays(
    requests: DataFrame, thresholds: Mapping[str, timedelta] = _DELAY_THRESHOLDS
) -> DataFrame:
    """Summarise ingestion delay and duplicate deliveries per day.

    Use this to choose a streaming watermark and to see how long late data changes daily reports.
    ``n_copies`` counts duplicate deliveries, ``n_ahead`` counts requests logged before their event
    time, and each entry in ``thresholds`` adds a count of requests delayed by more than its value.
    """
    delay = F.col("logged_at") - F.col("ts")
    return (
        _with_day(requests)
        .groupBy("day", "request_id", delay.alias("delay"))
        .count()
        .groupBy("day")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum(F.col("count") - 1).alias("n_copies"),
            F.count_if(F.col("delay") < interval_literal(timedelta(0))).alias(
                "n_ahead"
            ),
            *[
                F.count_if(F.col("delay") > interval_literal(threshold)).alias(name)
                for name, threshold in thresholds.items()
            ],
        )
    )


def _with_day(requests: DataFrame) -> DataFrame:
    return requests.filter("ts IS NOT NULL").withColumn("day", day_of(F.col("ts")))
