"""Reports comparing the route table and host allowlist with actual traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.urlencoded import (
    decode_value,
    extract_param_name,
    extract_param_value,
)
from footfall.operators.copies import deduplicate_requests
from footfall.operators.counting import count_distinct_ids
from footfall.operators.hosts import check_hosts
from footfall.operators.routing import Router, join_matching_routes, with_handler


def rejected_hosts(requests: DataFrame, allowed_hosts: DataFrame) -> DataFrame:
    """Summarise requests per normalised host not on the allowlist; a missing host is ``''``."""
    rejected = check_hosts(requests, allowed_hosts).filter("NOT host_allowed")
    return (
        deduplicate_requests(
            rejected, F.coalesce("host_name", F.lit("")).alias("host"), "ip", "ts"
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("ip").alias("n_ips"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def unmatched_paths(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Return paths that match no route, each with the first correction that does match one.

    Corrections are tried in order: add a trailing slash, remove a trailing slash, lowercase.
    """
    router = Router(routes)
    path = F.col("path")
    unmatched = router.look_up(
        requests.filter(path.isNotNull()), path, route="priority"
    )
    unmatched = unmatched.filter("route IS NULL")
    paths = count_distinct_ids(
        unmatched, ["path"], n_requests="request_id", n_clients="client_id"
    )
    paths = paths.withColumn("suggestion", F.lit(None).cast("string"))
    for candidate in (
        F.concat(path, F.lit("/")),
        F.regexp_replace(path, r"/\z", ""),
        F.lower(path),
    ):
        suggestion = F.coalesce(
            "suggestion", F.when(F.col("route").isNotNull(), F.col("fix"))
        )
        paths = router.look_up(
            paths.withColumn("fix", candidate), F.col("fix"), route="priority"
        )
        paths = paths.withColumn("suggestion", suggestion).drop("fix", "route")
    return paths


def route_coverage(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the requests each route matches and handles, and find the first route that shadows it.

    ``hidden_by`` is an earlier route that matches every path this one could, regardless of traffic.
    """
    paths = count_distinct_ids(requests, ["path"], count="request_id")
    paths = Router(routes).look_up(paths, F.col("path"), winner="priority")
    handled_count = F.when(F.col("route.priority") == F.col("winner"), F.col("count"))
    traffic = (
        join_matching_routes(paths, "path", routes)
        .groupBy(F.col("route.priority").alias("priority"))
        .agg(F.sum("count").alias("n_matched"), F.sum(handled_count).alias("n_won"))
    )
    shadowed_routes = (
        join_matching_routes(routes, "pattern", routes)
        .filter(
            "route.priority < priority AND (route.kind = 'prefix' OR kind = 'exact')"
        )
        .groupBy("priority")
        .agg(F.min("route.priority").alias("hidden_by"))
    )
    return (
        routes.select("priority", "handler")
        .join(traffic, "priority", "left")
        .join(shadowed_routes, "priority", "left")
        .fillna(0, ["n_matched", "n_won"])
    )


def query_parameters(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the query parameters each handler receives, without exposing their values.

    ``n_malformed`` counts values with invalid escapes, and ``n_values`` distinct decoded values.
    """
    queries = with_handler(requests.filter("query_string <> ''"), routes)
    pair = F.col("pair")
    return (
        deduplicate_requests(queries, "handler", "query_string")
        .withColumn("pair", F.explode_outer(F.split("query_string", "&")))
        .withColumns(
            {
                "name": extract_param_name(pair),
                "value": decode_value(extract_param_value(pair)),
            }
        )
        .filter("name <> ''")
        .groupBy("handler", "name")
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("value").isNull()).alias("n_malformed"),
            F.count_distinct("value").alias("n_values"),
        )
    )
