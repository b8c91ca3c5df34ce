"""Session reports: landing pages, traffic sources, transitions, login funnel and concurrency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.defaults import LOGIN_URL, SESSION_GAP
from footfall.functions.aggregates import stable_max_by
from footfall.functions.text import null_if_empty
from footfall.functions.times import DAY, MICROSECOND, day_of, elapsed, interval_literal
from footfall.functions.urlencoded import field_value
from footfall.functions.urls import is_page, extract_http_host
from footfall.operators.asof import get_successful_logins
from footfall.operators.copies import deduplicate_requests
from footfall.operators.hosts import flag_allowed
from footfall.operators.ordering import RangePartitionedOrder
from footfall.operators.routing import with_handler
from footfall.operators.sessions import (
    request_order_struct,
    sessionize_requests,
    filter_trackable_requests,
)
from footfall.sources.scratch import checkpoint

SESSION_START = "(start)"
SESSION_END = "(end)"


def landing_pages(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute sessions, bounces, views and mean session duration per landing page.

    Static file requests don't count as views and don't extend a session.
    """
    views = requests.filter(is_page(F.col("path")))
    sessions = sessionize_requests(views, {"first": request_order_struct("path")}, gap)
    duration_micros = elapsed(
        F.col("session_start"),
        F.col("session_end") - interval_literal(gap),
        MICROSECOND,
    )
    return sessions.groupBy(F.col("first.path").alias("entry_path")).agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("n_events") == 1).alias("n_bounces"),
        F.sum("n_events").alias("n_views"),
        (F.avg(duration_micros) / 1e6).alias("mean_seconds"),
    )


def session_sources(
    requests: DataFrame, allowed_hosts: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions and requests by the traffic source of each session's first request.

    The channel is ``campaign`` if ``utm_source`` is set, ``referral`` if the referrer is an
    external host, and ``direct`` otherwise.
    """
    campaign = F.lower(null_if_empty(field_value(F.col("query_string"), "utm_source")))
    first_request = request_order_struct(
        campaign.alias("campaign"), extract_http_host(F.col("referrer")).alias("host")
    )
    sessions = sessionize_requests(requests, {"first": first_request}, gap).select(
        "first.*", "n_events"
    )
    external_host = F.when(~F.col("host_allowed"), F.col("host"))
    channel = (
        F.when(F.col("campaign").isNotNull(), "campaign")
        .when(external_host.isNotNull(), "referral")
        .otherwise("direct")
    )
    source = F.coalesce("campaign", external_host, F.lit("direct"))
    return (
        flag_allowed(sessions, "host", allowed_hosts)
        .groupBy(channel.alias("channel"), source.alias("source"))
        .agg(F.count("*").alias("n_sessions"), F.sum("n_events").alias("n_requests"))
    )


def build_page_order(requests: DataFrame) -> RangePartitionedOrder:
    """Build the chronological ordering of each client's page requests."""
    return RangePartitionedOrder(
        _filter_tracked_pages(requests), ["client_id"], ["ts", "request_id"]
    )


def page_views_with_lags(
    requests: DataFrame,
    routes: DataFrame,
    gap: timedelta = SESSION_GAP,
    order: RangePartitionedOrder | None = None,
) -> DataFrame:
    """Return each page view's ``ts`` and ``handler`` with the session's previous two handlers.

    ``one_back`` and ``two_back`` are null if the session has no such view. Pass ``order`` from
    :func:`build_page_order` to keep ``_slice``, so later windows over that order need no shuffle.
    """
    extra_cols = ["_slice"] if order else []
    order = order or build_page_order(requests)
    views = order.with_slice(_filter_tracked_pages(requests))
    steps = deduplicate_requests(
        with_handler(views, routes), "client_id", "ts", "handler", "_slice"
    )
    # Repartition before building the window's structs to keep them out of the shuffle.
    steps = steps.repartition("_slice", "client_id")
    steps = order.previous(steps, ["one", "two"], F.struct("ts", "handler"))
    lag1_in_session = F.col("ts") <= F.col("one.ts") + interval_literal(gap)
    lag2_in_session = lag1_in_session & (
        F.col("one.ts") <= F.col("two.ts") + interval_literal(gap)
    )
    return steps.select(
        "client_id",
        "request_id",
        "ts",
        "handler",
        F.when(lag1_in_session, F.col("one.handler")).alias("one_back"),
        F.when(lag2_in_session, F.col("two.handler")).alias("two_back"),
        *extra_cols,
    )


def route_transitions(
    requests: DataFrame, routes: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions between handlers within sessions, including ``(start)`` and ``(end)``.

    ``share`` is the fraction of all transitions from the same handler. A handler's exits are its
    incoming transitions minus its outgoing transitions to a page, so no ``lead`` is needed.
    """

    def build_transition(
        source: Column, target: Column, n_transitions: Column
    ) -> Column:
        endpoints = (source.alias("from_handler"), target.alias("to_handler"))
        return F.struct(*endpoints, n_transitions.alias("n"))

    prev_handler = F.col("one_back")
    handler = F.col("handler")
    n_views = F.col("count")
    entries_and_exits = F.array(
        build_transition(
            F.coalesce(prev_handler, F.lit(SESSION_START)), handler, n_views
        ),
        build_transition(handler, F.lit(SESSION_END), n_views),
        build_transition(prev_handler, F.lit(SESSION_END), -n_views),
    )
    source_window = Window.partitionBy("from_handler")
    return (
        page_views_with_lags(requests, routes, gap)
        .groupBy("one_back", "handler")
        .count()
        .select(F.inline(entries_and_exits))
        .groupBy("from_handler", "to_handler")
        .agg(F.sum("n").alias("n_moves"))
        .filter("n_moves > 0")
        .withColumn("share", F.col("n_moves") / F.sum("n_moves").over(source_window))
    )


def login_funnel(
    requests: DataFrame, logins: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count daily sessions at each funnel stage: started, opened the login page, posted, logged in.

    Each session is placed on its client's timeline at its first view of the login page. Later
    posts and logins are attributed to that session until it ends.
    """
    is_login_page = F.col("path") == LOGIN_URL
    login_page_view = F.when(
        is_login_page & (F.col("http_method") == "GET"), request_order_struct()
    )
    has_opened = F.col("opened").isNotNull().alias("opened")
    sessions = sessionize_requests(requests, {"opened": login_page_view}, gap).select(
        "client_id",
        F.coalesce("opened.ts", "session_start").alias("ts"),
        F.col("opened.request_id").alias("event_id"),
        F.lit(False).alias("is_login"),
        F.struct("session_start", "session_end", has_opened).alias("begun"),
    )
    posts = filter_trackable_requests(requests).filter(
        is_login_page & (F.col("http_method") == "POST")
    )
    posts = deduplicate_requests(posts, "client_id", "ts").select(
        "client_id",
        "ts",
        F.col("request_id").alias("event_id"),
        F.lit(False).alias("is_login"),
    )
    successful_logins = get_successful_logins(logins).select(
        "client_id", "ts", "login_id", F.lit(True)
    )
    events = posts.union(successful_logins)

    order = RangePartitionedOrder(events, ["client_id"], ["ts", "is_login", "event_id"])
    timeline = sessions.unionByName(events, allowMissingColumns=True)
    is_post = F.col("begun").isNull() & ~F.col("is_login") & F.col("session.opened")
    session_stages = (
        order.latest(timeline, "session", F.col("begun"))
        .filter(F.col("ts") <= F.col("session.session_end"))
        .groupBy("client_id", "session.session_start", "session.opened")
        .agg(
            F.min(F.when(is_post, F.col("ts"))).alias("first_post"),
            F.max(F.when(F.col("is_login"), F.col("ts"))).alias("last_login"),
        )
    )
    return session_stages.groupBy(day_of(F.col("session_start")).alias("day")).agg(
        F.count("*").alias("n_sessions"),
        F.count_if("opened").alias("n_opened"),
        F.count("first_post").alias("n_posted"),
        F.count_if(F.col("last_login") >= F.col("first_post")).alias("n_signed_in"),
    )


def concurrent_sessions(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute each day's active sessions, peak concurrency and the time the peak first occurred.

    A session is active from its first request (inclusive) to ``gap`` after its last (exclusive).
    Sessions are split at midnight so that each day's running count starts from zero.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    last_day = day_of(end - interval_literal(MICROSECOND))
    midnight = F.col("day").cast("timestamp_ntz")
    boundary_events = F.array(
        F.struct(F.greatest(start, midnight).alias("at"), F.lit(1).alias("step")),
        F.struct(
            F.least(end, midnight + interval_literal(DAY)).alias("at"),
            F.lit(-1).alias("step"),
        ),
    )
    deltas = checkpoint(
        sessionize_requests(requests, gap=gap)
        .withColumn("day", F.explode(F.sequence(day_of(start), last_day)))
        .select("day", F.inline(boundary_events))
        .groupBy("day", "at")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("n_opened"),
        )
    )
    concurrency = RangePartitionedOrder(deltas, ["day"], ["at"]).running_sums(
        deltas, level=F.col("change")
    )
    return concurrency.groupBy("day").agg(
        F.sum("n_opened").alias("n_sessions"),
        F.max("level").alias("peak_sessions"),
        stable_max_by("level", "at")["at"].alias("peak_at"),
    )


def _filter_tracked_pages(requests: DataFrame) -> DataFrame:
    return filter_trackable_requests(requests).filter(is_page(F.col("path")))
