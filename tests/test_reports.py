"""Tests for report edge cases, using inputs small enough to verify by hand."""

from datetime import date, datetime

from footfall.jobs.account_history import build_account_versions
from footfall.reports import (
    accounts,
    audience,
    posts,
    routing,
    security,
    site_graph,
    traffic,
    visits,
)
from tests.support import NOON, at, rows

TODAY = date(2025, 10, 1)
TOMORROW = date(2025, 10, 2)


def test_percentiles_are_not_interpolated(make):
    requests = make(
        "requests", "ts duration_ms", *[(NOON, ms) for ms in (*range(1, 21), None)]
    )
    health = traffic.route_health(requests, make("routes", ""))
    assert rows(health, "n_requests", "p50_ms", "p95_ms", "p99_ms") == [
        (21, 10, 19, 20)
    ]


def test_incident_spans_midnight_and_ends_at_hour_without_requests(make):
    errors = [
        (at(hours=hour), 500, client) for hour in (11, 12, 14) for client in (7, None)
    ]
    at_threshold = [(at(hours=12), 200, 8)] * 8
    below_threshold = [(at(hours=15), 200, 8)] * 9
    requests = make(
        "requests",
        "ts status client_id",
        *errors,
        *at_threshold,
        *below_threshold,
        *[(at(hours=15), 500, 9)] * 2,
    )
    assert rows(traffic.error_incidents(requests)) == [
        (at(hours=11), at(hours=13), 12, 4, 1),
        (at(hours=14), at(hours=15), 2, 2, 1),
    ]


def test_prefix_shadows_later_routes_but_exact_route_does_not_shadow_prefix(make):
    routes = make(
        "routes",
        "kind pattern handler",
        ("exact", "/a/", "index"),
        ("prefix", "/a/", "page"),
        ("exact", "/a/b", "old"),
        ("exact", "/a/", "older"),
    )
    requests = make("requests", "path", ("/a/",), ("/a/b",), ("/a/c",))
    assert rows(routing.route_coverage(requests, routes)) == [
        (1, "index", 1, 1, None),
        (2, "page", 3, 2, None),
        (3, "old", 1, 0, 2),
        (4, "older", 1, 0, 1),
    ]


def test_login_funnel_requires_steps_in_order(make):
    steps = {1: "GET POST", 2: "POST GET", 3: "GET POST", 4: "GET POST", 5: "POST"}
    requests = [
        (client, at(minutes=minute), method, "/login")
        for client, methods in steps.items()
        for minute, method in enumerate(methods.split())
    ]
    deadline = at(minutes=31)
    too_early = at(seconds=59)
    too_late = at(minutes=31, microseconds=1)
    login_ts = {1: deadline, 2: deadline, 3: too_early, 4: too_late, 5: NOON}
    funnel = visits.login_funnel(
        make("requests", "client_id ts http_method path", *requests),
        make(
            "logins",
            "client_id ts succeeded",
            *[(*login, True) for login in login_ts.items()],
        ),
    )
    assert rows(funnel) == [(TODAY, 5, 4, 3, 1)]


def test_adjacent_sessions_are_not_concurrent(make):
    times = [NOON, at(minutes=30), at(hours=11, minutes=30), at(hours=11, minutes=45)]
    requests = make("requests", "client_id ts", *enumerate(times))
    assert rows(visits.concurrent_sessions(requests)) == [
        (TODAY, 4, 2, at(hours=11, minutes=45)),
        (TOMORROW, 1, 1, datetime(2025, 10, 2)),
    ]


def test_active_clients_include_days_without_requests(make):
    requests = make(
        "requests", "client_id ts", (1, NOON), (1, at(days=1)), (2, at(days=8))
    )
    counts = [row[1:] for row in rows(audience.active_clients(requests))]
    assert counts == [(1, 1, 1, 1), (1, 1, 1, 0), *[(0, 1, 1, 0)] * 6, (1, 1, 2, 1)]


def test_request_rate_window_includes_ties_and_excludes_lower_bound(make):
    seconds = [-30, 10, 30, 30, 200, 200, 200]
    requests = make(
        "requests", "ip ts", *[("192.0.2.1", at(seconds=s)) for s in seconds]
    )
    peaks = security.request_rate_peaks(requests, limit=2)
    assert rows(peaks) == [("192.0.2.1", 7, 3, at(seconds=30), 5)]


def test_failed_login_burst_ends_on_success_or_long_gap(make):
    attempts = [
        (0, False),
        (10, False),
        (20, True),
        (21, False),
        (22, False),
        (33, False),
    ]
    records = [(5, at(minutes=minute), succeeded) for minute, succeeded in attempts]
    logins = make("logins", "account_id ts succeeded", *records)
    bursts = security.failed_login_bursts(logins, min_failures=2)
    assert rows(bursts, "first_login_id", "n_failures", "then_succeeded") == [
        (1, 2, True),
        (4, 2, False),
    ]


def test_admin_access_audit_uses_account_state_at_request_time(make):
    admin_requests = [(1, at(hours=hour), 200, "/admin/") for hour in (-1, 0, 1, 2, 3)]
    audit = security.admin_access_audit(
        make("requests", "client_id ts status path", *admin_requests),
        make("logins", "client_id account_id ts succeeded", (1, 1, NOON, True)),
        make("accounts", "is_staff is_active", (True, True)),
        make(
            "account_edits",
            "account_id edited_at op is_staff is_active",
            (1, at(hours=3), "delete"),
            (1, at(hours=2), "change", True, None),
            (1, at(hours=1), "change", False, True),
        ),
    )
    verdicts = [verdict for _, _, verdict in rows(audit)]
    assert verdicts == ["anonymous", "allowed", "not_staff", "inactive", "no_account"]


def test_history_skips_noop_edits_and_keeps_zero_duration_versions(make):
    edits = make(
        "account_edits",
        "account_id edited_at op username",
        (1, at(hours=1), "change", "ann"),
        (1, at(hours=2), "change", "Ann"),
        (1, at(hours=2), "delete"),
        (1, at(hours=3), "delete"),
        (1, at(hours=4), "add", "Ann"),
    )
    history = build_account_versions(make("accounts", "username", ("ann",)), edits)
    assert rows(history, "version", "valid_from", "valid_to", "username") == [
        (1, None, at(hours=2), "ann"),
        (2, at(hours=2), at(hours=2), "Ann"),
        (3, at(hours=4), None, "Ann"),
    ]


def test_identity_groups_distinguish_client_and_account_with_same_id(make):
    edges = [(1, 2, True), (1, 3, True), (4, 3, True), (2, 1, True), (2, 3, False)]
    groups = accounts.identity_groups(
        make("logins", "client_id account_id succeeded", *edges)
    )
    assert rows(groups) == [(1, 1, 1, 1), (2, 2, 2, 2), (3, 2, 2, 2)]


def test_typos_map_to_most_common_domain_at_edit_distance_one(make):
    # These email addresses are synthetic.
    known_domains = ["mail.test", "mail.test", "mall.test"]
    posted_domains = ["maíl.test", "ail.test", "mall.tests", "mial.test", "mall.test"]
    typos = posts.email_domain_typos(
        make(
            "form_posts", "body", *[(f"email=a@{domain}",) for domain in posted_domains]
        ),
        make("accounts", "email", *[(f"b@{domain}",) for domain in known_domains]),
    )
    assert rows(typos) == [
        ("ail.test", "mail.test", 1, 2),
        ("mall.tests", "mall.test", 1, 1),
        ("maíl.test", "mail.test", 1, 2),
    ]


def test_redirect_chains_classify_all_outcomes(make):
    fetches = [
        ("a", 301, "b"),
        ("b", 302, "c"),
        ("c", 301, "a"),
        ("c", 200, "a"),
        ("d", 301, "e"),
    ]
    fetches += [
        ("e", None, None),
        ("f", 301, "unseen"),
        ("g", 301, "h"),
        ("h", 301, "h"),
    ]
    pages = make(
        "site_pages",
        "fetched_at url status redirect_to",
        *[(NOON, *f) for f in fetches],
    )
    assert rows(site_graph.redirect_chains(pages)) == [
        ("a", "ok", "c", 2),
        ("b", "ok", "c", 1),
        ("d", "dead", "e", 1),
        ("f", "not_fetched", "unseen", 1),
        ("g", "loop", None, None),
        ("h", "loop", None, None),
    ]
