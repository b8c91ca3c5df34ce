"""Test reports against hand-computed results, covering nulls, ties, duplicates and boundaries.

All addresses and passwords are synthetic test data.
"""

from datetime import date, datetime

from footfall.models.next_route import fit_next_route_model
from footfall.reports import (
    accounts,
    audience,
    pages,
    posts,
    routing,
    security,
    traffic,
    visits,
)
from tests.support import NOON, at, rows

TODAY = date(2025, 10, 1)
TOMORROW = date(2025, 10, 2)
SITE = "http://site.test"


def twice(df):
    """Return the DataFrame with every row duplicated."""
    return df.union(df)


def routes(make):
    route_rows = [
        ("exact", "/", "home"),
        ("exact", "/login", "login"),
        ("prefix", "/docs/", "docs"),
    ]
    return make("routes", "kind pattern handler", *route_rows)


def make_allowed_hosts(make):
    return make(
        "allowed_hosts", "pattern", (".Site.test",), ("site.test",), ("only.test",)
    )


def make_fetches(make, *values):
    """Build ``site_pages`` from ``(path, status, html)`` tuples.

    All fetches share one timestamp, so later rows count as newer.
    """
    return make(
        "site_pages",
        "fetched_at url status html",
        *[(NOON, SITE + p, *v) for p, *v in values],
    )


def test_account_activity(make):
    logins = make(
        "logins",
        "client_id ts account_id succeeded",
        *[(7, NOON, 2, True), (7, NOON, 1, True), (7, at(hours=1), 3, False)],
        *[(8, NOON, 1, True), (8, at(hours=1), None, True)],
    )
    requests = make(
        "requests",
        "client_id ts",
        *[(7, ts) for ts in (at(seconds=-1), NOON, at(days=13), at(days=14), None)],
        *[(8, NOON), (8, at(hours=1)), (None, NOON)],
    )
    accounts_df = make("accounts", "", (), (), ())
    assert rows(
        accounts.summarize_account_activity(twice(requests), logins, accounts_df)
    ) == [
        (1, 3, 2, 2, at(days=13)),
        (2, 0, 0, 0, None),
        (3, 0, 0, 0, None),
    ]


def test_duplicate_accounts(make):
    accounts_df = make(
        "accounts",
        "email is_active last_login",
        *[
            ("a@b", False, at(days=9)),
            (" A@b\t", True, None),
            ("a@B", True, NOON),
            ("a@b", True, NOON),
        ],
        *[(email, True, NOON) for email in ("a+1@b", "", " ", None, None)],
    )
    assert rows(accounts.find_duplicate_accounts(accounts_df)) == [
        (n, "a@b", 4, 3) for n in (1, 2, 3, 4)
    ]


def test_broken_links(make):
    links = '<a href="/gone#x"><img SRC="gone"><a href="/dead"><a href="/odd"><a href="/login?a">'
    site_pages = make_fetches(
        make,
        ("/", 200, '<a href="/only-in-the-old-fetch">'),
        ("/", 200, f'{links}<a href="/login/"><a href="https://site.test/elsewhere">'),
        ("/gone", 400, None),
        ("/dead", None, None),
        ("/odd", 399, '<a href="/gone">'),
    )
    assert rows(pages.broken_links(site_pages, routes(make))) == [
        (f"{SITE}/dead", "fetch_failed", 1, 1),
        (f"{SITE}/gone", "fetch_failed", 3, 2),
        (f"{SITE}/login/", "no_route", 1, 1),
    ]


def test_external_hosts(make):
    site_pages = make_fetches(
        make,
        ("/", 200, '<a href="http://old.test/">'),
        (
            "/",
            200,
            '<a href="HTTPS://CDN.test.:8080?x"><img src="//cdn.test/a"><a href="http:///">',
        ),
        (
            "/a",
            200,
            '<a href="http://cdn.test"><a href="http://a.site.test"><a href="ftp://f.test">',
        ),
        ("/b", 200, '<a href="http://sub.only.test/">'),
        ("/c", None, None),
    )
    assert rows(pages.external_hosts(site_pages, make_allowed_hosts(make))) == [
        ("cdn.test", 3, 1, 2),
        ("sub.only.test", 1, 0, 1),
    ]


def test_form_problems(make):
    forms = [
        '<form method="post"><button>Send</button></form>',
        '<FORM METHOD="POST"><textarea name="token"></textarea></form>',
        '<form method="post">{% csrf_token %}<input type="password" required></form>',
        '<form method="post"><input type="hidden" name="csrfmiddlewaretoken"></form>',
        '<form method="post"><!-- {% csrf_token %} --><input type="hidden"></form>',
        '<form><input type="PASSWORD"></form>',
        '<form></form><!-- <form method="post"></form> -->',
    ]
    site_pages = make_fetches(
        make, ("/", 200, "".join(forms)), ("/a", 200, forms[0]), ("/a", None, None)
    )
    assert rows(pages.form_problems(site_pages), "form_pos", "problem") == [
        *[(n, "no_token") for n in (0, 1, 4)],
        (5, "optional_password"),
        (5, "password_in_url"),
    ]


def test_page_weights(make):
    sizes = [
        ("i.png", 10),
        ("big.pdf", 9_000_000),
        ("a.css", 7),
        ("a.css", 10),
        ("old.png", 500),
    ]
    image = '<img src="/static/i.png">'
    site_pages = make_fetches(
        make,
        (
            "/a",
            200,
            f'{image}<a href="/static/big.pdf"><!-- <img src="/static/old.png"> -->',
        ),
        ("/b", 200, f"""{image}{image}<LINK\nhref="{{% static 'a.css' %}}?v=2">"""),
        (
            "/c",
            200,
            '<img src="/static/unknown.png"><img src="http://other.test/static/i.png">',
        ),
        ("/d", 200, image),
        ("/d", None, None),
    )
    assert rows(
        pages.page_weights(
            site_pages, make("static_files", "file_path size_bytes", *sizes)
        )
    ) == [
        (f"{SITE}/a", 1, 10, "/static/i.png"),
        (f"{SITE}/b", 2, 20, "/static/a.css"),
        (f"{SITE}/c", 0, 0, None),
        (f"{SITE}/d", 0, 0, None),
    ]


def test_leaked_passwords(make):
    requests = make(
        "requests",
        "ts query_string",
        (NOON, "email=A%40b&password=x"),
        (at(days=1), "password=y&email=+a@b"),
        (None, "email=unknown@b&password=x"),
        *[
            (NOON, query)
            for query in ("email=c@b&password=", "email=c@b&old_password=x", None)
        ],
        (NOON, "password=x"),
    )
    accounts_df = make(
        "accounts",
        "email is_staff",
        ("a@b", True),
        ("A@B ", False),
        ("c@b", False),
        ("", False),
    )
    assert rows(security.leaked_passwords(twice(requests), accounts_df)) == [
        ("a@b", 2, at(days=1), 1, True),
        ("a@b", 2, at(days=1), 2, False),
        ("unknown@b", 1, None, None, None),
    ]


def test_credential_stuffing(make):
    def make_login_attempts(request_id, n_emails):
        return [
            (request_id, NOON, f"email=u{n}&password=p{n % 2}") for n in range(n_emails)
        ]

    form_posts = make(
        "form_posts",
        "request_id ts body",
        *make_login_attempts(1, 10),
        *[
            (1, NOON, "email=+U0&password=P0"),
            (1, NOON, "email=&password="),
            (1, None, "email=x"),
        ],
        *[
            *make_login_attempts(2, 9),
            (2, at(hours=12), "email=x"),
            *make_login_attempts(3, 10),
            *make_login_attempts(99, 10),
        ],
    )
    requests = make("requests", "ip", ("192.0.2.1",), ("192.0.2.2",), (None,))
    logins = make(
        "logins", "post_id succeeded", (1, True), (1, True), (2, False), (None, True)
    )
    result_df = security.credential_stuffing(twice(form_posts), twice(requests), logins)
    assert rows(result_df) == [(TODAY, "192.0.2.1", 12, 10, 3, 1)]


def test_post_reconciliation(make):
    submissions = [("POST", "/login", ts) for ts in (NOON, None, NOON)]
    non_submissions = [("GET", "/login", NOON), ("POST", "/login/", NOON)]
    requests = make("requests", "http_method path ts", *submissions, *non_submissions)
    form_posts = make(
        "form_posts", "request_id ts", *[(n, at(seconds=1)) for n in (1, 3, 3, 4, None)]
    )
    assert rows(posts.post_reconciliation(twice(requests), twice(form_posts))) == [
        ("no_post", 2, None, None),
        ("no_request", None, 5, at(seconds=1)),
        ("no_request", 4, 4, at(seconds=1)),
        ("shared_request", 3, 2, at(seconds=1)),
        ("shared_request", 3, 3, at(seconds=1)),
    ]


def make_session_requests(make):
    """Build duplicated requests for three sessions: ``/ /login /login``, ``/`` and ``/x``."""
    views = [(1, NOON, "/"), (1, NOON, "/login"), (1, at(minutes=30), "/login")]
    views += [(1, at(hours=1, microseconds=1), "/"), (2, NOON, "/x")]
    excluded_rows = [
        (1, at(minutes=45), "/static/a"),
        (2, NOON, None),
        (2, None, "/"),
        (None, NOON, "/"),
    ]
    return twice(make("requests", "client_id ts path", *views, *excluded_rows))


def test_landing_pages(make):
    assert rows(visits.landing_pages(make_session_requests(make))) == [
        ("/", 2, 1, 4, 900),
        ("/x", 1, 1, 1, 0),
    ]


def test_route_transitions(make):
    assert rows(
        visits.route_transitions(make_session_requests(make), routes(make))
    ) == [
        ("(start)", "home", 2, 2 / 3),
        ("(start)", "unmatched", 1, 1 / 3),
        ("home", "(end)", 1, 0.5),
        ("home", "login", 1, 0.5),
        ("login", "(end)", 1, 0.5),
        ("login", "login", 1, 0.5),
        ("unmatched", "(end)", 1, 1),
    ]


def test_next_route_model(make):
    before_cutoff = at(microseconds=-1)
    transitions = [
        ("/", "/login", before_cutoff),
        ("/", "/docs/a", before_cutoff),
        ("/", "/docs/b", NOON),
    ]
    transitions += [
        ("/", "/login", NOON),
        ("/", "/", NOON),
        ("/login", "/", NOON),
        ("/", None, before_cutoff),
    ]
    views = [
        v
        for n, (src, dst, ts) in enumerate(transitions)
        for v in [(n, at(minutes=-1), src), (n, ts, dst)]
    ]
    model = fit_next_route_model(
        twice(make("requests", "client_id ts path", *views)), routes(make), NOON
    )
    assert rows(model) == [("(start)", "home", "docs", 2, 3, 1)]


def test_session_sources(make):
    requests = make(
        "requests",
        "client_id ts query_string referrer",
        (1, NOON, "utm_source=old&utm_source=News+Letter", "http://other.test/"),
        (1, NOON, "utm_source=second", None),
        (2, NOON, "utm_source=%zz", "https://Other.test.:443#x"),
        (3, NOON, "utm_source=", "http://www.site.test/"),
        (4, NOON, None, "-"),
        (None, NOON, "utm_source=untracked", None),
    )
    assert rows(visits.session_sources(twice(requests), make_allowed_hosts(make))) == [
        ("campaign", "news letter", 1, 2),
        ("direct", "direct", 2, 2),
        ("referral", "other.test", 1, 1),
    ]


def test_weekly_retention(make):
    sunday_night = datetime(2025, 10, 5, 23, 59, 59, 999_999)
    monday = datetime(2025, 10, 6)
    request_rows = [
        (1, at(days=14)),
        (1, sunday_night),
        (2, NOON),
        (3, monday),
        (3, None),
        (None, NOON),
    ]
    assert rows(
        audience.weekly_retention(
            twice(make("requests", "client_id ts", *request_rows))
        )
    ) == [
        (date(2025, 9, 29), 0, 2, 2, 1),
        (date(2025, 9, 29), 2, 1, 2, 0.5),
        (date(2025, 10, 6), 0, 1, 1, 1),
    ]


def test_local_hour_traffic(make):
    dst_overlap_rows = [
        (datetime(2025, 10, 26, hour, 30), "Europe/Berlin", 1) for hour in (0, 1)
    ]
    other_rows = [
        (NOON, None, None),
        (NOON, "UTC", 1),
        (NOON, "", 1),
        (NOON, "utc", 1),
        (None, "UTC", 1),
    ]
    requests = make("requests", "ts tz client_id", *dst_overlap_rows, *other_rows)
    assert rows(traffic.local_hour_traffic(twice(requests))) == [
        ("Europe/Berlin", 7, 2, 2, 1),
        ("UTC", 3, 12, 2, 1),
    ]


def test_log_delays(make):
    log_timestamps = [
        at(microseconds=-1),
        NOON,
        at(minutes=1),
        at(hours=1),
        at(days=1, microseconds=1),
    ]
    deliveries = [
        (n, NOON, logged_at) for n, logged_at in enumerate(log_timestamps)
    ] + [(1, NOON, NOON)] * 2
    requests = make("requests", "request_id ts logged_at", *deliveries, (9, None, NOON))
    assert rows(traffic.log_delays(requests)) == [(TODAY, 5, 2, 1, 2, 1, 1)]


def test_static_file_usage(make):
    static_files = make(
        "static_files",
        "file_path app",
        ("a.css", "web"),
        ("a.css", "admin"),
        ("b", "web"),
    )
    request_rows = [
        ("/static/a.css", 200, 2**33),
        ("/static/a.css", 304, None),
        ("/static/A.css", 404, 9),
    ]
    request_rows += [("/static/", None, None), ("/static", 404, 1), (None, 200, 1)]
    requests = make("requests", "path status bytes_sent", *request_rows)
    assert rows(traffic.static_file_usage(twice(requests), static_files)) == [
        ("", "missing", 0, 1, 0, 0),
        ("A.css", "missing", 0, 1, 0, 9),
        ("a.css", "used", 2, 2, 1, 2**33),
        ("b", "unused", 1, 0, 0, 0),
    ]


def test_top_paths_daily(make):
    views = [
        ("/two", 1),
        ("/two", 2),
        *[("/busy", 1)] * 3,
        ("/a", 1),
        ("/B", 1),
        *[("/none", None)] * 9,
    ]
    requests = make(
        "requests",
        "ts http_method status path client_id",
        *[(NOON, "GET", 200, *view) for view in views],
        *[(at(hours=12), "GET", 200, path, None) for path in ("/", "/static/a", None)],
        *[
            (NOON, "POST", 200, "/a", 3),
            (NOON, "GET", 304, "/a", 3),
            (None, "GET", 200, "/a", 3),
        ],
    )
    assert rows(traffic.top_paths_daily(twice(requests), top=3)) == [
        (TODAY, 1, "/two", 2, 2),
        (TODAY, 2, "/busy", 1, 3),
        (TODAY, 3, "/B", 1, 1),
        (TOMORROW, 1, "/", 0, 1),
    ]


def test_traffic_rollup(make):
    included_rows = [
        ("SITE.test.:80", NOON, 299, 1, 5),
        ("site.test", NOON, None, 1, None),
    ]
    included_rows += [("only.test", at(hours=12), 300, None, 2)]
    excluded_rows = [
        ("a.only.test", NOON, 200, 2, 1),
        (None, NOON, 200, 2, 1),
        ("site.test", None, 200, 2, 1),
    ]
    requests = make(
        "requests",
        "host ts status client_id bytes_sent",
        *included_rows,
        *excluded_rows,
    )
    assert rows(traffic.traffic_rollup(twice(requests), make_allowed_hosts(make))) == [
        (0, None, None, None, 3, 1, 7),
        (1, "only.test", None, None, 1, 0, 2),
        (1, "site.test", None, None, 2, 1, 5),
        (2, "only.test", TOMORROW, None, 1, 0, 2),
        (2, "site.test", TODAY, None, 2, 1, 5),
        (3, "only.test", TOMORROW, 3, 1, 0, 2),
        (3, "site.test", TODAY, 0, 1, 1, 0),
        (3, "site.test", TODAY, 2, 1, 1, 5),
    ]


def test_rejected_hosts(make):
    requests = make(
        "requests",
        "host ip ts",
        *[("Evil.test.:80", "192.0.2.1", at(days=1)), ("evil.test", None, NOON)],
        *[
            (None, "192.0.2.1", None),
            ("", "192.0.2.2", None),
            (" site.test", None, NOON),
        ],
        ("a.b.site.test", "192.0.2.1", NOON),
    )
    assert rows(routing.rejected_hosts(twice(requests), make_allowed_hosts(make))) == [
        ("", 2, 2, None, None),
        (" site.test", 1, 0, NOON, NOON),
        ("evil.test", 2, 1, NOON, at(days=1)),
    ]


def test_unmatched_paths(make):
    request_rows = [
        (path, 1)
        for path in ("", "/docs", "/login/", "/LOGIN", "/Login/", "/docs/a", None)
    ]
    requests = make("requests", "path client_id", *request_rows, ("/docs", None))
    assert rows(routing.unmatched_paths(twice(requests), routes(make))) == [
        ("", 1, 1, "/"),
        ("/LOGIN", 1, 1, "/login"),
        ("/Login/", 1, 1, None),
        ("/docs", 2, 1, "/docs/"),
        ("/login/", 1, 1, "/login"),
    ]


def test_query_parameters(make):
    queries = [
        ("/", "q=a+b&q=a%20b&q&=x&&Q=a=b"),
        ("/", "q=%2&q="),
        ("/", None),
        (None, "q=%zz"),
    ]
    requests = make("requests", "path query_string", *queries)
    assert rows(routing.query_parameters(twice(requests), routes(make))) == [
        ("home", "Q", 1, 1, 0, 1),
        ("home", "q", 2, 5, 1, 2),
        ("unmatched", "q", 1, 1, 1, 0),
    ]
