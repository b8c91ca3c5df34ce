"""A small edge-case dataset: ties, boundary values, nulls, duplicates, hot keys and unusual text.

All addresses, passwords and malformed lines here are synthetic test data.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import NOON

MICROSECOND = timedelta(microseconds=1)

# Timestamps cluster around midnights, cutoffs and DST transitions, some exactly 14 days apart.
ANCHOR_TIMES = [
    datetime(2025, 10, 5, 2),
    datetime(2025, 10, 12),
    datetime(2025, 10, 26),
    datetime(2025, 10, 29, 6),
    datetime(2025, 11, 2, 6),
    datetime(2025, 11, 3),
    datetime(2025, 11, 9),
]
ROUTES = [
    (30, "exact", "/login", "login", "login.html"),
    (10, "prefix", "/static/", "static", None),
    (20, "prefix", "/admin/", "admin", None),
    (25, "exact", "/admin/people/", "people", "people.html"),
    (5, "exact", "/", "home", "home.html"),
    (40, "exact", "/login", "old_login", "old.html"),
    (50, "exact", "/docs/", "index", "index.html"),
    (60, "prefix", "/docs/", "docs", "docs.html"),
    (70, "prefix", "/50%_", "docs", "offer.html"),
    (-1, "prefix", "/tệp/🔑", "files", "files.html"),
    (90, "prefix", "/docs/old/", "never", None),
]
ALLOWED_HOSTS = [".Site.example", "www.site.example", "[::1]", "127.0.0.1", "127.0.0.1"]
PATHS = (
    [
        "/",
        "/login",
        "/login",
        "/login",
        "/admin/",
        "/admin/people/",
        "/docs/",
        "/docs/a",
    ]
    * 2
    + [
        "/static/a.css",
        "/static/A.css",
        "/static/",
        "/static/gone.js",
        "/Login",
        "/login/",
    ]
    + [
        "/admin",
        "/DOCS/a",
        "/50%_off",
        "/50x_",
        "/tệp/🔑1",
        "",
        "login",
        '/"\\\n',
        None,
    ]
)
HOSTS = (
    [
        "www.site.example",
        "site.example",
        "A.Site.Example.:443",
        "[::1]:8000",
        "127.0.0.1",
    ]
    * 2
    + [
        "notsite.example",
        "site.example..",
        "site.example:",
        "site.example:1:2",
        "site.example\n",
    ]
    + [
        " site.example",
        "Other.Test.:80",
        "other.test",
        "[::2]",
        "SÍTE.example",
        ".",
        "",
        None,
    ]
)
QUERIES = (
    [
        "utm_source=Mail",
        "utm_source=a&utm_source=",
        "utm_source=5%",
        "xutm_source=a&utm_source",
    ]
    + [
        "email=Ann.Lee%40mail.test&password=x",
        "email=bo@post.test&password=",
        "password=x",
    ]
    + [
        "utm_source=%E9t%C3%A9",
        "q=a+b&q=a%20b&q=%zz",
        "=x&&q&q=&r=a=b",
        "q=%+1",
        "",
        None,
        None,
    ]
)
REFERRERS = [
    "https://Find.Test.:8080/a",
    "http://find.test?r=1",
    "https://find.test#x",
    "https:///a",
] + ["https://m.site.example/", "HTTP://loud.test/", "app://reader", "-", "", None]
ZONES = [
    "America/New_York",
    "Europe/Berlin",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "UTC",
]
UNKNOWN_ZONES = ["utc", "+07:00", "Nowhere/Unset", ""]
# These email addresses and passwords are synthetic test data.
EMAILS = [
    "ann.lee@mail.test",
    " Ann.Lee@Mail.Test\t",
    "bo@post.test",
    "đan@maíl.test",
    "",
    None,
]
POSTED_EMAILS = [
    "ann.lee%40mail.test",
    "+ANN.LEE@mail.test%0D%0A",
    "bo%40post.test",
    "x%40mall.test",
    "+",
] + [
    "x@mail.tes",
    "x@mmail.test",
    "x@ma%C3%ADl.tests",
    "x@mial.test",
    "a@@b",
    "a@",
    "%zz",
    "",
]
PASSWORDS = (
    [
        "PassWord",
        "+password+",
        "12345678",
        "123%0A",
        "short",
        "eelnna",
        "ann.lee%40mail",
    ]
    + [
        "Vt-Kw-Jz-9",
        "Vt-Kw-Jz-9",
        "m%E1%BA%ADtkh%E1%BA%A9u",
        "%F0%9F%94%91" * 7,
        "caf%E9caf%E9",
    ]
    + ["a=b", "%", "+", ""]
)
# These console log lines, including the malformed ones, are synthetic test data.
LOG_LINES = [
    '[03/Oct/2025 14:05:09] "GET /login?next=%2F?x HTTP/1.1" 200 5120',
    '[29/Feb/2024 23:59:59] \x1b[31;1m"POST /a? HTTP/2.0" 500 -\x1b[0m \r',
    '[03/Oct/2025 00:00:00] "GET "\t🔑 HTTP/1.0" 007 999999999999999999',
    '[29/Feb/2025 14:05:09] "GET / HTTP/1.1" 200 1',
    '[03/Oct/2025 24:00:00] "GET / HTTP/1.1" 200 1',
    '[03/Oct/2025 14:05:60] "GET / HTTP/1.1" 200 1',
    '[03/OCT/2025 14:05:09] "GET / HTTP/1.1" 200 1',
    '[03/Oct/2025 14:05:09] "get / HTTP/1.1" 200 1',
    '[03/Oct/2025 14:05:09] "GET /a b HTTP/1.1" 200 1',
    '[03/Oct/2025 14:05:09] "GET / HTTP/1.1" ２００ 1',
    '[03/Oct/2025 14:05:09] "GET / HTTP/1.1" 200 9999999999999999999',
    ' [03/Oct/2025 14:05:09] "GET / HTTP/1.1" 200 1',
    *["Traceback", "\x1b[0m \t", "\x0b", "", None],
]
URLS = (
    [
        "https://site.example",
        "https://site.example/",
        "http://site.example:8000/",
        "no-scheme",
    ]
    + ["https://site.example?x=/y", "https://site.example/docs/a?p=1#top"]
    + ["https://site.example/docs/"]
    + [f"https://site.example/docs/{n}" for n in range(25)]
)
LINK_REFS = (
    [
        "{% static 'a.css' %}",
        "\\static\\gone.js?v=1",
        "static/a.css",
        "//cdn.test/x",
        "?p=2",
        "#",
    ]
    + [
        "",
        "HTTPS://CDN.Test.:8443?x",
        "https://site.example:443/static/a.css",
        "mailto:a@b",
    ]
    + ["../up", "/", "/nowhere", "a b&amp;c", "http://m.site.example/"]
    + ["https://site.example?q=/static/", "http://"]
)
HTML_SNIPPETS = [
    '<FORM\nMETHOD="Post"><input data-name="x" NAME="P" name="q" type="Number" required/></FORM>',
    '<form method="post"><input type="hidden" name="csrf_Token"><input type="password"></form>',
    '<form><input type="Password" required></form>',
    '<form method=post><form method="put"><input placeholder="not required" type><input></form>',
    "<formula><input name='single' required='' type='x' type=\"late\"><inputs></form>",
    '<form title="a method=\'x\'"><input\tname="" aria-required="true" type=""><input/required>',
    '</form><input name="outside"><a data-src="/no" href=\'/single\' href = "/spaced">',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the records for every site table, keyed by table name."""
    generator = _RowGenerator(seed)
    requests = [generator.request(n) for n in generator.ids(900)]
    posts = [generator.post(n, generator.choice(requests)) for n in generator.ids(400)]
    route_columns = ("priority", "kind", "pattern", "handler", "template")
    return {
        "requests": generator.with_copies(requests),
        "form_posts": generator.with_copies(posts),
        "logins": [
            generator.login(n, generator.choice(posts)) for n in generator.ids(500)
        ],
        "accounts": [generator.account(n) for n in range(1, 16)],
        "account_edits": generator.with_copies(
            [generator.edit(n) for n in generator.ids(90)]
        ),
        "site_pages": [generator.page(n) for n in generator.ids(60)],
        "access_lines": [
            {"line_id": n, "node": "edge", "raw_line": line}
            for n, line in enumerate(LOG_LINES * 2)
        ],
        "bot_labels": [
            {
                "client_id": n,
                "is_bot": generator.choice([True, False, None]),
                "holdout": n % 3 == 0,
            }
            for n in range(1, 50, 2)
        ],
        "routes": [dict(zip(route_columns, route)) for route in ROUTES],
        "allowed_hosts": [{"pattern": pattern} for pattern in ALLOWED_HOSTS],
        "common_values": [
            {"word": w} for w in ("password", " PASSWORD ", "12345678", " ", None)
        ],
        "static_files": [
            {"file_path": path, "app": app, "size_bytes": 10}
            for path, app in (
                ("a.css", "site"),
                ("a.css", "admin"),
                ("unused.png", "site"),
            )
        ],
    }


class _RowGenerator(Random):
    def ids(self, n: int) -> list[int]:
        return self.sample(range(2 * n), n)

    def mostly(self, value):
        return value if self.random() < 0.93 else None

    def hot_key(self, n_keys: int) -> int:
        return 1 if self.random() < 0.4 else self.randint(2, n_keys)

    def time(self) -> datetime:
        minutes = self.choice([-60, -30, -10, -1, 0, 0, 0, 1, 5, 10, 30, 60, 90])
        return self.choice(ANCHOR_TIMES) + timedelta(minutes=minutes) + self.nudge()

    def nudge(self) -> timedelta:
        return self.choice([-1, 0, 0, 0, 1]) * MICROSECOND

    def with_copies(self, records: list[dict]) -> list[dict]:
        with_duplicates = (
            records + self.choices(records, k=len(records) // 10) + records[:1] * 30
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def request(self, request_id: int) -> dict:
        ts = self.time()
        delay = (
            timedelta(hours=self.choice([0, 0, 0.01, 0.01, 0.5, 1, 96, -1]))
            + self.nudge()
        )
        return {
            "request_id": request_id,
            "ts": self.mostly(ts),
            "logged_at": ts + delay,
            "client_id": self.mostly(self.hot_key(30)),
            "ip": self.mostly(f"192.0.2.{self.hot_key(4)}"),
            "http_method": self.mostly(self.choice(["GET", "GET", "POST", "get"])),
            "host": self.choice(HOSTS),
            "path": self.choice(PATHS),
            "query_string": self.choice(QUERIES),
            "status": self.mostly(
                self.choice([200] * 6 + [99, 304, 400, 499, 500, 500, 599, 600])
            ),
            "bytes_sent": self.mostly(self.choice([0, 1, 2**33])),
            "duration_ms": self.mostly(self.choice([0, 1, 2, 50, 900, 2**31 - 1])),
            "referrer": self.choice(REFERRERS),
            "user_agent": self.mostly(self.choice(["Browser/1.0", "somebot/2.0", ""])),
            "local_ts": self.mostly(ts + timedelta(hours=self.choice([0, 2, -5]))),
            "tz": self.mostly(self.choice(ZONES * 3 + UNKNOWN_ZONES)),
        }

    def post(self, post_id: int, request: dict) -> dict:
        email = self.choice(
            [self.choice(POSTED_EMAILS), f"new{self.randrange(40)}%40mail.test"]
        )
        pairs = [f"email={email}", f"password={self.choice(PASSWORDS)}"]
        pairs = [pair for pair in pairs if self.mostly(True)]
        extra_pairs = [
            "remember",
            "remember=off",
            "email",
            "password=%g1",
            "xemail=a",
            "Email=b",
            "",
        ]
        pairs += self.choices(extra_pairs, k=self.choice([0, 0, 1, 2]))
        return {
            "post_id": post_id,
            "request_id": self.mostly(self.mostly(request["request_id"]) or -post_id),
            "ts": self.mostly(request["ts"]),
            "client_id": request["client_id"],
            "body": self.mostly("&".join(self.sample(pairs, len(pairs)))),
        }

    def login(self, login_id: int, post: dict) -> dict:
        delay = timedelta(minutes=self.choice([0, 0, 5, 10])) + self.nudge()
        account_id = self.hot_key(24)
        return {
            "login_id": login_id,
            "ts": self.mostly((post["ts"] or self.time()) + delay),
            "client_id": self.mostly(
                self.choice([account_id] * 5 + [self.hot_key(30)])
            ),
            "account_id": self.mostly(account_id),
            "succeeded": self.random() < 0.25,
            "post_id": self.mostly(post["post_id"]),
        }

    def account(self, account_id: int) -> dict:
        return {
            "account_id": account_id,
            "username": self.choice(["ann_lee", "Ann_Lee", "shorty"]),
            "first_name": self.choice(["Ann", "Mật Khẩu", "", None]),
            "last_name": self.choice(["Lee", "Vt-Kw", "🔑" * 6, None]),
            "email": self.choice(EMAILS),
            "is_staff": self.random() < 0.6,
            "is_active": self.random() < 0.7,
            "date_joined": NOON - timedelta(days=account_id),
            "last_login": self.choice(
                [None, NOON, self.time(), ANCHOR_TIMES[-1] + timedelta(days=1)]
            ),
        }

    def edit(self, edit_id: int) -> dict:
        return {
            "edit_id": edit_id,
            "account_id": self.hot_key(28),
            "edited_at": self.time(),
            "op": self.choice(["add", "change", "change", "delete"]),
            "username": self.mostly(self.choice(["ann_lee", "ann_lee", "Ann_Lee"])),
            "email": self.choice([EMAILS[0], EMAILS[0], None]),
            "is_staff": self.mostly(self.random() < 0.8),
            "is_active": self.mostly(self.random() < 0.9),
        }

    def page(self, page_id: int) -> dict:
        refs = self.choices(LINK_REFS, k=3) + [
            f"/docs/{self.randrange(28)}",
            str(self.randrange(25)),
        ]
        attributes = [" href", "\nHREF", "\tsrc", " Src"]
        fragments = [
            f'<a{self.choice(attributes)}="{ref}">' for ref in refs
        ] + self.choices(HTML_SNIPPETS, k=3)
        return {
            "page_id": page_id,
            "url": self.choice(URLS),
            "fetched_at": self.choice(ANCHOR_TIMES[:2]),
            "status": self.mostly(self.choice([200, 299, 301, 302, 399, 404])),
            "redirect_to": self.choice([None, self.choice(URLS), self.choice(URLS)]),
            "html": self.mostly("".join(self.sample(fragments, len(fragments)))),
        }
