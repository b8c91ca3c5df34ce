"""Unit tests for the operators. All addresses and passwords are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from footfall import operators
from footfall.operators.counting import count_distinct_ids
from footfall.operators.policy import flag_similar_to_owners
from tests.support import NOON, at, make_df, rows, table


def collect_added_column(spark, operator, cases: dict, column: str, *args) -> dict:
    """Apply ``operator`` and map each key of ``cases`` to ``column``, checking the row count."""
    df = make_df(spark, "value string", [(value,) for value in cases])
    result = operator(df, "value", *args).select("value", column).collect()
    assert len(result) == len(cases)
    return dict(result)


def test_decode_forms_follows_the_given_schema(spark):
    df = make_df(spark, "text string", [("q=a+b&all",), ("q=%zz",), (None,)])
    decoded = operators.decode_forms(df, "text", {"q": "text", "all": "checkbox"})
    assert rows(decoded) == [
        (None, None, None),
        ("q=%zz", None, False),
        ("q=a+b&all", "a b", True),
    ]
    with pytest.raises(ValueError, match="radio"):
        operators.decode_forms(df, "text", {"q": "radio"})


def test_validate_required(spark):
    df = make_df(
        spark, "n int, a string, b int", [(1, None, None), (2, "", 0), (3, " ", 1)]
    )
    validated = operators.validate_required(df, ["b", "a"])
    assert rows(validated, "n", "missing") == [(1, ["b", "a"]), (2, ["a"]), (3, [])]


def test_validate_email_ignores_surrounding_whitespace(spark):
    cases = {
        "\ta@b \r\n": True,
        "a b@c": False,
        "\x0ba@b": False,
        " ": None,
        "": None,
        None: None,
    }
    assert (
        collect_added_column(spark, operators.validate_email, cases, "email_valid")
        == cases
    )


def test_flag_too_short_counts_code_points(spark):
    cases = {"mậtkhẩu": True, "🔑" * 7: True, "abcdefgh": False, "": True, None: None}
    assert (
        collect_added_column(spark, operators.flag_too_short, cases, "too_short")
        == cases
    )


def test_flag_all_digits(spark):
    cases = {"123": True, "123\n": False, "１２３": False, "": False, None: None}
    assert (
        collect_added_column(spark, operators.flag_all_digits, cases, "all_digits")
        == cases
    )


def test_flag_common_does_not_duplicate_rows(spark):
    words = make_df(spark, "word string", [("password",), (" PASSWORD",), (None,)])
    cases = {" Password ": True, "password\t": False, "other": False, None: None}
    assert (
        collect_added_column(spark, operators.flag_common, cases, "is_common", words)
        == cases
    )


@pytest.mark.parametrize(
    ("password", "detail", "expected"),
    [
        ("abc", "CBA", True),
        ("aab", "abb", False),
        ("abcdefgxyz", "abcdefgpqr", True),
        ("abcdefwxyz", "abcdefgpqr", False),
        ("Annabel1", "annabel@a-very-long-domain.example", True),
        ("", "", False),
        ("abc", None, False),
        (None, "abc", None),
    ],
)
def test_flag_similar(spark, password, detail, expected):
    df = make_df(spark, "password string, detail string", [(password, detail)])
    assert (
        operators.flag_similar(df, "password", ["detail"]).first().too_similar
        is expected
    )


def test_passwords_are_compared_with_all_owners_sharing_join_key(spark, either_size):
    names = [
        ("shared", name) for name in ("alpha", "bravo", "charlie", "delta", "foxtrot")
    ]
    owners = make_df(
        spark, "key string, name string", [*names, (None, "zulu"), ("own", "zulu")]
    )
    expected = [
        (None, "zulu", False),
        ("own", "zulu", True),
        ("shared", None, None),
        ("shared", "Foxtrot1", True),
        ("shared", "Foxtrot1", True),
        ("shared", "ahpla", True),
        ("shared", "zulu", False),
    ]
    posts = make_df(spark, "key string, password string", expected)
    assert (
        rows(flag_similar_to_owners(posts, "password", "key", owners, ["name"]))
        == expected
    )


@pytest.mark.parametrize("percent", [50, 70, 90])
def test_signature_similarity_join_matches_brute_force(spark, as_if_large, percent):
    rng = Random(percent)
    alphabet = [chr(code) for code in range(0x4E00, 0x4E50)]

    def mutate(name: str) -> str:
        retained = [c for c in name if rng.random() < percent / 100 + 0.05]
        return "".join(
            retained
            + rng.choices(alphabet, k=rng.randint(0, len(name) * (110 - percent) // 50))
        )

    def is_similar(a: str, b: str) -> bool:
        return 200 * (Counter(a) & Counter(b)).total() >= percent * (len(a) + len(b))

    names = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 30), 47, 48, 70]
    ]
    passwords = sorted({mutate(name) for name in names for _ in range(12)})
    expected = [
        ("k", word, any(is_similar(word, name) for name in names)) for word in passwords
    ]
    assert 0.1 < sum(similar for *_, similar in expected) / len(expected) < 0.95
    owners = make_df(spark, "key string, name string", [("k", name) for name in names])
    posts = make_df(spark, "key string, password string", expected)
    assert (
        rows(
            flag_similar_to_owners(posts, "password", "key", owners, ["name"], percent)
        )
        == expected
    )


def test_first_matching_route_wins(spark, either_size):
    routes = make_df(
        spark,
        "priority bigint, kind string, pattern string, handler string, template string",
        [
            (4, "exact", "/admin/users/", "hidden", "hidden.html"),
            (3, "exact", "/login", "login", "login.html"),
            (1, "prefix", "/admin/", "admin", None),
            (2, "prefix", "/5%_", "offer", None),
        ],
    )
    handlers = {"/admin/users/": "admin", "/login": "login", "/5%_x": "offer"}
    handlers |= dict.fromkeys(["/login/", "/Login", "/admin", "/5ab", "", None])
    assert (
        collect_added_column(
            spark, operators.resolve_routes, handlers, "handler", routes
        )
        == handlers
    )
    templates = {"/admin/users/": None, "/login": "login.html"}
    assert (
        collect_added_column(
            spark, operators.resolve_routes, templates, "template", routes
        )
        == templates
    )


@pytest.mark.parametrize("n_routes", [12, 150, 1_500])
def test_resolve_routes_matches_linear_search_for_any_table_size(spark, n_routes):
    rng = Random(n_routes)

    def random_string(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("/a.|\\\n 🔑", k=rng.randint(min_length, max_length))
        )

    rules = [
        (rng.choice(["exact", "prefix"]), random_string(2, 4)) for _ in range(n_routes)
    ]
    rules += [("exact", ""), ("exact", "/"), ("prefix", "/")]
    records = [
        {"priority": n, "kind": kind, "pattern": pattern, "handler": str(n)}
        for n, (kind, pattern) in enumerate(rules)
    ]

    def find_handler(path: str) -> str | None:
        for n, (kind, pattern) in enumerate(rules):
            if path == pattern or (kind == "prefix" and path.startswith(pattern)):
                return str(n)
        return None

    cases = {
        path: find_handler(path) for path in (random_string(0, 5) for _ in range(2_000))
    }
    routes = table(spark, "routes", rng.sample(records, len(records)))
    assert (
        collect_added_column(spark, operators.resolve_routes, cases, "handler", routes)
        == cases
    )


@pytest.mark.parametrize(
    "long_patterns", [[], ["a" * 2_000]], ids=["all short", "one long"]
)
def test_resolve_routes_matches_linear_search_for_nested_prefixes(
    spark, either_size, long_patterns
):
    rng = Random(7)
    stems = ["".join(rng.choices("ab", k=25)) for _ in range(12)]
    patterns = [
        *(rng.choice(stems)[: rng.randint(3, 22)] for _ in range(40)),
        *long_patterns,
        "",
    ]
    records = [
        {"priority": n, "kind": "prefix", "pattern": pattern, "handler": pattern}
        for n, pattern in enumerate(patterns)
    ]
    paths = {
        stem[:n] + suffix
        for stem in stems
        for n in range(26)
        for suffix in ("", "c" * 20)
    }
    paths.add("a" * 2_001)
    cases = {path: next(p for p in patterns if path.startswith(p)) for path in paths}
    routes = table(spark, "routes", records)
    assert (
        collect_added_column(spark, operators.resolve_routes, cases, "handler", routes)
        == cases
    )


@pytest.mark.parametrize("length", [5, 2_000])
def test_resolve_routes_accepts_non_nullable_columns(spark, length):
    routes = spark.sql(
        f"""
        SELECT priority, 'prefix' AS kind, pattern, pattern AS handler, '' AS template
        FROM VALUES (1, 'a'), (2, 'bb'), (3, repeat('c', {length})) AS t(priority, pattern)"""
    )
    cases = {"ab": "a", "cc": None, "c" * 2_001: "c" * length}
    assert (
        collect_added_column(spark, operators.resolve_routes, cases, "handler", routes)
        == cases
    )


def test_special_characters_in_patterns_and_handlers_are_literal(spark, either_size):
    texts = [
        "/it's",
        '/"quoted"',
        "/back\\",
        "/${name}",
        "/{x}",
        "/\0",
        "/') OR true --",
        "/é\n🔑",
    ]
    records = [
        {"priority": 2**62 + n, "kind": "prefix", "pattern": text, "handler": text}
        for n, text in enumerate(texts)
    ]
    cases = {f"{text}/more": text for text in texts} | {"/other": None}
    routes = table(spark, "routes", records)
    assert (
        collect_added_column(spark, operators.resolve_routes, cases, "handler", routes)
        == cases
    )


def test_empty_rule_tables_match_nothing(spark):
    df = make_df(spark, "value string", [("/",)])
    routed = operators.resolve_routes(df, "value", table(spark, "routes"))
    assert rows(routed) == [("/", None, None)]
    assert (
        rows(operators.filter_hosts(df, "value", table(spark, "allowed_hosts"))) == []
    )


def test_filter_hosts(spark, either_size):
    allowlist = [".LocalHost", "[::1]", "a.test", "a.test"]
    patterns = make_df(spark, "pattern string", [(pattern,) for pattern in allowlist])
    allowed = ["App.LOCALHOST.", "[::1]:8000", "a.test", "a.test", "localhost"]
    rejected = [
        "notlocalhost",
        "b.a.test",
        "localhost..",
        "localhost.evil.test",
        "",
        None,
    ]
    df = make_df(spark, "host string", [(host,) for host in allowed + rejected])
    assert rows(operators.filter_hosts(df, "host", patterns)) == [
        (host,) for host in allowed
    ]


def test_attach_login_boundary_conditions(spark, either_size):
    logins = make_df(
        spark,
        "login_id bigint, client_id bigint, ts timestamp_ntz",
        [
            (9, 1, NOON),
            (7, 1, NOON),
            (10, 1, at(minutes=-5)),
            (11, None, NOON),
            (12, 2, None),
        ],
    )
    expected = [
        (1, 1, at(minutes=-6), None),
        (2, 1, at(microseconds=-1), 10),
        (3, 1, NOON, 9),
        (4, 1, at(hours=1, microseconds=-1), 9),
        (5, 1, at(hours=1), None),
        (6, 1, None, None),
        (7, None, NOON, None),
        (8, 2, NOON, None),
    ]
    requests = make_df(
        spark, "request_id bigint, client_id bigint, ts timestamp_ntz", expected
    )
    assert (
        rows(operators.attach_login(requests, logins, ttl=timedelta(hours=1)))
        == expected
    )


def test_asof_join_rejects_column_name_collisions(spark):
    logins = table(spark, "logins")
    with pytest.raises(ValueError, match="post_id"):
        operators.attach_login(table(spark, "form_posts"), logins)


def test_assign_ids_is_dense_beyond_32_bits_with_ties_and_nulls(spark, either_size):
    times = [None if n % 3 == 0 else at(seconds=n % 2) for n in range(300)]
    df = make_df(
        spark, "n bigint, ts timestamp_ntz", list(enumerate(times))
    ).repartition(5)
    expected_order = sorted(range(300), key=lambda n: (times[n] or datetime.max, n))
    with_ids = operators.assign_ids(df, ["ts", "n"], start=2**31)
    assert rows(with_ids, "id", "n") == list(enumerate(expected_order, start=2**31))


def test_count_distinct_ids_is_exact_for_64_bit_values(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]
    records = [(None, n, None) for n in ids * 2] + [("k", None, 7)]
    df = make_df(spark, "key string, a bigint, b int", records)
    assert rows(count_distinct_ids(df, ["key"], n_a="a", n_b="b")) == [
        (None, len(ids), 0),
        ("k", 0, 1),
    ]


def test_resolve_links(spark):
    html = """<link\nHREF="static\\a.css"> <img src="{% static 'a.css' %}" data-src="x">
        <!-- <a href="#top"> --> <a href='single'> <a href="../b#c"> <a href="tel:1">"""
    pages = make_df(
        spark, "url string, html string", [("http://h/login#x", html), ("junk", html)]
    )
    links = operators.resolve_links(pages, static_url="/$files/")
    assert rows(links.filter("url <> 'junk'"), "pos", "attribute", "resolved") == [
        (0, "href", "http://h/static/a.css"),
        (1, "src", "http://h/$files/a.css"),
        (2, "href", "http://h/login"),
        (3, "href", "http://h/../b"),
        (4, "href", "tel:1"),
    ]
    assert rows(links.filter("url = 'junk'"), "resolved") == [(None,)] * 4 + [
        ("tel:1",)
    ]


def test_to_utc_handles_dst_transitions_and_unknown_zones(spark):
    expected = [
        (
            1,
            datetime(2024, 3, 10, 2, 30),
            "America/New_York",
            True,
            datetime(2024, 3, 10, 7, 30),
        ),
        (
            2,
            datetime(2024, 11, 3, 1, 30),
            "America/New_York",
            True,
            datetime(2024, 11, 3, 5, 30),
        ),
        (3, NOON, None, True, NOON),
        (4, None, "Asia/Tokyo", True, None),
        (5, NOON, "ROC", True, at(hours=-8)),
        (6, NOON, "EST", True, at(hours=5)),
        *[
            (7, NOON, zone, False, None)
            for zone in ("", "+07:00", "PST", "SystemV/EST5", "utc")
        ],
    ]
    df = make_df(spark, "n int, wall timestamp_ntz, zone string", expected)
    assert rows(operators.to_utc(df, "wall", "zone")) == expected


def test_sessionize_splits_only_when_gap_exceeds_timeout(spark):
    times = [NOON, NOON, at(minutes=30), at(minutes=60, microseconds=1), None]
    df = make_df(
        spark,
        "who string, at timestamp_ntz",
        [*[("a", t) for t in times], (None, NOON)],
    )
    assert rows(operators.sessionize(df, "who", "at")) == [
        ("a", NOON, at(minutes=60), 3),
        ("a", at(minutes=60, microseconds=1), at(minutes=90, microseconds=1), 1),
    ]
