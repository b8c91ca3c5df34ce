from random import Random

from footfall.llm.url_filters import extract_url_aliases, filter_urls
from tests.llm.support import with_extra_columns
from tests.support import make_df, rows

RULES_SCHEMA = "verdict string, host string, path string"
ALIASES_SCHEMA = "url string, target string"


def run_url_filter(spark, urls, rules, aliases=()):
    pages = with_extra_columns(
        make_df(spark, "url string", [(url,) for url in urls]), "Host address root"
    )
    return filter_urls(
        pages,
        make_df(spark, RULES_SCHEMA, rules),
        make_df(spark, ALIASES_SCHEMA, list(aliases)),
    )


def test_longest_rule_match_agrees_with_brute_force(spark):
    rng = Random(5)

    def generate_address(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_parts)))

    def match_longest_rule(host: str, path: str) -> tuple:
        matches = [
            (-len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *min(matches, default=(0, "allow", None))[1:]

    rules = [(rng.choice(["allow", "block"]), *generate_address(3)) for _ in range(60)]
    addresses = sorted({generate_address(4) for _ in range(500)})
    urls = [f"https://{host.upper()}{path}?q=/a#b" for host, path in addresses]
    verdicts_df = run_url_filter(
        spark,
        urls,
        rules * 2 + [(None, "a", "/"), ("block", None, "/"), ("block", "a", None)],
    )
    assert rows(verdicts_df, "host", "path", "verdict", "rule") == [
        match_longest_rule(*address) for address in addresses
    ]


def test_block_propagation_matches_reference_connected_components(spark):
    rng = Random(6)
    verdict_by_host = {"bad": "block", "good": "allow"}
    hosts = rng.choices(["bad", "good", "other"], [1, 2, 12], k=300)
    addresses = [f"{host}/{n}" for n, host in enumerate(hosts)]
    edges = [rng.sample(addresses, 2) for _ in range(170)]
    components = {address: {address} for address in addresses}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    expected = []
    for host, address in zip(hosts, addresses, strict=True):
        blocked = [
            alias
            for alias in components[address]
            if alias.startswith("bad") and host == "other"
        ]
        verdict = verdict_by_host.get(host, "block" if blocked else "allow")
        expected.append((f"http://{address}", verdict, min(blocked, default=None)))
    rules = [(verdict, host, "/") for host, verdict in verdict_by_host.items()]
    aliases = [(f"http://{src}", f"https://{dst}") for src, dst in edges]
    verdicts_df = run_url_filter(spark, [url for url, _, _ in expected], rules, aliases)
    assert rows(verdicts_df, "url", "verdict", "blocked_alias") == sorted(expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    chain = [f"http://hop.test/{n}" for n in range(20)] + ["http://bad.test/end"]
    aliases = [
        *zip(chain, chain[1:]),
        ("https://BAD.test/moved#top", "http://mirror.test/"),
        ("http://good.test/x", "http://bad.test/end"),
        ("http://other.test/a", "http://other.test/b"),
        (None, "http://bad.test/end"),
        ("junk", "http://bad.test/end"),
    ]
    expected = [
        (None, None, "allow", None),
        ("http://bad.test/end", "bad.test/", "block", None),
        ("http://good.test/x", "good.test/", "allow", None),
        ("http://hop.test/0?page=2", None, "allow", None),
        ("http://mirror.test/", None, "block", "bad.test/moved"),
        ("http://other.test/a", None, "allow", None),
        ("https://hop.test/0#part", None, "block", "bad.test/end"),
        ("https://hop.test/0#part", None, "block", "bad.test/end"),
        ("junk", None, "allow", None),
    ]
    verdicts_df = run_url_filter(spark, [url for url, *_ in expected], rules, aliases)
    assert rows(verdicts_df, "url", "rule", "verdict", "blocked_alias") == expected


def test_handles_edge_case_urls_and_column_name_collisions(spark):
    long_host = "a." * 50_000 + "test"
    urls = [
        "",
        "://",
        "x://É.TEST:80/A",
        "x://test?/a",
        f"x://{long_host}/{'b' * 99_999}",
    ]
    verdicts_df = run_url_filter(spark, urls, [("block", "TEST", "/")])
    assert verdicts_df.columns[:5] == ["url", "address", "root", "a.b c", "host"]
    assert rows(verdicts_df, "host", "verdict") == [
        ("", "allow"),
        ("", "allow"),
        (long_host, "block"),
        ("test", "allow"),
        ("É.test:80", "allow"),
    ]


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    cases = {
        '<LINK href="/c?a=1&amp;b=2#x" REL="canonical">': "http://h.test/c?a=1&b=2",
        "<link rel='alternate canonical' href=//o.test/d>": "http://o.test/d",
        '<link rel=canonical href="../../../up/./e?p=/../">': "http://h.test/up/e?p=/../",
        """<meta http-equiv="Refresh" content="0; URL='next'">""": "http://h.test/a/next",
        '<meta content="5;https://r.test/" http-equiv=refresh>': "https://r.test/",
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="/s.css">': None,
        '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"': None,
        None: None,
    }
    pages = [(url, html) for html in cases for url in ("http://h.test/a/b", None)]
    aliases_df = extract_url_aliases(make_df(spark, "url string, html string", pages))
    assert [target for _, target in rows(aliases_df)] == sorted(
        filter(None, cases.values())
    )
