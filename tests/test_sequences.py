"""Tests for frequent subsequence mining, checked against brute-force enumeration."""

from collections import Counter
from itertools import groupby
from math import comb
from random import Random

from pyspark.sql import functions as F

from footfall.operators.sequences import mine_frequent_subsequences, compress_sequence
from footfall.reports.visit_paths import frequent_visit_paths
from tests.support import at, evaluate, rows


def subsequences(items, max_length: int) -> set[tuple]:
    result = {()}
    for item in items:
        result |= {(*prefix, item) for prefix in result if len(prefix) < max_length}
    return result


def test_compression_preserves_subsequences_up_to_max_length(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("abcde", [60, 30, 8, 1, 1], k=n)) for n in range(1, 400, 7)
    ]
    texts.append("ab" * 5_000 + "c" + "ab" * 5_000 + "d")
    actual = evaluate(
        spark, lambda text: compress_sequence(F.split(text, ""), 3), texts
    )
    assert [subsequences(items, 3) for items in actual] == [
        subsequences(text, 3) for text in texts
    ]
    assert max(map(len, actual)) < comb(5 + 3, 3)


def test_paths_match_brute_force_without_truncating_long_sessions(make, as_if_large):
    rng = Random(2)
    sessions = [
        "".join(rng.choices("abcd", [5, 3, 2, 1], k=rng.randint(1, 9)))
        for _ in range(99)
    ]
    sessions += ["x" + "ab" * 500 + "yz", "xyz", "xxyyz"]
    requests = [
        (session_index % 7, at(hours=session_index, seconds=step // 2), f"/{page}")
        for session_index, session in enumerate(sessions)
        for step, page in enumerate(session)
    ]
    requests = make(
        "requests", "client_id ts path", *requests, (1, at(minutes=30), "/static/a")
    )
    routes = make(
        "routes", "kind pattern handler", *[("exact", f"/{x}", x) for x in "abcdxyz"]
    )
    actual = rows(
        frequent_visit_paths(requests.union(requests), routes, 2, 2, max_length=4)
    )

    sequences = [[page for page, _ in groupby(session)] for session in sessions]
    counts = Counter(
        path for seq in sequences for path in subsequences(seq, 4) if len(path) > 1
    )
    assert actual == sorted(
        (list(path), n, n / 102) for path, n in counts.items() if n >= 3
    )
    assert (["x", "y", "z"], 3, 3 / 102) in actual


def test_mining_sums_weights_of_shared_suffixes_and_ignores_nulls(spark):
    records = [
        (list("abc"), 1),
        (list("abc"), 2),
        (list("xabc"), 4),
        (["a", None, "c"], 1),
    ]
    records += [([], 9), (None, 9), (list("abc"), None)]
    df = spark.createDataFrame(records, "items array<string>, weight bigint")
    actual = {
        "".join(pattern): n for pattern, n in rows(mine_frequent_subsequences(df, 5, 3))
    }
    assert actual == {"a": 8, "b": 7, "c": 8, "ab": 7, "ac": 8, "bc": 7, "abc": 7}


def test_paths_exclude_duplicates_and_null_client_timestamp_or_path(make, either_size):
    visit = [(1, 1, at(), "/a"), (2, 1, at(seconds=1), None), (3, 1, at(seconds=2), "")]
    incomplete = [
        (4, None, at(), "/a"),
        (5, None, at(seconds=1), "/b"),
        (6, 1, None, "/b"),
    ]
    requests = make(
        "requests", "request_id client_id ts path", *visit, *visit, *incomplete
    )
    routes = make(
        "routes", "kind pattern handler", ("exact", "/a", "a"), ("exact", "/b", "b")
    )
    assert rows(frequent_visit_paths(requests, routes, 1)) == [
        (["a", "unmatched"], 1, 1.0)
    ]


def test_paths_include_requests_with_shared_or_null_ids(make, either_size):
    visit = [(1, at(), "/a"), (1, at(seconds=1), "/b"), (None, at(seconds=2), "/a")]
    visits = [(client_id, *page) for client_id in range(40) for page in visit * 2]
    requests = make("requests", "client_id request_id ts path", *visits)
    routes = make(
        "routes", "kind pattern handler", ("exact", "/a", "a"), ("exact", "/b", "b")
    )
    actual = rows(frequent_visit_paths(requests, routes, max_length=3))
    assert actual == [(list(path), 40, 1.0) for path in ("aa", "ab", "aba", "ba")]
