"""Compare audience sketch estimates with exact set cardinalities."""

from itertools import combinations
from math import sqrt

from footfall.reports.overlap import (
    audience_overlap,
    estimate_audience_size,
    upsert_audience_sketches,
)
from tests.support import rows


def test_estimates_are_exact_for_small_audiences(make, tmp_path):
    routes = make(
        "routes", "kind pattern handler", ("exact", "/a", "a"), ("prefix", "/z", "Z")
    )
    visits = [
        (1, "/a"),
        (1, "/a"),
        (2, "/a"),
        (2, "/z1"),
        (0, "/z"),
        (4, None),
        (None, "/a"),
    ]
    sketches = upsert_audience_sketches(
        make("requests", "client_id path", *visits), routes, tmp_path
    )
    assert rows(audience_overlap(sketches)) == [
        ("Z", "a", 1, 1, 1),
        ("Z", "unmatched", 0, 2, 1),
        ("a", "unmatched", 0, 2, 1),
    ]
    queries = [
        (["a"], []),
        (["a", "Z"], ["unmatched"]),
        (["a"], ["Z", "new"]),
        (["a", "new"], []),
    ]
    assert [estimate_audience_size(sketches, *query) for query in queries] == [
        2,
        1,
        1,
        0,
    ]


def test_large_audience_sketches_stay_within_error_and_size_bounds(
    spark, make, tmp_path
):
    audiences = {
        "a": range(1_500_000),
        "b": range(1_000_000, 3_000_000, 2),
        "c": range(0, 4_000_000, 100),
        "d": range(1_499_000, 1_502_000),
    }
    routes = make(
        "routes", "kind pattern handler", *[("exact", x, x) for x in audiences]
    )
    requests = make("requests", "").select("client_id", "path")
    for name, ids in audiences.items():
        clients = spark.range(ids.start, ids.stop, ids.step)
        requests = requests.union(clients.selectExpr("id", f"'{name}'"))

    sketches = upsert_audience_sketches(requests, routes, tmp_path / "once")
    assert max(len(sketch) for _, sketch in sketches.collect()) < 132_000
    estimates = rows(audience_overlap(sketches))
    assert [row[:2] for row in estimates] == list(combinations(audiences, 2))
    for name_a, name_b, *approx_counts in estimates:
        a = set(audiences[name_a])
        b = set(audiences[name_b])
        exact_counts = [len(a & b), len(a - b), len(b - a)]
        for estimate, count in zip(approx_counts, exact_counts, strict=True):
            assert abs(estimate - count) <= 4 * sqrt(count * sum(exact_counts) / 2**14)

    upsert_audience_sketches(
        requests.filter("client_id % 3 > 0"), routes, tmp_path / "twice"
    )
    merged = upsert_audience_sketches(
        requests.filter("client_id % 3 < 2"), routes, tmp_path / "twice"
    )
    assert rows(audience_overlap(merged)) == estimates
