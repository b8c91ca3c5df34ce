"""Check the error bounds of approximate reports and client sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.jobs.passwords import write_deny_list_filter
from footfall.jobs.route_report import merge_client_sketches
from footfall.operators.bloom import build_bloom_filter, flag_maybe_listed
from footfall.plans import audience, estimates, passwords
from footfall.plans import sql_parts as sql
from footfall.reports.audience import sample_by_client
from footfall.reports.estimates import clients_by_period, heavy_hitter_ips
from footfall.sources import load_table, load_tables
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["odd", "sf0.1"])
def site(request, odd_site, data_dir) -> str:
    return odd_site if request.param == "odd" else str(data_dir / request.param)


def query_duckdb(site: str, query: str) -> list[tuple]:
    with connect_duckdb(site) as connection:
        return connection.sql(query).fetchall()


def test_route_client_estimates_are_within_five_percent(spark, site):
    query = f"""
        WITH visits AS (FROM {sql.with_handler()} WHERE ts IS NOT NULL AND client_id IS NOT NULL)
        SELECT (grain, start::DATE, handler), count(DISTINCT client_id)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
            unnest([ts, date_trunc('week', ts), (SELECT min(ts) FROM visits)]) AS start FROM visits)
        GROUP BY ALL"""
    estimated = {
        row[:3]: row[3] for row in rows(estimates.approx_route_clients(spark, site))
    }
    assert estimated == pytest.approx(dict(query_duckdb(site, query)), rel=0.05, abs=2)


def test_sketches_from_overlapping_batches_match_single_pass(spark, odd_site, tmp_path):
    requests, routes = load_tables(spark, odd_site, "requests", "routes")
    merge_client_sketches(requests.filter("request_id < 1200"), routes, tmp_path)
    sketches = merge_client_sketches(
        requests.filter("request_id > 600"), routes, tmp_path
    )
    single_pass = estimates.approx_route_clients(spark, odd_site)
    assert rows(clients_by_period(sketches)) == rows(single_pass)


def test_latency_quantiles_meet_rank_error_bound(spark, site):
    query = f"""
        SELECT handler, list(duration_ms ORDER BY duration_ms)
        FROM {sql.with_handler("requests")} WHERE duration_ms IS NOT NULL GROUP BY ALL"""
    durations = dict(query_duckdb(site, query))
    result = rows(estimates.approx_latency_quantiles(spark, site))
    assert len(result) == 5 * len(durations)
    assert result == sorted(result, key=lambda row: (row[0], row[3], row[1]))
    for handler, permille, n, value in result:
        min_rank = bisect_left(durations[handler], value) + 1
        max_rank = bisect_right(durations[handler], value)
        tolerance = 0.001 * n + 1
        assert n == len(durations[handler]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= math.ceil(permille * n / 1000)
            <= max_rank + tolerance
        )


def assert_heavy_hitters(reported: dict, exact_counts: dict) -> None:
    n = sum(exact_counts.values())
    assert {
        ip for ip, count in exact_counts.items() if count >= 0.002 * n
    } <= reported.keys()
    for ip, estimate in reported.items():
        assert (
            exact_counts[ip] >= 0.001 * n
            and abs(estimate - exact_counts[ip]) <= 0.001 * n
        )


def test_heavy_hitter_ips_meet_error_bounds(spark, site):
    counts = query_duckdb(
        site, "SELECT ip, count(*) FROM requests WHERE ip IS NOT NULL GROUP BY ip"
    )
    assert_heavy_hitters(
        dict(rows(estimates.approx_heavy_addresses(spark, site))), dict(counts)
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_heavy_hitters_are_detected_among_many_unique_ips(spark, n_partitions):
    ip = F.expr(
        "CASE WHEN id < 1000 THEN 'heavy' WHEN id < 1499 THEN 'light' ELSE string(id) END"
    )
    requests = spark.range(0, 500_000, 1, n_partitions).select(ip.alias("ip"))
    counts = Counter({"heavy": 1000, "light": 499}) + Counter(
        map(str, range(1499, 500_000))
    )
    assert_heavy_hitters(dict(rows(heavy_hitter_ips(requests))), counts)


def test_deny_list_screen_has_no_false_negatives(spark, site):
    query = f"""
        SELECT post_id, lower(trim(password, ' ')), {sql.is_common("password")} FROM {sql.DECODED_POSTS}"""
    expected = sorted(query_duckdb(site, query))
    screened = rows(passwords.approx_deny_list_screen(spark, site))
    assert [row[0] for row in screened] == [row[0] for row in expected]
    results = {
        (word, listed, flagged)
        for (_, word, listed), (_, flagged) in zip(expected, screened)
    }
    assert len(results) == len({word for word, _, _ in results})
    outcomes = Counter((listed, flagged) for _, listed, flagged in results)
    assert outcomes.keys() <= {
        (None, None),
        (True, True),
        (False, False),
        (False, True),
    }
    assert outcomes[False, True] <= 0.02 * outcomes[False, False] + 3


@pytest.mark.parametrize("n_words", [0, 3, 50, 20_000])
def test_bloom_filter_meets_size_and_false_positive_bounds(spark, tmp_path, n_words):
    candidates = spark.range(n_words + 50_000).select(
        "id", F.expr("concat('w', id) AS word")
    )
    words = candidates.filter(F.col("id") < n_words)
    bloom = build_bloom_filter(words, "word")
    flagged = flag_maybe_listed(candidates, "word", bloom).filter("maybe_listed")
    assert flagged.filter(F.col("id") < n_words).count() == n_words
    assert flagged.count() - n_words < 0.01 * 50_000

    write_deny_list_filter(words, tmp_path)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * n_words + 1024
    )


def test_sample_selects_clients_at_expected_rate_with_all_their_requests(spark, site):
    requests = load_table(spark, site, "requests").dropna(subset="client_id")
    sample = audience.client_sample(spark, site)
    sampled_clients = sample.select("client_id").distinct()
    expected = (
        requests.join(sampled_clients, "client_id").select(*sample.columns).distinct()
    )
    assert rows(sample) == rows(expected)
    n_clients = requests.select("client_id").distinct().count()
    assert (
        abs(sampled_clients.count() - 0.1 * n_clients) <= 1.2 * math.sqrt(n_clients) + 1
    )


def test_sample_does_not_depend_on_other_rows(spark, sample_site):
    requests = load_table(spark, sample_site, "requests")
    is_root = F.col("path") == "/"
    assert rows(sample_by_client(requests.filter(is_root))) == rows(
        sample_by_client(requests).filter(is_root)
    )
