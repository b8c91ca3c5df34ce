"""Test page recommendations against a reference implementation and the week after the cutoff."""

from collections import Counter, defaultdict
from random import Random

import pytest

from footfall.models.recommendations import PageRecommender, recommend_pages
from footfall.plans.models import CUTOFF
from footfall.sources import load_table
from tests.support import NOON, at, connect_duckdb, make_df, rows

POPULARITY_HITS_SQL = f"""
WITH views AS (
    SELECT DISTINCT client_id, path, ts >= '{CUTOFF}' AS later FROM requests
    WHERE http_method = 'GET' AND status = 200 AND NOT starts_with(path, '/static/')
      AND client_id IS NOT NULL AND ts < TIMESTAMP '{CUTOFF}' + INTERVAL 7 DAY),
seen AS (FROM views WHERE NOT later), tested AS (FROM views WHERE later)
SELECT count(*) FROM (
    FROM (SELECT client_id FROM seen INTERSECT SELECT client_id FROM tested)
    CROSS JOIN (SELECT path, count(*) AS n FROM seen GROUP BY path)
    ANTI JOIN seen USING (client_id, path)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY n DESC, path) <= 10)
SEMI JOIN tested USING (client_id, path)"""


def reference_recommendations(
    histories: dict[int, list[str]], span: int, n_kept: int, n_pages: int
):
    popularity = Counter(path for history in histories.values() for path in history)
    ranked = sorted(popularity, key=lambda path: (-popularity[path], path))
    cooccurrences = defaultdict(Counter)
    for history in histories.values():
        for i, path in enumerate(history):
            cooccurrences[path].update(
                set(history[max(i - span, 0) : i + span + 1]) - {path}
            )
    for client, history in sorted(histories.items()):
        scores = {
            path: int(n / popularity.total() * 10**9) for path, n in popularity.items()
        }
        for counts in map(cooccurrences.get, history):
            for neighbour in sorted(ranked, key=lambda path: -counts[path])[:n_kept]:
                scores[neighbour] += int(
                    counts[neighbour] / (counts.total() + 50) * 10**9
                )
        unseen = sorted(
            (path for path in ranked if path not in history), key=lambda p: -scores[p]
        )
        yield from (
            (client, rank, path) for rank, path in enumerate(unseen[:n_pages], 1)
        )


def test_matches_reference_including_clients_with_few_unseen_pages(spark, as_if_large):
    rng = Random(1)
    paths = [f"/{n}" for n in range(1_100)]
    histories = {
        n: rng.sample(paths[20 * (n % 3) :][:30], rng.randint(1, 9)) for n in range(60)
    }
    histories |= {98: rng.sample(paths, 1_097), 99: rng.sample(paths, 1_100)}
    views = [
        (c, at(seconds=n), path)
        for c in histories
        for n, path in enumerate(histories[c] * 2)
    ]
    model = PageRecommender(
        make_df(spark, "client_id bigint, ts timestamp_ntz, path string", views)
    )
    actual = rows(model.recommend(model.neighbours(span=2, n_kept=4), n_pages=5))
    assert actual == list(
        reference_recommendations(histories, span=2, n_kept=4, n_pages=5)
    )
    assert [client for client, _, _ in actual if client > 90] == [98] * 3


def test_trains_only_on_successful_page_views_before_cutoff(spark, make, tmp_path):
    requests = make(
        "requests",
        "client_id path ts http_method status",
        *[
            (1, path, at(hours=-1), "GET", 200)
            for path in ("/a", "/b", "/c", "/static/x", None)
        ],
        *[
            (2, "/a", at(hours=-1), "GET", 200),
            (None, "/lost", at(hours=-1), "GET", 200),
        ],
        *[(2, "/c", at(hours=-1), "POST", 200), (2, "/c", at(hours=-1), "GET", 404)],
        *[(2, "/c", NOON, "GET", 200), (2, "/b", at(days=7), "GET", 200)],
        *[
            (client, path, NOON, "GET", 200)
            for client in (3, 4)
            for path in ("/c", "/new")
        ],
    )
    recommendations = recommend_pages(requests, NOON, tmp_path)
    assert rows(recommendations) == [(2, 1, "/b", False), (2, 2, "/c", True)]
    assert rows(load_table(spark, tmp_path, "recommendation_hits")) == [(1, 1, 1)]
    related = {"/a": ["/b", "/c"], "/b": ["/a", "/c"], "/c": ["/a", "/b"]}
    assert rows(load_table(spark, tmp_path, "related_pages")) == [
        (path, rank, neighbour, pytest.approx(1 / 52))
        for path, neighbours in related.items()
        for rank, neighbour in enumerate(neighbours, 1)
    ]


def test_model_beats_popularity_baseline(spark, data_dir, tmp_path):
    site = str(data_dir / "sf0.1")
    recommend_pages(load_table(spark, site, "requests"), CUTOFF, tmp_path)
    report = load_table(spark, tmp_path, "recommendation_hits").first()
    with connect_duckdb(site) as connection:
        assert [(report.n_popular_hits,)] == connection.sql(
            POPULARITY_HITS_SQL
        ).fetchall()
    assert report.n_tested_clients >= 500
    assert report.n_hits >= 1.05 * report.n_popular_hits
