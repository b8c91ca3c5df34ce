"""Test graph algorithms against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest

from footfall.operators import graphs
from footfall.plans import pages
from tests.support import connect_duckdb, make_df, rows


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", sorted(edges))


def exact_page_rank(nodes: list, edges: list[tuple]) -> dict:
    n = len(nodes)
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((n, n))
    for src, dst in edges:
        adjacency[node_index[dst], node_index[src]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(nodes, scores))


def test_page_rank_with_hub_rank_sink_and_isolated_nodes(spark, as_if_large):
    hub_edges = {(0, n) for n in range(1, 70)} | {(n, 0) for n in range(1, 40)}
    edges = sorted(hub_edges | {(60, 61), (61, 60), (70, 0)})
    ranks = graphs.compute_page_rank(
        spark.range(75).toDF("node"), make_edges_df(spark, edges)
    )
    assert dict(rows(ranks, "node", "score")) == pytest.approx(
        exact_page_rank(list(range(75)), edges), rel=1e-7
    )
    assert rows(ranks.filter("node IN (0, 74)"), "n_in", "n_out") == [(0, 0), (40, 69)]


def test_page_rank_matches_exact_solution_on_sample_site(spark, sample_site):
    with connect_duckdb(sample_site) as connection:
        urls = [
            url
            for (url,) in connection.sql(
                "SELECT DISTINCT url FROM site_pages"
            ).fetchall()
        ]
        edges = connection.sql(pages.LINK_GRAPH_SQL).fetchall()
    ranks = pages.page_rank(spark, sample_site).collect()
    assert {r.url: r.score for r in ranks} == pytest.approx(
        exact_page_rank(urls, edges), rel=1e-7
    )
    sources, targets = zip(*edges)
    assert all(
        (r.n_in, r.n_out) == (targets.count(r.url), sources.count(r.url)) for r in ranks
    )


def test_hop_counts_match_shortest_paths_at_any_depth(spark, either_size):
    chain = {(n, n + 1) for n in range(19)} | {(19, 0), (2, 9)}
    edges = chain | {(12, n) for n in range(20, 70)} | {(70, 0), (71, 17)}
    start_nodes = make_df(spark, "node bigint", [(0,), (71,), (71,)])
    depths = graphs.compute_hop_counts(make_edges_df(spark, edges), start_nodes)

    expected, frontier = {}, {0, 71}
    for depth in range(73):
        expected |= dict.fromkeys(frontier, depth)
        frontier = {dst for src, dst in edges if src in frontier} - expected.keys()
    assert rows(depths) == sorted(expected.items())


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = {(n, n + 1) for n in range(300)}
    cycles = {(400, 400), (410, 411), (411, 412), (412, 410), (409, 410)}
    resolved = graphs.resolve_chains(make_edges_df(spark, chain | cycles))
    assert rows(resolved) == [(n, 300, 300 - n) for n in range(300)] + [
        (n, None, None) for n in (400, 409, 410, 411, 412)
    ]


def test_connected_components_of_long_path_star_and_pairs(spark):
    path = Random(5).sample(range(300), 300)
    groups = [path, list(range(1000, 1100)), [2000, 2001], [2002, 2003]]
    edges = set(zip(path, path[1:])) | {(n, 1050) for n in groups[1]}
    edges |= {(2000, 2001), (2001, 2000), (2003, 2002), (3000, 3000)}
    nodes_by_component = {}
    for node, component in rows(
        graphs.connected_components(make_edges_df(spark, edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [sorted(group) for group in groups]
