"""Tests for graph statistics, with expected values computed by hand or in plain Python."""

import math
from itertools import combinations, product

import pytest
from pytest import approx

from linkloom.operators import degrees, distances, edges, pagerank, paths, tiers
from linkloom.plans.rows import create_small_df
from linkloom.queries import triangles
from tests import brute_force
from tests.comparing import collect_by_id, rows
from tests.samples import (
    TINY_EDGES,
    generate_messy_graph,
    generate_sparse_graph,
    write_warehouse,
)


def test_top_followed_counts_distinct_followers(edges_of):
    actual = rows(degrees.top_followed(edges_of([*TINY_EDGES, (5, 6), (6, 6)]), 3))
    assert actual == [(1, 1, 3, 3 / 9), (2, 3, 2, 5 / 9), (3, 2, 1, 6 / 9)]


def test_degree_distribution(edges_of):
    incoming = [(0, 1, 1), (1, 4, 6 / 7), (2, 1, 2 / 7), (3, 1, 1 / 7)]
    outgoing = [(0, 1, 1), (1, 3, 6 / 7), (2, 3, 3 / 7)]
    expected = [("in", *row) for row in incoming] + [("out", *row) for row in outgoing]
    assert rows(degrees.degree_distribution(edges_of(TINY_EDGES))) == expected


def test_power_law_fit(spark):
    counts_df = create_small_df(
        spark, enumerate([1, 5, 5, 9, 45]), "id long, followers long"
    )
    alpha = 1 + 4 / math.log(5 * 5 * 9 * 45 / 4.5**4)
    ks_stat = max(
        abs(ccdf - (x / 4.5 - 1 / 9) ** (1 - alpha))
        for x, ccdf in ((9, 0.5), (45, 0.25))
    )
    assert rows(degrees.fit_power_law(counts_df, [5, 50])) == [
        (5, 4, approx(alpha), approx(ks_stat))
    ]


def test_vertex_reconciliation(edges_of, ids_of):
    actual = collect_by_id(
        edges.reconcile_vertices(edges_of("1,2 1,2 3,3"), ids_of(2, 3, 4))
    )
    assert actual == {1: "unlisted", 2: "linked", 3: "linked", 4: "isolated"}


def test_two_hop_hotspots(edges_of):
    actual = rows(paths.two_hop_hotspots(edges_of(TINY_EDGES), 3))
    assert actual == [
        (1, 3, 2, 2, 4, 4 / 12),
        (2, 1, 3, 1, 3, 3 / 12),
        (3, 2, 1, 2, 2, 2 / 12),
    ]


def test_id_bound_sweep(spark, tmp_path):
    graph = [(src % 23 * 5000, dst % 23 * 5000) for src, dst in generate_messy_graph(1)]
    expected = []
    for bound in (10_000, 20_000, 50_000, 65_000):
        subgraph = [edge for edge in graph if max(edge) < bound]
        walks = len(brute_force.closed_paths(subgraph, "inner"))
        expected.append(
            (bound, len(subgraph), len(brute_force.paths(subgraph)), walks, walks // 3)
        )
    warehouse = write_warehouse(tmp_path, follow_edges=graph)
    assert rows(triangles.id_bound_sweep(spark, warehouse)) == expected


def test_tier_mixing(edges_of):
    actual = rows(tiers.tier_mixing(edges_of(TINY_EDGES), [1.0, 3.0]))
    assert actual == [(-1, 1, 1, 1), (0, 0, 5, 5 / 7), (0, 1, 2, 2 / 7), (1, 0, 1, 1)]


def test_triangles_and_coefficients_per_account(spark, tmp_path):
    graph = [*generate_messy_graph(2), (1, 100)]
    directed = brute_force.simple_edges(graph)
    undirected = brute_force.undirected_edges(graph)
    triangle_stats, clustering_stats = {}, {}
    for v, neighbors in brute_force.neighbors(undirected).items():
        wedges = [
            (a, c)
            for (a, b), (d, c) in product(directed, directed)
            if b == v == d and a != c
        ]
        closed = sum((c, a) in directed for a, c in wedges)
        triangle_stats[v] = (
            len(wedges),
            closed,
            approx(closed / len(wedges)) if wedges else None,
        )
        linked = [pair in undirected for pair in combinations(neighbors, 2)]
        clustering_stats[v] = (
            len(neighbors),
            sum(linked),
            approx(sum(linked) / max(len(linked), 1)),
        )
    warehouse = write_warehouse(tmp_path, follow_edges=graph)
    assert (
        collect_by_id(triangles.triangles_per_account(spark, warehouse))
        == triangle_stats
    )
    assert (
        collect_by_id(triangles.clustering_coefficients(spark, warehouse))
        == clustering_stats
    )


def test_frontier_sizes(spark):
    distances_df = create_small_df(
        spark, enumerate([0, 1, 1, 2, None]), "id long, dist long"
    )
    assert rows(distances.frontier_sizes(distances_df)) == [(1, 2, 0.6), (2, 1, 0.8)]


@pytest.fixture(scope="module")
def hops():
    return brute_force.all_distances(
        generate_sparse_graph(1), brute_force.vertices(generate_sparse_graph(1))
    )


def test_multi_source_distances(edges_of, ids_of, hops):
    sources = sorted(hops)[::5]
    result_df = distances.multi_source_distances(
        edges_of(generate_sparse_graph(1)), ids_of(*sources * 2, 500)
    )
    assert rows(result_df) == sorted(
        (s, v, dist) for s in sources for v, dist in hops[s].items()
    )


def test_bow_tie_regions(edges_of):
    assert collect_by_id(
        distances.bow_tie_regions(edges_of([*TINY_EDGES, *[(8, 9)] * 4]))
    ) == {
        1: (0, 0, "core"),
        2: (1, 1, "core"),
        3: (2, 1, "core"),
        4: (3, 3, "core"),
        5: (4, 2, "core"),
        6: (5, None, "downstream"),
        7: (None, 1, "upstream"),
        8: (None, None, "other"),
        9: (None, None, "other"),
    }


def test_landmark_estimates(edges_of, ids_of, hops):
    landmarks = sorted(hops)[::4]
    query_pairs = sorted(product(hops, hops))
    expected = []
    for a, b in query_pairs:
        candidates = (v for v in landmarks if v in hops[a] and b in hops[v])
        best = min(
            ((hops[a][v] + hops[v][b], v) for v in candidates), default=(None, None)
        )
        expected.append((a, b, *best))
    edges_df = edges_of(generate_sparse_graph(1))
    result_df = distances.landmark_estimates(
        edges_of(query_pairs), edges_df, ids_of(*landmarks)
    )
    assert rows(result_df) == expected


def test_equal_follower_counts_get_same_rank(edges_of, ids_of):
    counts_df = degrees.follower_counts(edges_of(TINY_EDGES))
    result_df = pagerank.with_follower_places(ids_of(1, 4, 6, 7), counts_df)
    expected = {1: (3, 1), 4: (1, 3), 6: (1, 3), 7: (0, 7)}
    assert (
        collect_by_id(result_df.select("id", "followers", "follower_place")) == expected
    )
