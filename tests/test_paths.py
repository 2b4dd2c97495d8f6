from collections import Counter
from itertools import product

import pytest

from linkloom.operators import pairs, paths, prediction, second_degree
from linkloom.plans import sizing
from linkloom.plans.joins import fan_out_join
from linkloom.plans.rows import create_small_df
from linkloom.session import temporary_settings
from tests import brute_force
from tests.comparing import (
    SHUFFLE_TASKS,
    SHUFFLED_ROWS,
    collect_by_id,
    rows,
    count_scanned_rows,
    rows_shuffled,
    stored_steps,
)
from tests.samples import generate_messy_graph, generate_sparse_graph

# Two accounts that each lie on more two-hop paths than the graph has edges.
HUB_EDGES = generate_messy_graph(4, edges=30) + [
    edge for n in range(3, 30) for edge in ((n, 1), (1, n + 5), (n + 9, 2), (2, n))
]
# Three hubs with overlapping adjacency lists. Most of their followers follow at least two hubs.
SHARED_HUB_EDGES = generate_messy_graph(5, edges=30) + [(1, 2), (3, 1)]
SHARED_HUB_EDGES += [
    (n, hub) for hub in (1, 2, 3) for n in range(4, 70) if n % (hub + 2)
]
SHARED_HUB_EDGES += [
    (hub, n) for hub in (1, 2, 3) for n in range(90 - 25 * hub, 120, hub)
]


@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
def test_two_hop_paths_match_brute_force(edges_of, as_if_large, strategy):
    graph = generate_messy_graph(1)
    assert rows(paths.two_hop_paths(edges_of(graph), strategy)) == sorted(
        brute_force.paths(graph)
    )


def test_two_hop_cardinality_equals_path_count(edges_of):
    graph = generate_messy_graph(2)
    assert rows(paths.two_hop_cardinality(edges_of(graph))) == [
        (len(brute_force.paths(graph)),)
    ]


@pytest.mark.parametrize(
    ("closing", "strategy"), [("inner", "shuffle"), ("semi", "broadcast")]
)
def test_close_paths_handles_duplicate_edges_by_join_type(edges_of, closing, strategy):
    graph = generate_messy_graph(3)
    closed_df = paths.close_paths(
        edges_of(brute_force.paths(graph)), edges_of(graph), closing, strategy
    )
    assert rows(closed_df) == sorted(brute_force.closed_paths(graph, closing))


@pytest.mark.parametrize(
    "graph", [generate_messy_graph(5), [(1, 2), (3, 4)]], ids=["odd", "no paths"]
)
def test_selects_largest_id_bound_within_path_budget(edges_of, graph):
    sizes = []
    for bound in brute_force.vertices(graph):
        subgraph = [edge for edge in graph if max(edge) < bound]
        sizes.append((bound, len(subgraph), len(brute_force.paths(subgraph))))
    budgets = {p: len(brute_force.paths(graph)) * p // 100 for p in (0, 10, 50, 100)}
    expected = [
        (p, limit, *max(s for s in sizes if s[2] <= limit))
        for p, limit in budgets.items()
    ]
    assert (
        rows(paths.bounds_for_path_budgets(edges_of(graph), list(budgets))) == expected
    )


@pytest.mark.parametrize(
    "graph", [HUB_EDGES, SHARED_HUB_EDGES], ids=["two hubs", "shared hubs"]
)
def test_recommendations_are_exact_for_graphs_with_hubs(edges_of, graph):
    followees = brute_force.neighbors(brute_force.simple_edges(graph))
    expected = []
    for a in list(followees):
        path_counts = Counter(
            c for b in followees[a] for c in followees[b] - followees[a] - {a}
        )
        top_k = sorted(path_counts, key=lambda c: (-path_counts[c], c))[:3]
        expected += [
            (a, rank, c, path_counts[c]) for rank, c in enumerate(top_k, start=1)
        ]
    assert rows(second_degree.recommend_follows(edges_of(graph), 3)) == sorted(expected)


@pytest.mark.parametrize(
    "graph", [HUB_EDGES, SHARED_HUB_EDGES], ids=["two hubs", "shared hubs"]
)
def test_two_hop_audience_is_exact_for_graphs_with_hubs(edges_of, graph):
    followers = brute_force.neighbors(
        (dst, src) for src, dst in brute_force.simple_edges(graph)
    )
    expected = {
        v: (
            len(followers[v]),
            len(followers[v].union(*(followers[b] for b in followers[v])) - {v}),
        )
        for v in brute_force.vertices(brute_force.simple_edges(graph))
    }
    assert collect_by_id(second_degree.two_hop_audience(edges_of(graph))) == expected


def test_hubs_with_identical_followers_avoid_join_explosion(
    edges_of, monkeypatch, as_if_large
):
    join_results = []

    def record_join(*args):
        join_results.append(fan_out_join(*args))
        return join_results[-1]

    monkeypatch.setattr(second_degree, "fan_out_join", record_join)
    graph = [
        edge
        for hub in (1, 2, 3)
        for n in range(10, 110)
        for edge in ((n, hub), (hub, -n))
    ]
    audiences = collect_by_id(second_degree.two_hop_audience(edges_of(graph)))
    assert (audiences[-10], audiences[1], audiences[10]) == (
        (3, 103),
        (100, 100),
        (0, 0),
    )
    assert sum(joined_df.count() for joined_df in join_results) == 200


def test_small_route_lookup_scans_only_part_of_index(spark, edges_of):
    index = pairs.RouteIndex(
        spark.range(1_000_000).selectExpr("id AS src", "id + 1 AS dst")
    )
    pairs_df = edges_of("10,12 10,13")
    graph = index.between(pairs_df)
    routes_df = graph.routes(graph.with_degrees(pairs_df))
    assert count_scanned_rows(routes_df) < 200_000 and rows(routes_df) == [(10, 12, 11)]


def make_indexed_pairs(spark, ids):
    id_pairs = [*product(ids, ids), (ids[0], ids[1])]
    df = create_small_df(
        spark, [(n, *p) for n, p in enumerate(id_pairs)], "n long, src long, dst long"
    )
    return dict(enumerate(id_pairs)), df


def test_pair_connections(spark, edges_of):
    graph = generate_messy_graph(6)
    followees = brute_force.neighbors(brute_force.simple_edges(graph))
    followers = brute_force.neighbors(
        (dst, src) for src, dst in brute_force.simple_edges(graph)
    )
    pairs_by_id, pairs_df = make_indexed_pairs(
        spark, [*brute_force.vertices(graph), 500]
    )

    def compute_expected(a, b):
        num_common = len(followers[a] & followers[b])
        num_union = len(followers[a] | followers[b])
        jaccard = num_common / num_union if num_union else None
        return (
            b in followees[a],
            a in followees[b],
            len(followees[a] & followers[b]),
            num_common,
            jaccard,
            len(followers[b]),
        )

    result_df = pairs.pair_connections(pairs_df, edges_of(graph)).drop("src", "dst")
    assert collect_by_id(result_df) == {
        n: compute_expected(a, b) for n, (a, b) in pairs_by_id.items()
    }


def test_pair_separation(spark, edges_of):
    graph = generate_sparse_graph(1)
    ids = [*brute_force.vertices(graph), 500]
    hops = brute_force.all_distances(graph, ids)
    pairs_by_id, pairs_df = make_indexed_pairs(spark, ids)
    expected = {
        n: hops[a][b] if hops[a].get(b, 4) < 4 else None
        for n, (a, b) in pairs_by_id.items()
    }
    assert set(expected.values()) == {0, 1, 2, 3, None}
    assert (
        collect_by_id(
            pairs.pair_separation(pairs_df, edges_of(graph)).select("n", "separation")
        )
        == expected
    )


@pytest.fixture
def long_chain(spark):
    """Yield a path graph of 5,000 edges with automatic broadcast joins disabled."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.range(5000).selectExpr("id AS src", "id + 1 AS dst")


def test_large_route_lookup_does_not_shuffle_indexed_edges(spark, long_chain):
    index = pairs.RouteIndex(long_chain)
    pairs_df = spark.range(600).selectExpr("id AS src", "id + 2 AS dst")
    graph = index.between(pairs_df)
    pair_degrees_df = graph.with_degrees(pairs_df)
    with stored_steps(spark) as metrics:
        routes_df = graph.routes(pair_degrees_df)
    assert rows(routes_df) == [(n, n + 2, n + 1) for n in range(600)]
    assert sum(metrics[SHUFFLED_ROWS]) + rows_shuffled(routes_df) < 5000


def test_route_index_handles_hubs_and_skewed_lookups(edges_of, as_if_large):
    middle_ids = range(10, 70)
    index = pairs.RouteIndex(
        edges_of([(1, n) for n in middle_ids] + [(n, 2) for n in middle_ids])
    )
    pairs_df = edges_of("1,2 2,1 10,2")
    for graph in (index, index.between(pairs_df)):
        assert rows(graph.routes(graph.with_degrees(pairs_df))) == [
            (1, 2, n) for n in middle_ids
        ]
    skewed_pairs_df = edges_of([(1, 10)] * 50 + [(10, 1)] * 50 + [(11, 2), (2, 11)])
    assert rows(index.linked(skewed_pairs_df)) == [(1, 10)] * 50 + [(11, 2)]


def test_pair_separation_shuffles_adjacency_lists_once(spark, long_chain):
    pairs_df = spark.range(5).selectExpr("0L AS src", "id AS dst")
    with stored_steps(spark) as metrics:
        result_df = pairs.pair_separation(pairs_df, long_chain)
    assert collect_by_id(result_df.drop("src")) == {0: 0, 1: 1, 2: 2, 3: 3, 4: None}
    assert metrics[SHUFFLED_ROWS].count(2 * 5000) == 1


def test_follow_examples_shuffles_adjacency_lists_once(spark, edges_of, long_chain):
    schema = "follower long, followee long, change_kind string"
    events_df = create_small_df(spark, [(1, 3, "follow")], schema)
    with stored_steps(spark) as metrics:
        result_df = prediction.follow_examples(
            edges_of("1,2 1,3 2,1"), long_chain, events_df
        )
    assert rows(result_df) == [(1, 3, 1, 1, False, True), (2, 1, 0, 1, True, False)]
    assert (
        metrics[SHUFFLED_ROWS].count(2 * 5000) == 1 and rows_shuffled(result_df) < 100
    )


def test_pair_connections_shuffles_adjacency_lists_once(spark, edges_of, long_chain):
    with stored_steps(spark) as metrics:
        result_df = pairs.pair_connections(edges_of("1,2 1,3"), long_chain)
    assert rows(result_df) == [
        (1, 2, True, False, 0, 0, 0.0, 1),
        (1, 3, False, False, 1, 0, 0.0, 1),
    ]
    assert metrics[SHUFFLED_ROWS].count(2 * 5000) == 1


def test_path_budget_task_count_scales_with_edge_count(spark, long_chain, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 1000)
    with stored_steps(spark) as metrics:
        result_df = paths.bounds_for_path_budgets(long_chain, [50])
    assert rows(result_df) == [(50, 2499, 2501, 2500, 2499)]
    assert min(metrics[SHUFFLE_TASKS]) == 20
