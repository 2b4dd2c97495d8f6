from collections import Counter

from linkloom.operators.second_degree import recommend_follows, two_hop_audience
from tests import brute_force
from tests.comparing import collect_by_id, rows, rows_shuffled
from tests.samples import WIDE_RING_EDGES, generate_messy_graph


def brute_force_top_suggestions(graph):
    followees = brute_force.neighbors(brute_force.simple_edges(graph))
    expected = []
    for a in list(followees):
        path_counts = Counter(
            c for b in followees[a] for c in followees[b] - followees[a] - {a}
        )
        top_candidates = sorted(path_counts, key=lambda c: (-path_counts[c], c))[:3]
        expected += [
            (a, rank, c, path_counts[c])
            for rank, c in enumerate(top_candidates, start=1)
        ]
    return sorted(expected)


def test_only_top_candidates_are_shuffled(edges_of):
    actual = recommend_follows(edges_of(WIDE_RING_EDGES), 3)
    assert rows_shuffled(actual) < 3 * 40 + 10 and rows(
        actual
    ) == brute_force_top_suggestions(WIDE_RING_EDGES)


def test_mixed_adjacency_list_sizes_and_hubs(edges_of, in_few_blocks):
    graph = (
        generate_messy_graph(5, size=70, edges=200)
        + [(500, n) for n in range(40)]
        + [(3, 500)]
    )
    assert rows(recommend_follows(edges_of(graph), 3)) == brute_force_top_suggestions(
        graph
    )
    followers = brute_force.neighbors(
        (dst, src) for src, dst in brute_force.simple_edges(graph)
    )
    assert collect_by_id(two_hop_audience(edges_of(graph))) == {
        v: (
            len(followers[v]),
            len(followers[v].union(*(followers[b] for b in followers[v])) - {v}),
        )
        for v in brute_force.vertices(brute_force.simple_edges(graph))
    }
