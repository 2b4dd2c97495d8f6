from itertools import combinations

from linkloom.operators.audiences import similar_audiences
from tests import brute_force
from tests.comparing import rows, rows_shuffled
from tests.samples import WIDE_RING_EDGES, generate_messy_graph


def brute_force_similar_pairs(graph):
    followers = brute_force.neighbors(
        (dst, src) for src, dst in brute_force.simple_edges(graph)
    )
    pairs = combinations(sorted(followers), 2)
    overlaps = (
        (a, b, len(followers[a] & followers[b]), len(followers[a] | followers[b]))
        for a, b in pairs
    )
    return [
        (a, b, shared, shared / union)
        for a, b, shared, union in overlaps
        if 4 * shared >= max(12, union)
    ]


def test_verification_does_not_shuffle_a_row_per_pair(edges_of):
    actual = similar_audiences(edges_of(WIDE_RING_EDGES), 0.25, 3)
    assert rows_shuffled(actual) < 10 and rows(actual) == brute_force_similar_pairs(
        WIDE_RING_EDGES
    )


def test_high_in_degree_and_high_out_degree_accounts(edges_of, in_few_blocks):
    graph = generate_messy_graph(1) + [(src, 50) for src in range(100, 200)]
    graph += [(src, 51) for src in range(130, 220)] + [
        (src, 52) for src in range(100, 125)
    ]
    graph += [(src, dst) for src in (60, 61, 62) for dst in range(300, 350)]
    graph += [(src, 53) for src in (60, 61, 62)] * 20
    assert (50, 52, 25, 0.25) in brute_force_similar_pairs(graph)
    assert rows(
        similar_audiences(edges_of(graph), 0.25, 3)
    ) == brute_force_similar_pairs(graph)
