import pytest

from linkloom.operators.circles import contact_circles
from linkloom.plans.rows import create_small_df
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, rows, stored_steps
from tests.samples import WIDE_RING_EDGES, generate_messy_graph


def brute_force_circles(graph):
    undirected = brute_force.undirected_edges(graph)
    expected = []
    for account, contacts in brute_force.neighbors(undirected).items():
        contact_edges = [edge for edge in undirected if contacts.issuperset(edge)]
        circles = brute_force.all_distances(contact_edges, contacts)
        expected += [
            (account, c, min(circle), len(circle)) for c, circle in circles.items()
        ]
    return sorted(expected)


def test_triangles_are_not_shuffled(spark, edges_of):
    with stored_steps(spark) as metrics:
        assert rows(contact_circles(edges_of(WIDE_RING_EDGES))) == brute_force_circles(
            WIDE_RING_EDGES
        )
    assert max(metrics[SHUFFLED_ROWS]) < 10


@pytest.mark.parametrize(("spelled", "kind"), [(int, "long"), (str, "string")])
def test_connected_hubs_with_chain_and_singleton_circles(
    spark, in_few_blocks, spelled, kind
):
    graph = generate_messy_graph(2, size=30, edges=60) + [(1, 2), (2, 3), (3, 1)]
    graph += [
        (hub, n) for hub in (1, 2, 3) for n in range(60 + 40 * hub, 120 + 40 * hub)
    ]
    graph += [(n, n + 1) for n in range(100, 230) if n % 25]
    graph = [tuple(map(spelled, edge)) for edge in graph]
    actual = contact_circles(create_small_df(spark, graph, f"src {kind}, dst {kind}"))
    assert rows(actual) == brute_force_circles(graph)


def test_hub_without_triangles(edges_of, in_few_blocks):
    star = [(0, n) for n in range(1, 120)]
    assert rows(contact_circles(edges_of(star))) == brute_force_circles(star)
