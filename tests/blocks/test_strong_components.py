from linkloom.operators.components import strong_components
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, collect_by_id, stored_steps
from tests.samples import WIDE_RING_EDGES


def test_finds_giant_component_with_minimal_shuffle(spark, edges_of):
    with stored_steps(spark) as metrics:
        assert collect_by_id(
            strong_components(edges_of(WIDE_RING_EDGES))
        ) == dict.fromkeys(range(40), (0, 40))
    assert max(metrics[SHUFFLED_ROWS]) < 10


def test_hubs_inside_and_outside_the_first_component(edges_of, in_few_blocks):
    stars = [(1, n) for n in range(100, 190)] + [(2, n) for n in range(200, 270)]
    graph = [
        *brute_force.undirected_edges(stars),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 3),
        (5, 1),
        (6, 6),
    ]
    assert collect_by_id(
        strong_components(edges_of(graph))
    ) == brute_force.strong_components(graph)
