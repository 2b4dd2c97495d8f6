import pytest

from linkloom.operators.betweenness import source_betweenness
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, collect_by_id, stored_steps
from tests.samples import WIDE_RING_EDGES, generate_messy_graph


def test_bfs_level_does_not_shuffle_a_row_per_source_and_account(
    spark, edges_of, ids_of
):
    with stored_steps(spark) as metrics:
        actual = collect_by_id(
            source_betweenness(edges_of(WIDE_RING_EDGES), ids_of(0, 7))
        )
    assert (
        sum(actual.values()) == pytest.approx(2 * 19)
        and max(metrics[SHUFFLED_ROWS]) < 10
    )


def test_batched_sources_match_brute_force_on_skewed_graph(
    edges_of, ids_of, in_few_blocks
):
    graph = (
        generate_messy_graph(1, edges=40)
        + [(1, n) for n in range(100, 300)]
        + [(150, 400), (250, 400)]
    )
    sources = [*range(10), 150, 999]
    expected = pytest.approx(brute_force.betweenness(graph, sources), abs=0, rel=1e-9)
    assert (
        collect_by_id(source_betweenness(edges_of(graph), ids_of(*sources))) == expected
    )
