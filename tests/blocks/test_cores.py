from itertools import combinations

from linkloom.operators import cores
from linkloom.plans import sizing
from tests import brute_force
from tests.comparing import SHUFFLED_ROWS, collect_by_id, stored_steps
from tests.samples import WIDE_RING_EDGES, generate_messy_graph


def test_iteration_does_not_shuffle_a_row_per_account(spark, edges_of):
    with stored_steps(spark) as metrics:
        assert collect_by_id(
            cores.core_numbers(edges_of(WIDE_RING_EDGES))
        ) == dict.fromkeys(range(40), 39)
    assert max(metrics[SHUFFLED_ROWS]) < 10


def test_unconverged_hub_during_graph_pruning(edges_of, as_if_large, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 160)
    monkeypatch.setattr(cores, "_UNSETTLED_SHARE", 0.9)
    strip_edges = [(n, n + step) for n in range(100, 124) for step in (1, 2)]
    strip_edges += [(n, n + 3) for n in range(100, 123, 2)] + [
        (99, n) for n in range(100, 126)
    ]
    graph = (
        generate_messy_graph(3, 12, 20)
        + list(combinations(range(200, 208), 2))
        + strip_edges
        + [(99, 200)]
    )
    assert collect_by_id(
        cores.core_numbers(edges_of(graph))
    ) == brute_force.core_numbers(graph)
