from collections import Counter

import numpy as np
import pytest

from linkloom.jobs.ranking import rank_chains
from linkloom.operators import pagerank
from linkloom.operators.edges import CHAIN_SINK, chain_graph
from linkloom.operators.link_matrix import LinkMatrix
from linkloom.plans import sizing
from linkloom.plans.rows import create_small_df
from tests import brute_force
from tests.comparing import (
    SCANNED_ROWS,
    SHUFFLE_TASKS,
    SHUFFLED_ROWS,
    collect_by_id,
    iter_plan_nodes,
    rows,
    stored_steps,
)
from tests.samples import TINY_EDGES, generate_messy_graph, generate_sparse_graph

MESH_EDGES = [(n, (n * n + step) % 500) for n in range(450) for step in range(4)]


def test_each_chain_ends_in_the_sink(spark):
    assert rows(chain_graph(spark, 2)) == [(1, 2), (2, 0), (3, 4), (4, 0)]


@pytest.mark.parametrize(
    "chain", [[1], [3 / 16, 5 / 16], [16 / 243, 28 / 243, 37 / 243]]
)
def test_chain_ranks_match_known_values(spark, chain):
    k = len(chain)
    ranked = rank_chains(spark, k).collect()
    assert {row.id: row.rank for row in ranked} == pytest.approx(
        dict(enumerate(chain * k, start=1))
    )
    assert [row.id for row in ranked] == [
        c * k + pos for pos in range(k, 0, -1) for c in range(k)
    ]
    assert [row.place for row in ranked] == list(range(1, k * k + 1))


def test_rank_sent_to_sink_counts_as_dangling_mass(spark):
    edges_df = chain_graph(spark, 3)
    ranks_df = pagerank.pagerank(edges_df, 2, sink_id=CHAIN_SINK)
    assert rows(pagerank.dangling_mass(edges_df, ranks_df, CHAIN_SINK)) == [
        (pytest.approx(16 / 27),)
    ]


def test_trace_reports_dangling_mass_and_rank_delta(edges_of):
    trace = collect_by_id(pagerank.trace_pagerank(edges_of("0,1 1,2"), 2))
    assert trace == {
        1: pytest.approx((1 / 3, 4 / 9)),
        2: pytest.approx((4 / 9, 10 / 27)),
    }


def test_pagerank_step_from_uniform_ranks(spark, edges_of):
    uniform_df = create_small_df(
        spark, [(n, 1 / 7) for n in range(1, 8)], "id long, rank double"
    )
    expected = dict(
        enumerate([15 / 49, 8 / 49, 8 / 49, 9 / 98, 8 / 49, 9 / 98, 1 / 49], start=1)
    )
    assert collect_by_id(
        pagerank.pagerank_step(edges_of(TINY_EDGES), uniform_df)
    ) == pytest.approx(expected)


def test_pagerank_handles_duplicate_edges_self_loops_and_split_hubs(
    edges_of, as_if_large
):
    graph = generate_messy_graph(1) + [(1, n) for n in range(100)]
    ranks = collect_by_id(pagerank.pagerank(edges_of(graph), 3, damping=0.9))
    assert ranks == pytest.approx(brute_force.pagerank(graph, 3, 0.9), rel=1e-9)
    assert sum(ranks.values()) == pytest.approx(1)


def test_converged_pagerank_is_within_tolerance_with_spider_trap(edges_of):
    spider_trap = [(n, 200) for n in range(201, 400)] + [(200, 201)]
    graph = generate_sparse_graph(1) + spider_trap
    ranks = collect_by_id(pagerank.converged_pagerank(edges_of(graph)))
    assert ranks == pytest.approx(brute_force.pagerank(graph, 300, 0.85), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)


def test_personalized_pagerank_is_zero_for_unreachable_vertices(edges_of, ids_of):
    ranks = collect_by_id(
        pagerank.personalized_pagerank(edges_of("1,2 3,1"), ids_of(1, 1, 99), 2)
    )
    assert ranks == {1: pytest.approx(0.8725), 2: pytest.approx(0.1275), 3: 0}


def test_top_ranks_ignores_floating_point_noise(spark):
    ranks_df = create_small_df(
        spark, [(2, 0.3 + 1e-15), (1, 0.3), (3, 0.4), (4, 0.0)], "id long, rank double"
    )
    assert rows(pagerank.top_ranks(ranks_df, 3).select("place", "id")) == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]


def test_converged_pagerank_shuffles_arrays_instead_of_row_per_account(spark, edges_of):
    with stored_steps(spark) as metrics:
        ranks = collect_by_id(
            pagerank.converged_pagerank(edges_of(MESH_EDGES), damping=0.5)
        )
    assert ranks == pytest.approx(brute_force.pagerank(MESH_EDGES, 60, 0.5), rel=1e-3)
    assert max(metrics[SHUFFLED_ROWS]) < 10


def test_pagerank_step_handles_string_ids_and_partial_ranks_across_blocks(
    spark, as_if_large
):
    graph = [(f"a{n}", f"a{(n + 1) % 50}") for n in range(50)]
    edges_df = create_small_df(spark, graph, "src string, dst string")
    initial = [
        ("a7", 0.51),
        ("a7", 0.51),
        ("a9", None),
        ("", 3.0),
        ("stranger", 3.0),
        (None, 3.0),
    ]
    ranks_df = pagerank.pagerank_step(
        edges_df, create_small_df(spark, initial, "id string, rank double")
    )
    assert collect_by_id(ranks_df) == pytest.approx(
        {src: 0.01 for src, _ in graph} | {"a8": 0.51}
    )


def test_warm_start_from_saved_ranks_shuffles_arrays(spark, edges_of):
    saved_df = pagerank.pagerank(edges_of(MESH_EDGES), 6)
    with stored_steps(spark) as metrics:
        ranks = collect_by_id(
            pagerank.pagerank(edges_of(MESH_EDGES), 2, start=saved_df)
        )
    assert ranks == pytest.approx(brute_force.pagerank(MESH_EDGES, 8), rel=1e-9)
    assert max(metrics[SHUFFLED_ROWS]) < 10


def test_personalized_pagerank_does_not_materialize_every_iteration(
    spark, edges_of, ids_of
):
    ring = [(n, (n + 1) % 50) for n in range(50)]
    with stored_steps(spark) as metrics:
        ranks = collect_by_id(
            pagerank.personalized_pagerank(edges_of(ring), ids_of(0), 7, damping=0.5)
        )
    expected = {n: 0.5 ** (n + 1) if n < 7 else 0 for n in range(50)} | {7: 0.5**7}
    assert ranks == pytest.approx(expected)
    assert sum(metrics[SCANNED_ROWS]) < len(ring)


def test_iteration_uses_one_shuffle_without_reshuffling_edges(edges_of, as_if_large):
    def send_ones(block):
        return {"to_followees": np.ones(len(block["id"]))}

    graph = TINY_EDGES + [(1, n) for n in range(100)]
    with LinkMatrix(edges_of(graph)) as matrix:
        sums_df = matrix.rows(matrix.step(None, send_ones), dict, "incoming")
        assert [kind for kind, _ in iter_plan_nodes(sums_df.select("*"))].count(
            SHUFFLED_ROWS[0]
        ) == 1
        assert Counter(collect_by_id(sums_df)) == Counter(dst for _, dst in graph)


def test_dangling_mass_task_count_scales_with_edge_count(spark, edges_of, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 100)
    uniform_df = spark.range(500).selectExpr("id", "0.002D AS rank")
    with stored_steps(spark) as metrics:
        assert rows(pagerank.dangling_mass(edges_of(MESH_EDGES), uniform_df)) == [
            (pytest.approx(0.1),)
        ]
    assert max(metrics[SHUFFLE_TASKS]) == (len(MESH_EDGES) + 500) // 100
