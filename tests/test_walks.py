"""Tests for intersection-based closed walk counting: correctness and load balancing."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from linkloom.operators import walks as walk_plans
from linkloom.operators.edges import ties
from linkloom.operators.walks import ClosedWalkCounter
from linkloom.plans import sizing
from tests.comparing import get_physical_plan, iter_plan_metrics, rows


def count_walks_by_matrix(adjacency, closing):
    closing_edges = adjacency if closing == "inner" else adjacency > 0
    return int(np.trace(adjacency @ adjacency @ closing_edges))


def generate_dense_multigraph(seed, size=70):
    """Return an edge count matrix (mostly 0 or 1, some large) with self-loops and low-degree vertices."""
    rng = np.random.default_rng(seed)
    multiplicities = rng.choice(
        [1, 2, 3, 6, 37], (size, size), p=[0.8, 0.1, 0.05, 0.04, 0.01]
    )
    vertex_weights = rng.choice([0.05, 0.7, 1], size)
    return multiplicities * (
        rng.random((size, size)) < np.outer(vertex_weights, vertex_weights)
    )


def listed(adjacency):
    ids = random.Random(0).sample(range(-500, 500), len(adjacency))
    return [
        (ids[a], ids[b]) for (a, b), n in np.ndenumerate(adjacency) for _ in range(n)
    ]


def build_complete_graph(spark, size):
    pairs_df = spark.range(size * size).selectExpr(
        f"id DIV {size} AS src", f"id % {size} AS dst"
    )
    return pairs_df.where("src != dst")


def count_walks_per_task(counter):
    probes_df = counter.probes().withColumn("task", spark_partition_id())
    return [walks for _, walks in rows(probes_df.groupBy("task").sum("walks"))]


@pytest.mark.parametrize("closing", ["inner", "semi"])
@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
def test_count_with_duplicate_edges_and_self_loops_matches_matrix_product(
    edges_of, closing, strategy
):
    adjacency = generate_dense_multigraph(len(closing + strategy))
    count_df = ClosedWalkCounter(
        edges_of(listed(adjacency)), closing, strategy
    ).closed_walks()
    assert "array_position" not in get_physical_plan(count_df)
    assert rows(count_df) == [(count_walks_by_matrix(adjacency, closing),)]


@pytest.mark.parametrize(
    ("closing", "walks"), [("inner", 3 * 2**18), ("semi", 2 * 2**18 + 1)]
)
def test_high_multiplicity_edge_adds_few_probe_rows(spark, edges_of, closing, walks):
    duplicates_df = spark.range(2**18).selectExpr("1L AS src", "2L AS dst")
    probes_df = ClosedWalkCounter(
        duplicates_df.union(edges_of("2,3 3,1")), closing
    ).probes()
    [(probe_count, walk_count)] = rows(probes_df.agg(count("*"), F.sum("walks")))
    assert walk_count == walks and probe_count <= 19


@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
def test_dense_graph_is_balanced_across_cores_without_materializing_triangles(
    spark, strategy
):
    counter = ClosedWalkCounter(
        build_complete_graph(spark, 200).coalesce(1), strategy=strategy
    )
    plan_nodes = list(iter_plan_metrics(counter.closed_walks()))
    assert max(metrics.get("numOutputRows", 0) for _, metrics in plan_nodes) < 200**2
    assert any(node_type == "SortMergeJoinExec" for node_type, _ in plan_nodes) == (
        strategy == "shuffle"
    )

    walks_per_task = count_walks_per_task(counter)
    assert sum(walks_per_task) == 200 * 199 * 198
    assert len(walks_per_task) >= min(spark.sparkContext.defaultParallelism, 8)
    assert max(walks_per_task) < 2 * sum(walks_per_task) / len(walks_per_task)


def test_hub_probes_are_split_across_tasks(edges_of, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 400)
    graph = [(-1, -2), *(edge for n in range(900) for edge in ((n, -1), (-2, n)))]
    walks_per_task = count_walks_per_task(
        ClosedWalkCounter(edges_of(graph), strategy="shuffle")
    )
    assert sum(walks_per_task) == 2700 and max(walks_per_task) < 600


def test_probe_generation_is_parallelized_for_very_dense_graph(spark, monkeypatch):
    monkeypatch.setattr(walk_plans, "_DENSE_WORK_PER_ENTRY", 10)
    count_df = ClosedWalkCounter(
        build_complete_graph(spark, 70), strategy="shuffle"
    ).closed_walks()
    assert "hashpartitioning(id" in get_physical_plan(count_df) and rows(count_df) == [
        (70 * 69 * 68,)
    ]


def test_broadcast_falls_back_to_shuffle_for_oversized_adjacency_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_REQUESTED_BROADCAST_BYTES", 1000)
    count_df = ClosedWalkCounter(
        build_complete_graph(spark, 20), strategy="broadcast"
    ).closed_walks()
    assert "SortMergeJoin" in get_physical_plan(count_df) and rows(count_df) == [
        (20 * 19 * 18,)
    ]
