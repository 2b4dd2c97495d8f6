"""Tests that iterative algorithms return the same results after repeated executor loss."""

import pytest

from linkloom.operators.distances import shortest_distances
from linkloom.operators.pagerank import pagerank
from linkloom.plans import lineage
from linkloom.plans.buckets import BucketedLog
from tests import brute_force
from tests.comparing import collect_by_id
from tests.samples import TINY_EDGES, generate_messy_graph


@pytest.fixture
def losses(spark, monkeypatch):
    """Drop all cached RDDs and shuffle outputs before each snapshot; record RDD eviction counts."""
    jsc, eviction_counts = spark.sparkContext._jsc, []

    def with_executor_loss(func):
        def wrapper(*args):
            cached_rdds = list(jsc.getPersistentRDDs().values())
            for rdd in cached_rdds:
                rdd.unpersist(True)
            eviction_counts.append(len(cached_rdds))
            spark_env = jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            return func(*args)

        return wrapper

    monkeypatch.setattr(
        lineage, "scratch_path", with_executor_loss(lineage.scratch_path)
    )
    monkeypatch.setattr(BucketedLog, "append", with_executor_loss(BucketedLog.append))
    return eviction_counts


def test_bfs_recovers_from_executor_loss(edges_of, losses):
    actual = collect_by_id(shortest_distances(edges_of(TINY_EDGES), 7))
    assert actual == brute_force.distances(TINY_EDGES, 7) and len(losses) > max(
        actual.values()
    )


def test_pagerank_with_split_hubs_recovers_from_executor_loss(
    edges_of, losses, as_if_large
):
    graph = generate_messy_graph(1) + [(1, n) for n in range(100)]
    ranks = collect_by_id(pagerank(edges_of(graph), 2))
    assert any(losses) and ranks == pytest.approx(brute_force.pagerank(graph, 2))
