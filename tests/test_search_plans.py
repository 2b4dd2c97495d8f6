"""Tests for the data scanned and shuffled in each hop of a graph search."""

from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from linkloom.jobs.distances import index_edges, search_index
from linkloom.operators import distances, search
from linkloom.operators.graph import Graph
from linkloom.plans import sizing
from linkloom.plans.buckets import ROWS_PER_PAGE, BucketedLog, BucketSpec
from tests import brute_force
from tests.comparing import collect_by_id, get_physical_plan, iter_plan_metrics, rows
from tests.samples import LARGEST_ID, generate_messy_graph


@pytest.fixture
def hops(monkeypatch):
    """Record each hop's metrics, summed by physical operator type."""
    original_append = BucketedLog.append
    hop_metrics = []

    def measure_and_append(log, df):
        if "LeftAnti" in get_physical_plan(df):
            hop_metrics.append(Counter())
            for operator, metrics in iter_plan_metrics(df):
                hop_metrics[-1].update(
                    {(operator, name): value for name, value in metrics.items()}
                )
                hop_metrics[-1][operator] += 1
        return original_append(log, df)

    monkeypatch.setattr(BucketedLog, "append", measure_and_append)
    return hop_metrics


def test_bucketed_log_preserves_bucketing_and_leaves_no_catalog_tables(spark):
    bucket_spec = BucketSpec(8, ["id"])
    log = BucketedLog(spark, bucket_spec)
    for batch in range(3):
        log.append(bucket_spec.partitioned(spark.range(100 * batch, 100 * batch + 100)))
    for _ in range(2):
        counts_df = log.whole().df.groupBy("id").count()
        assert "Exchange" not in get_physical_plan(counts_df)
        assert (
            rows(counts_df) == [(n, 1) for n in range(300)] and log.whole().rows == 300
        )
        log.compact()
    assert len(log.whole().df.inputFiles()) == 8
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("hub_edges", [0, 150_000])
def test_single_row_frontier_prunes_files_and_pages(
    spark, hops, monkeypatch, hub_edges
):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 50_000)
    chain_df = spark.range(300_000).selectExpr("id AS src", "id + 1 AS dst")
    hub_df = spark.range(hub_edges).selectExpr("-1L AS src", "id AS dst")
    result_df = distances.shortest_distances(chain_df.union(hub_df), 1000, max_hops=2)
    assert rows(result_df.where("dist IS NOT NULL")) == [
        (1000, 0),
        (1001, 1),
        (1002, 2),
    ]
    for hop, metrics in enumerate(hops, start=1):
        assert metrics["FileSourceScanExec", "numOutputRows"] <= 2 * ROWS_PER_PAGE
        assert metrics["FileSourceScanExec", "numFiles"] <= hop + 4
    assert len(hops) == 2


def test_visited_rows_and_edges_are_not_shuffled(edges_of, ids_of, hops, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 400)
    graph = [(source, n) for source in (1, 2) for n in range(100, 1100)]
    graph += [(n, n + 1) for n in range(2, 7)]
    result_df = distances.multi_source_distances(edges_of(graph), ids_of(1, 2))
    expected = brute_force.all_distances(graph, [1, 2])
    assert rows(result_df) == sorted(
        (s, *item) for s in expected for item in expected[s].items()
    )
    assert [metrics["ShuffleExchangeExec"] for metrics in hops] == [2] * 6
    shuffled_per_hop = [
        metrics["ShuffleExchangeExec", "shuffleRecordsWritten"] for metrics in hops
    ]
    assert shuffled_per_hop[2:] == [2, 2, 2, 1]


def test_visited_bucket_count_scales_with_source_count(edges_of, ids_of, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 200)
    star_df = edges_of([edge for n in range(1, 50) for edge in ((0, n), (n, 0))])
    for num_sources, num_buckets in ((2, 1), (40, 10)):
        result_df = distances.multi_source_distances(
            star_df, ids_of(*range(num_sources))
        )
        rows_per_file = Counter(rows(result_df.select(input_file_name())))
        assert (
            rows_per_file.total() == 50 * num_sources
            and max(rows_per_file.values()) < 300
        )
        assert len({name.rsplit("_", 1)[1] for (name,) in rows_per_file}) == num_buckets


def test_hub_edges_are_distributed_across_buckets(edges_of, ids_of, as_if_large):
    edges = [(1, n) for n in range(600)] + [(2, 3)] * 100
    with Graph(edges_of(edges)) as graph:
        sent_df = graph.index.send(ids_of(1, 2, 3), 3)
        assert rows(sent_df) == sorted(set(edges))
        rows_per_partition = Counter(rows(sent_df.select(spark_partition_id())))
    assert max(rows_per_partition.values()) < 150


@pytest.mark.parametrize("text_ids", [False, True])
def test_persisted_index_is_searchable_by_path(
    spark, text_folder, tmp_path, as_if_large, text_ids
):
    id_type = str if text_ids else int
    graph = [
        tuple(map(id_type, edge))
        for edge in generate_messy_graph(1) + [(1, n) for n in range(99)]
    ]
    input_dir = text_folder("edges", "".join(f"{src},{dst}\n" for src, dst in graph))
    index_dir = f"{tmp_path}/ann's index"
    assert rows(index_edges(spark, input_dir, index_dir, text_ids=text_ids)) == sorted(
        set(graph)
    )
    expected = brute_force.all_distances(graph, map(id_type, (1, 3, 777)))
    assert rows(search_index(spark, "1,3,3,777", index_dir, max_hops=2)) == sorted(
        (source, *item)
        for source in expected
        for item in expected[source].items()
        if item[1] <= 2
    )


def test_deep_search_compacts_frontiers(edges_of, monkeypatch):
    monkeypatch.setattr(search, "_MAX_FRONTIERS", 2)
    ring = [(n, (n + 1) % 8) for n in range(8)]
    assert collect_by_id(distances.shortest_distances(edges_of(ring), 0)) == {
        n: n for n in range(8)
    }


def test_resume_distances_allows_negative_values_and_avoids_overflow(edges_of):
    saved_df = edges_of([(1, LARGEST_ID - 2), (5, -3)]).toDF("id", "dist")
    result_df = distances.resume_distances(edges_of("1,2 2,3 3,4 5,6"), saved_df)
    assert collect_by_id(result_df) == {
        1: LARGEST_ID - 2,
        2: LARGEST_ID - 1,
        3: None,
        4: None,
        5: -3,
        6: -2,
    }


def test_int_and_long_ids_map_to_same_buckets(edges_of, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 1)
    edges_df = edges_of("1,2 2,3 3,1").selectExpr("int(src) AS src", "int(dst) AS dst")
    result_df = distances.resume_distances(
        edges_df, edges_of("1,0").toDF("id", "dist"), max_hops=5
    )
    assert collect_by_id(result_df) == {1: 0, 2: 1, 3: 2}
