"""Tests for skew-resistant joins and ordering, and the physical plans of operators using them."""

from collections import Counter
from contextlib import ExitStack
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from linkloom.operators.edges import filter_max_id
from linkloom.operators.graph import Graph
from linkloom.operators.paths import two_hop_paths
from linkloom.operators.second_degree import recommend_follows
from linkloom.plans import rows as row_tools
from linkloom.plans import sizing
from linkloom.plans.joins import fan_out_join, lookup_join
from linkloom.plans.ordering import OrderedRows, with_row_numbers
from linkloom.session import temporary_settings
from linkloom.sources.warehouse import Warehouse
from tests.comparing import get_physical_plan, rows
from tests.samples import TINY_EDGES


def largest_task_share(df):
    row_counts = Counter(
        partition_id for (partition_id,) in rows(df.select(spark_partition_id()))
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.fixture
def many_slices(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_broadcast_requires_estimated_size_within_limit(spark, edges_of):
    assert sizing.fits_broadcast(spark, sizing.estimate_table_bytes(edges_of(""), 1000))
    assert not sizing.fits_broadcast(
        spark, sizing.estimate_table_bytes(edges_of(""), 10**6)
    )
    assert sizing.fits_broadcast(
        spark, sizing.estimate_table_bytes(edges_of(""), 10**6), "broadcast"
    )
    assert not sizing.fits_broadcast(
        spark, sizing.estimate_table_bytes(edges_of(""), 10**9), "broadcast"
    )
    assert not sizing.fits_broadcast(spark, 1, "shuffle")
    assert not sizing.fits_broadcast(
        spark, sizing.estimate_table_bytes(spark.sql("SELECT 'text'"), 1)
    )
    with pytest.raises(ValueError, match="strategy"):
        sizing.fits_broadcast(spark, 1, "fastest")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_plain_join(edges_of, as_if_large, how):
    skewed_df = edges_of(
        [(key, n) for n in range(100) for key in (1, 2, n)] + [(None, 0)]
    )
    lookup_df = edges_of([(key, -key) for key in range(1, 50, 2)]).toDF("src", "value")
    joined_df = lookup_join(skewed_df, lookup_df, "src", 25, how)
    assert get_physical_plan(joined_df).count("- Exchange") == 2
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "src", how))
    assert largest_task_share(joined_df) < 0.35


def test_lookup_join_partition_count_accounts_for_lookup_table_size(
    edges_of, as_if_large
):
    lookup_df = edges_of([(key, -key) for key in range(400)]).toDF("src", "value")
    joined_df = lookup_join(edges_of("7,1"), lookup_df, "src", 400)
    assert joined_df.rdd.getNumPartitions() >= 10
    assert rows(joined_df) == [(7, 1, -7)]


def test_lookup_join_prefilters_large_table_with_semi_join(edges_of):
    joined_df = lookup_join(
        edges_of("7,1 8,1"),
        edges_of(TINY_EDGES).toDF("src", "value"),
        "src",
        10**6,
        "left",
    )
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert rows(joined_df) == [(7, 1, 1), (8, 1, None)]


def test_fan_out_join_distributes_key_skewed_on_both_sides(edges_of, as_if_large):
    left_df = edges_of([(7, n) for n in range(40)] + [(n, n) for n in range(20)])
    right_df = edges_of([(7, n) for n in range(15)] + [(n, n) for n in range(10, 30)])
    right_df = right_df.toDF("src", "other")
    joined_df = fan_out_join(left_df, right_df, "src", 60, 35)
    assert rows(joined_df) == rows(left_df.join(right_df, "src"))
    assert largest_task_share(joined_df) < 0.2
    assert "hashpartitioning" not in get_physical_plan(joined_df)


def test_running_aggregates_span_partitions(edges_of, many_slices):
    groups = {1: list(range(200)), 2: [5], 3: list(range(-30, 0))}
    df = edges_of([(key, value) for key in groups for value in reversed(groups[key])])
    ordered = OrderedRows.of(df, ["src"], ["dst"])
    assert len(ordered.df.inputFiles()) > 4
    result = ordered.sum_before(total=col("dst")).max_before(previous=col("dst"))
    assert rows(result.df) == [
        (key, *row)
        for key, values in groups.items()
        for row in zip(values, accumulate(values, initial=0), [None, *values])
    ]


def test_row_numbers_are_consecutive_across_partitions(edges_of, many_slices):
    pairs = [(n, n % 7) for n in range(100)]
    expected = enumerate(sorted(pairs, key=lambda pair: (-pair[1], pair[0])), start=1)
    numbered_df = with_row_numbers(edges_of(pairs), [desc("dst"), "src"])
    assert rows(numbered_df) == sorted(
        (*pair, row_number) for row_number, pair in expected
    )


def test_expand_copies_distributes_large_counts_across_tasks(
    edges_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(row_tools, "COPIES_PER_RUN", 10)
    expanded = row_tools.expand_copies(edges_of("1,395 2,1").toDF("id", "copies"))
    assert expanded.rows == 396
    assert rows(expanded.df) == [*((1, n) for n in range(1, 396)), (2, 1)]
    assert largest_task_share(expanded.df) < 0.3


def test_graph_send_distributes_hubs_without_shuffling_edges(
    edges_of, ids_of, as_if_large
):
    edges = [(1, n) for n in range(300)] + [(2, 3)] * 100
    with Graph(edges_of(edges)) as graph:
        sent_df = graph.send(ids_of(1, 2, 3)).select("src", "dst", "copies")
        assert (
            "Exchange"
            not in get_physical_plan(sent_df).partition("InMemoryTableScan")[0]
        )
        assert rows(sent_df) == sorted(
            (*edge, copies) for edge, copies in Counter(edges).items()
        )
        assert largest_task_share(sent_df) < 0.35


def test_join_strategy_is_honored_unless_broadcast_exceeds_limit(edges_of, monkeypatch):
    assert "SortMergeJoin" in get_physical_plan(
        two_hop_paths(edges_of(TINY_EDGES), "shuffle")
    )
    assert "SortMergeJoin" not in get_physical_plan(
        two_hop_paths(edges_of(TINY_EDGES), "broadcast")
    )
    monkeypatch.setattr(sizing, "MAX_REQUESTED_BROADCAST_BYTES", 100)
    assert "SortMergeJoin" in get_physical_plan(
        two_hop_paths(edges_of(TINY_EDGES), "broadcast")
    )


def test_max_id_filter_is_pushed_down_to_scan(spark, warehouse):
    plan = get_physical_plan(filter_max_id(Warehouse(spark, warehouse).edges(), 300))
    assert "LessThan(follower,300)" in plan and "LessThan(followee,300)" in plan


def test_recommendations_apply_partial_top_k_before_shuffle(edges_of):
    plan = get_physical_plan(recommend_follows(edges_of(TINY_EDGES), 5))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_overlapping_temporary_settings_restore_original_value(spark):
    key = "spark.sql.shuffle.partitions"
    first, second = (temporary_settings(spark, {key: value}) for value in ("3", "5"))
    with ExitStack() as stack:
        stack.enter_context(first)
        with second:
            stack.close()
            assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == "8"
