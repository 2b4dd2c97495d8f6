"""Tests for the results and shuffle volume of joining two-hop paths to their closing edges."""

import pytest

from linkloom.jobs import triangles as jobs
from linkloom.operators import paths
from linkloom.plans import joins, lineage, sizing
from linkloom.plans import rows as row_tools
from linkloom.plans.bloom import BloomFilter
from linkloom.plans.rows import create_small_df
from linkloom.session import temporary_settings
from tests import brute_force
from tests.comparing import get_physical_plan, rows, rows_shuffled
from tests.samples import generate_messy_graph

OPEN_PATHS = 200_000


@pytest.fixture
def no_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stored(monkeypatch):
    """Record the intermediate DataFrames that are materialized."""
    materialized_dfs = []

    def materialize_spy(df, **metrics):
        materialized_dfs.append(df)
        return lineage.materialize(df, **metrics)

    for module in (paths, joins, row_tools):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized_dfs


@pytest.fixture
def mostly_open(spark, edges_of):
    """Return many distinct paths and an edge table with two closing edges each for 50 of them."""
    paths_df = spark.range(OPEN_PATHS).selectExpr("id AS src", "-id AS dst")
    return paths_df, edges_of(
        [(-n, n) for n in range(50)] * 2 + [(n, n + 1) for n in range(900)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(300_000).selectExpr("id AS a", "string(id % 7) AS b")
    keys_df = probe_df.where("a % 10 = 0").selectExpr("int(a) AS a", "b")
    bloom = BloomFilter(keys_df, 30_000)
    [(true_positives, total_positives)] = rows(
        bloom.sift(probe_df).selectExpr("count_if(a % 10 = 0)", "count(*)")
    )
    assert (
        true_positives == 30_000 and total_positives - true_positives < 0.003 * 270_000
    )
    flag_counts_df = bloom.mark(probe_df, "maybe").selectExpr(
        "count_if(maybe)", "count(*)"
    )
    assert rows(flag_counts_df) == [(total_positives, 300_000)]


@pytest.mark.parametrize(("limit", "most"), [(1200, 1500), (100, 10_000)])
def test_bloom_filter_at_size_limit_has_no_false_negatives(
    spark, monkeypatch, limit, most
):
    monkeypatch.setattr(sizing, "MAX_REQUESTED_BROADCAST_BYTES", limit)
    matches = rows(BloomFilter(spark.range(1000), 1000).sift(spark.range(10_000)))
    assert matches[:1000] == [(n,) for n in range(1000)] and 1000 < len(matches) <= most


@pytest.mark.parametrize(("closing", "copies"), [("inner", 2), ("semi", 1)])
def test_broadcast_join_avoids_shuffling_or_materializing_paths(
    mostly_open, stored, closing, copies
):
    closed_df = paths.close_paths(*mostly_open, closing)
    assert not any("Range" in get_physical_plan(df) for df in stored)
    assert (
        "Aggregate" not in get_physical_plan(closed_df)
        and rows_shuffled(closed_df) == 0
    )
    assert rows(closed_df) == sorted([(n, -n) for n in range(50)] * copies)


@pytest.mark.parametrize(("closing", "copies"), [("inner", 2), ("semi", 1)])
def test_open_paths_are_dropped_before_any_shuffle(
    mostly_open, stored, no_broadcasts, closing, copies
):
    closed_df = paths.close_paths(*mostly_open, closing)
    assert rows(closed_df) == sorted([(n, -n) for n in range(50)] * copies)
    assert sum(map(rows_shuffled, [*stored, closed_df])) < OPEN_PATHS / 40


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_count_avoids_shuffling_open_paths(spark, mostly_open, threshold):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        counts_df = paths.count_closed_paths(*mostly_open)
        assert rows_shuffled(counts_df) < OPEN_PATHS / 40 and rows(counts_df) == [
            (OPEN_PATHS, 100)
        ]


@pytest.mark.parametrize("closing", ["inner", "semi"])
@pytest.mark.parametrize("strategy", ["shuffle", "broadcast"])
def test_handles_heavily_duplicated_closing_edge(edges_of, closing, strategy):
    graph = generate_messy_graph(3) + [(500, 501), (501, 502), *[(502, 500)] * 150]
    paths_df = edges_of(brute_force.paths(graph))
    closed_df = paths.close_paths(paths_df, edges_of(graph), closing, strategy)
    assert rows(closed_df) == sorted(brute_force.closed_paths(graph, closing))


@pytest.mark.parametrize("strategy", ["shuffle", "auto"])
def test_handles_text_ids_nulls_and_extra_columns(spark, strategy):
    edges_df = create_small_df(
        spark, [("b", "a"), ("b", "a"), (None, "a")], "src string, dst string"
    )
    path_rows = [(1, "a", "b"), (2, "b", "a"), (3, "a", None)]
    paths_df = create_small_df(spark, path_rows, "n int, src string, dst string")
    assert (
        rows(paths.close_paths(paths_df, edges_df, "semi", strategy)) == path_rows[:1]
    )
    assert (
        rows(paths.close_paths(paths_df, edges_df, "inner", strategy))
        == path_rows[:1] * 2
    )
    assert rows(paths.with_closing_edges(paths_df, edges_df, strategy)) == [
        (*path_rows[0], 2)
    ]


@pytest.mark.parametrize("closing", ["inner", "semi"])
def test_job_matches_brute_force_with_and_without_precomputed_paths(
    spark, text_folder, tmp_path, closing
):
    graph = generate_messy_graph(4)
    edges_dir = text_folder("edges", "".join(f"{src},{dst}\n" for src, dst in graph))
    jobs.store_two_hop_paths(spark, edges_dir, f"{tmp_path}/paths")
    for name, paths_dir in {"picked": f"{tmp_path}/paths", "made": None}.items():
        closed_df = jobs.store_closed_paths(
            spark, edges_dir, f"{tmp_path}/{name}", paths_dir, closing=closing
        )
        assert rows(closed_df) == sorted(brute_force.closed_paths(graph, closing))
