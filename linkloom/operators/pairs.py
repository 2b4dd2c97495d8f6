"""Connectivity queries for given pairs of accounts. Duplicate edges and self-loops are ignored.

Each query expands the endpoint with the shorter adjacency list and only looks up the other one.
The cost of a pair that involves a hub is therefore bounded by its lower-degree endpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from linkloom.operators.degrees import degrees
from linkloom.operators.edges import with_reversed_edges, simple_edges, drop_self_loops
from linkloom.plans import sizing
from linkloom.plans.buckets import BucketSpec
from linkloom.plans.joins import fan_out_join, lookup_join_endpoints, lookup_join
from linkloom.plans.lineage import Snapshot, materialize, scratch_path
from linkloom.plans.pruning import build_in_list
from linkloom.session import fixed_shuffle_conf

PAIR_KEY = ["src", "dst"]
GAP_KEY = ["from_id", "to_id"]

_ADJACENCY_KEY = ["id", "backward"]


def describe_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return connectivity features for each distinct (``src``, ``dst``) pair.

    ``src_follows`` and ``dst_follows`` flag direct edges, ``routes`` counts two-hop paths from
    ``src`` to ``dst``, and ``dst_followers`` is the in-degree of ``dst``. ``common_followers``
    counts accounts that follow both, and ``overlap`` is the Jaccard index of the two follower sets.
    """
    graph = RouteIndex(edges)
    pair_degrees = graph.with_degrees(pairs)
    candidate_edges = (
        pair_degrees.df.selectExpr(
            *PAIR_KEY, "src AS from_id", "dst AS to_id", "'src_follows' AS fact"
        )
        .union(pair_degrees.df.selectExpr(*PAIR_KEY, "dst", "src", "'dst_follows'"))
        .union(graph.step_closer(pair_degrees).withColumn("fact", lit("route")))
        .union(graph.step_to_followers(pair_degrees).withColumn("fact", lit("common")))
    )
    matched_edges = graph.linked(candidate_edges, *GAP_KEY)
    relation = col("fact")
    pair_stats = matched_edges.groupBy(*PAIR_KEY).agg(
        bool_or(relation == "src_follows").alias("src_follows"),
        bool_or(relation == "dst_follows").alias("dst_follows"),
        count_if(relation == "route").alias("routes"),
        count_if(relation == "common").alias("common_followers"),
    )
    return (
        pair_degrees.df.join(pair_stats, PAIR_KEY, "left")
        .fillna(
            {
                "src_follows": False,
                "dst_follows": False,
                "routes": 0,
                "common_followers": 0,
            }
        )
        .select(
            *pair_stats.columns,
            expr(
                "try_divide(common_followers, src_in + dst_in - common_followers) AS overlap"
            ),
            col("dst_in").alias("dst_followers"),
        )
    )


def pair_connections(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the columns from ``describe_pairs`` to every row of ``pairs``."""
    pair_stats = materialize(describe_pairs(pairs, edges))
    return lookup_join(pairs, pair_stats.df, PAIR_KEY, pair_stats.rows)


def pair_separation(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``separation`` to every row of ``pairs``: a distance of 0 to 3 hops, or null if farther.

    Uses a bidirectional search with two expansions, each from the endpoint with fewer edges.
    """
    graph = RouteIndex(edges)
    pair_degrees = graph.with_degrees(drop_self_loops(pairs))
    frontier = materialize(graph.step_closer(pair_degrees)).df
    one_hop = graph.linked(pair_degrees.df)
    two_hop = graph.linked(frontier, *GAP_KEY)
    resolved = materialize(
        _merge_min_hops(_tag_pairs(one_hop, 1), _tag_pairs(two_hop, 2))
    )
    unresolved = materialize(
        lookup_join(frontier, resolved.df, PAIR_KEY, resolved.rows, "left_anti")
    )
    gaps = graph.with_degrees(unresolved.df.select(*GAP_KEY).toDF(*PAIR_KEY))
    connected_gaps = graph.routes(gaps).select(*PAIR_KEY).distinct().toDF(*GAP_KEY)
    three_hop = lookup_join(
        unresolved.df, connected_gaps, GAP_KEY, gaps.rows, "left_semi"
    )
    distances = materialize(_merge_min_hops(resolved.df, _tag_pairs(three_hop, 3)))
    separation = when(col("src") == col("dst"), 0).otherwise(col("fact"))
    joined = lookup_join(pairs, distances.df, PAIR_KEY, distances.rows, "left")
    return joined.select(*pairs.columns, separation.alias("separation"))


class Neighborhoods:
    """Materialized edges and degrees, reusable across queries on distinct pairs."""

    def __init__(self, edges: DataFrame) -> None:
        self._edges = materialize(simple_edges(edges))
        self._degrees = materialize(degrees(self._edges.df))

    def with_degrees(self, pairs: DataFrame) -> Snapshot:
        """Return the distinct pairs with ``src_in``, ``src_out``, ``dst_in`` and ``dst_out``."""
        degrees_df = self._degrees.df.toDF("id", "in", "out")
        joined = lookup_join_endpoints(
            pairs.select(*PAIR_KEY).distinct(), degrees_df, self._degrees.rows, "left"
        )
        return materialize(joined.fillna(0))

    def linked(
        self, df: DataFrame, src_col: str = "src", dst_col: str = "dst"
    ) -> DataFrame:
        """Return the rows for which an edge exists from ``src_col`` to ``dst_col``."""
        edges = self._edges.df.toDF(src_col, dst_col)
        # A lookup in a large table scans ``df`` twice, which would recompute its upstream joins.
        size_bytes = sizing.estimate_table_bytes(edges, self._edges.rows)
        if not sizing.fits_broadcast(df.sparkSession, size_bytes):
            df = materialize(df).df
        return lookup_join(df, edges, [src_col, dst_col], self._edges.rows, "left_semi")

    def step_closer(self, pair_degrees: Snapshot) -> DataFrame:
        """Expand the lower-degree endpoint one hop; return each ``from_id`` to ``to_id`` gap."""
        backward = col("dst_in") < col("src_out")
        neighbors = self._neighbors(pair_degrees, from_dst=backward, backward=backward)
        return neighbors.selectExpr(
            *PAIR_KEY,
            "if(backward, src, neighbor) AS from_id",
            "if(backward, neighbor, dst) AS to_id",
        )

    def routes(self, pair_degrees: Snapshot) -> DataFrame:
        """Return one row per two-hop path ``src`` -> ``via`` -> ``dst``."""
        matched = self.linked(self.step_closer(pair_degrees), *GAP_KEY)
        return matched.selectExpr(*PAIR_KEY, "if(from_id = src, to_id, from_id) AS via")

    def step_to_followers(self, pair_degrees: Snapshot) -> DataFrame:
        """Pair each follower of the endpoint with the lower in-degree with the other endpoint."""
        from_dst = col("dst_in") < col("src_in")
        followers = self._neighbors(pair_degrees, from_dst=from_dst, backward=lit(True))
        return followers.selectExpr(
            *PAIR_KEY, "neighbor AS from_id", "if(id = dst, src, dst) AS to_id"
        )

    def _neighbors(
        self, pair_degrees: Snapshot, from_dst: Column, backward: Column
    ) -> DataFrame:
        start = when(from_dst, col("dst")).otherwise(col("src"))
        in_degree = when(from_dst, col("dst_in")).otherwise(col("src_in"))
        out_degree = when(from_dst, col("dst_out")).otherwise(col("src_out"))
        degree = when(backward, in_degree).otherwise(out_degree)
        frontier = pair_degrees.df.select(*PAIR_KEY, start, backward, degree).toDF(
            *PAIR_KEY, *_ADJACENCY_KEY, "length"
        )
        return self._walk(frontier.where("length > 0"), pair_degrees.rows).drop(
            "length"
        )

    def _walk(self, frontier: DataFrame, row_count: int) -> DataFrame:
        """Join each row to every ``neighbor`` in its adjacency list, whose size is ``length``."""
        return fan_out_join(
            frontier,
            _lists(self._edges.df),
            _ADJACENCY_KEY,
            row_count,
            2 * self._edges.rows,
        )


class RouteIndex(Neighborhoods):
    """Neighborhoods stored in sorted buckets, so queries do not reshuffle the edges.

    Edges are bucketed by pair and again as adjacency lists for both endpoints. Lists that exceed
    the target bucket size are stored separately, spread across many files.
    """

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        num_buckets = sizing.estimate_task_count(spark, 2 * edges.count())
        by_pair = BucketSpec(num_buckets, PAIR_KEY)
        by_vertex = BucketSpec(num_buckets, _ADJACENCY_KEY)
        with fixed_shuffle_conf(spark, num_buckets):
            self._edges = by_pair.write(simple_edges(edges), scratch_path(spark))
            min_rows = min(sizing.MIN_ROWS_PER_TASK, sizing.MAX_ROWS_PER_TASK)
            self._share = max(2 * self._edges.rows // num_buckets, min_rows)
            is_hub = greatest("in_degree", "out_degree") > self._share
            degrees_df = degrees(self._edges.df).sortWithinPartitions("id")
            self._degrees = materialize(degrees_df, long=count_if(is_hub))
            short_lists, hub_dfs = _lists(self._edges.df), []
            if self._degrees.metrics["long"]:
                unpivot_expr = (
                    "stack(2, false, out_degree, true, in_degree) AS (backward, length)"
                )
                lengths = self._degrees.df.selectExpr("id", unpivot_expr)
                hub_keys = broadcast(lengths.where(col("length") > self._share))
                hub_lists = short_lists.join(hub_keys, _ADJACENCY_KEY, "left_semi")
                hub_dfs.append(
                    materialize(hub_lists.sort(*_ADJACENCY_KEY, "neighbor")).df
                )
                short_lists = short_lists.join(hub_keys, _ADJACENCY_KEY, "left_anti")
            self._short = by_vertex.write(
                by_vertex.partitioned(short_lists), scratch_path(spark)
            ).df
        self._lists = reduce(DataFrame.unionByName, hub_dfs, self._short)

    def between(self, pairs: DataFrame) -> Neighborhoods:
        """Return a view for ``routes`` queries, pruned to the edges of ``pairs`` if it is small."""
        src_ids = build_in_list(pairs, "src")
        dst_ids = build_in_list(pairs, "dst")
        if src_ids is None or dst_ids is None:
            return self
        outgoing = self._lists.where(f"id IN {src_ids} AND NOT backward")
        incoming = self._lists.where(
            f"id IN {dst_ids} AND backward AND neighbor NOT IN {src_ids}"
        )
        edges_df = outgoing.select("id", "neighbor").union(
            incoming.select("neighbor", "id")
        )
        degrees_df = self._degrees.df.where(f"id IN {src_ids} OR id IN {dst_ids}")
        return _IndexView(
            replace(self._edges, df=edges_df.toDF(*PAIR_KEY)),
            replace(self._degrees, df=degrees_df),
        )

    def linked(
        self, df: DataFrame, src_col: str = "src", dst_col: str = "dst"
    ) -> DataFrame:
        candidates = materialize(df).df
        edges = self._edges.df.toDF(src_col, dst_col)
        join_keys = [src_col, dst_col]

        def join_skewed(skewed_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
            return skewed_df.join(
                broadcast(edges.join(hot_keys, join_keys, "left_semi")), join_keys
            )

        return self._join_in_place(
            candidates, edges, join_keys, count("*"), join_skewed
        )

    def _walk(self, frontier: DataFrame, row_count: int) -> DataFrame:
        def join_skewed(skewed_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
            adjacency = materialize(
                self._lists.join(hot_keys, _ADJACENCY_KEY, "left_semi")
            )
            return fan_out_join(
                skewed_df,
                adjacency.df,
                _ADJACENCY_KEY,
                row_count,
                adjacency.rows,
                "shuffle",
            )

        return self._join_in_place(
            frontier, self._short, _ADJACENCY_KEY, F.sum("length"), join_skewed
        )

    def _join_in_place(
        self,
        df: DataFrame,
        bucketed_df: DataFrame,
        join_keys: list[str],
        cost: Column,
        join_skewed: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Join ``df`` to a bucketed table, handling skewed keys separately.

        Keys whose ``cost`` exceeds the target bucket size are joined by ``join_skewed``.
        """
        key_costs = df.groupBy(*join_keys).agg(cost.alias("work"))
        hot_snapshot = materialize(
            key_costs.where(col("work") > self._share).select(*join_keys)
        )
        if not hot_snapshot.rows:
            return df.join(bucketed_df.hint("merge"), join_keys)
        hot_keys = broadcast(hot_snapshot.df)
        non_skewed = df.join(hot_keys, join_keys, "left_anti").join(
            bucketed_df.hint("merge"), join_keys
        )
        return non_skewed.unionByName(
            join_skewed(df.join(hot_keys, join_keys, "left_semi"), hot_keys)
        )


class _IndexView(Neighborhoods):
    """A filtered view of the edges and degrees materialized by an index."""

    def __init__(self, edges: Snapshot, sizes: Snapshot) -> None:
        self._edges, self._degrees = edges, sizes


def _lists(edges: DataFrame) -> DataFrame:
    return with_reversed_edges(edges).toDF("id", "neighbor", "backward")


def _tag_pairs(df: DataFrame, value: str | int) -> DataFrame:
    return df.select(*PAIR_KEY, lit(value).alias("fact"))


def _merge_min_hops(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).groupBy(*PAIR_KEY).agg(F.min("fact").alias("fact"))
