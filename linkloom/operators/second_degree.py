"""Follow recommendations and audience sizes based on each account's two-hop neighbourhood.

Duplicate edges and self-loops are ignored. Results are exact. A *hub* is an account with more
two-hop paths through it than the graph has edges; enumerating them would cost its in-degree times
its out-degree. To avoid this, accounts are grouped into *circles* by the set of hubs they follow.
The adjacency lists of a circle's hubs are merged once for all its members, and the list of its
largest hub is only used for lookups. Each account enumerates just its non-hub paths and looks up
their endpoints in its circle.

Most accounts follow no hub and need only short adjacency lists. Their paths are never shuffled:
each block of such accounts fetches its followees' lists and counts the endpoints locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    size,
    when,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.degrees import degrees
from linkloom.operators.edges import reverse_edges, simple_edges, unify_id_types
from linkloom.operators.parcels import (
    BlockPartitioner,
    Columns,
    Message,
    plan_blocks_and_hubs,
)
from linkloom.operators.short_lists import (
    RaggedLists,
    factorize_ids,
    distinct_pair_indices,
    run_start_mask,
    group_by_owner,
    lookup_sorted,
    iter_group_batches,
    get_received_lists,
    expand_ranges,
)
from linkloom.plans import sizing
from linkloom.plans.joins import fan_out_join, lookup_join
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.ordering import OrderedRows
from linkloom.plans.rows import expand_copies

_CIRCLE = ["circle", "hub"]
_BYTES_PER_HUB = 48
# Number of adjacency list entries that take the same space as one typical row.
_ENTRIES_PER_ROW = 2


def recommend_follows(edges: DataFrame, limit: int) -> DataFrame:
    """Recommend to each ``src`` the not-yet-followed accounts ``dst`` its followees follow most.

    ``routes`` is the number of followees that follow ``dst``. Ties are broken by ascending id.
    """
    two_hops = _TwoHops(edges)
    candidates = two_hops.ends_without_hub(limit)
    if two_hops.has_hubs:
        hub_candidates = two_hops.ends_with_hub(two_hops.best_of_circle(limit))
        routes = col("routes") + col("hub_routes")
        candidates = candidates.unionByName(
            hub_candidates.select("src", "dst", routes.alias("routes"), "followed")
        )
    # Spark keeps only each task's top rows per account before it shuffles for this window.
    rank = row_number().over(Window.partitionBy("src").orderBy(desc("routes"), "dst"))
    return (
        candidates.where("NOT followed AND src != dst")
        .select("src", rank.alias("place"), "dst", "routes")
        .where(col("place") <= limit)
    )


def two_hop_audience(edges: DataFrame) -> DataFrame:
    """Count each vertex's ``followers`` and ``audience`` (distinct followers within two hops)."""
    two_hops = _TwoHops(reverse_edges(edges))
    partial_counts = (
        two_hops.ends_without_hub()
        .where("src != dst")
        .select("src", lit(1).alias("accounts"))
    )
    if two_hops.has_hubs:
        self_pairs = two_hops.members.df.withColumn("dst", col("src"))
        non_hub_counts = (
            two_hops.ends_with_hub(self_pairs)
            .where("hub_routes = 0")
            .select("src", lit(1))
        )
        partial_counts = partial_counts.union(non_hub_counts).union(
            two_hops.hub_reach().selectExpr("src", "reach - 1")
        )
    audiences = partial_counts.groupBy(col("src").alias("id")).agg(
        total("accounts").alias("audience")
    )
    followers = two_hops.degrees.df.select("id", col("out_degree").alias("followers"))
    return followers.join(audiences, "id", "left").fillna(0, ["audience"])


class _TwoHops:
    """Finds the accounts ``dst`` within two hops of each ``src``."""

    def __init__(self, edges: DataFrame) -> None:
        self._edges = materialize(simple_edges(unify_id_types(edges)))
        is_hub = col("in_degree").cast("double") * col("out_degree") > self._edges.rows
        self._is_long = is_hub | (
            col("out_degree") > math.isqrt(sizing.MAX_ROWS_PER_TASK)
        )
        self.degrees = materialize(
            degrees(self._edges.df),
            hubs=count_if(is_hub),
            long=count_if(self._is_long),
            short_paths=total(
                when(~self._is_long, col("in_degree") * col("out_degree"))
            ),
        )
        self.has_hubs = self.degrees.metrics["hubs"] > 0
        if self.has_hubs:
            self._form_circles(self.degrees.df.where(is_hub).select("id", "out_degree"))

    def ends_without_hub(self, best: int | None = None) -> DataFrame:
        """Return ``routes`` and ``followed`` for all endpoints of accounts that follow no hub.

        If ``best`` is set, only that many top not-yet-followed endpoints per account are
        guaranteed to be included.
        """
        edges = self._edges.df
        metrics = self.degrees.metrics
        if not metrics["long"]:
            return _find_endpoints_by_block(edges, None, metrics["short_paths"], best)
        high_degree_ids = self.degrees.df.where(self._is_long).selectExpr("id AS src")
        follower_edges = lookup_join(
            edges, high_degree_ids.toDF("dst"), "dst", metrics["long"], "left_semi"
        )
        skewed_sources = materialize(
            follower_edges.select("src").union(high_degree_ids).distinct()
        )
        low_degree_edges = lookup_join(
            edges, high_degree_ids, "src", metrics["long"], "left_anti"
        )
        block_endpoints = _find_endpoints_by_block(
            low_degree_edges, skewed_sources.df, metrics["short_paths"], best
        )
        if self.has_hubs:
            skewed_sources = materialize(
                skewed_sources.df.join(self.members.df, "src", "left_anti")
            )
        first_hop = materialize(
            lookup_join(
                edges, skewed_sources.df, "src", skewed_sources.rows, "left_semi"
            )
        )
        return block_endpoints.unionByName(
            _aggregate_routes(
                ["src", "dst"],
                self._second_hop(first_hop.df, first_hop.rows),
                first_hop.df,
            )
        )

    def ends_with_hub(self, extra_endpoints: DataFrame) -> DataFrame:
        """Return ``routes`` and ``followed`` for the endpoints of circle ``members``.

        Endpoints reachable only through hubs are omitted, but ``extra_endpoints`` are always
        included. Paths through hubs are counted in ``hub_routes``, not in ``routes``.
        """
        first_hop = lookup_join(
            self._edges.df, self.members.df, "src", self.members.rows
        )
        paths = self._second_hop(self._with_hubs(first_hop, "dst", "left_anti"))
        return self._with_hub_routes(
            _aggregate_routes(
                ["src", *_CIRCLE, "dst"], paths, first_hop, extra_endpoints
            )
        )

    def hub_reach(self) -> DataFrame:
        """Return each member's ``reach``: the number of distinct accounts its hubs follow."""
        extra_endpoints = self._with_hub_routes(self._merged.df.drop("lesser")).where(
            "largest IS NULL"
        )
        counts = self._circles.df.select("circle", "hub_degree")
        counts = counts.union(extra_endpoints.select("circle", lit(1)))
        reach = counts.groupBy("circle").agg(F.sum("hub_degree").alias("reach"))
        return lookup_join(self.members.df, reach, "circle", self._circles.rows)

    def best_of_circle(self, wanted: int) -> DataFrame:
        """Return enough top circle endpoints per member to yield ``wanted`` recommendations."""
        limits = self.degrees.df.selectExpr(
            "id AS src", f"out_degree + {wanted + 1} AS copies"
        )
        member_limits = materialize(self.members.df.join(limits, "src")).df
        circle_limits = member_limits.groupBy(*_CIRCLE).agg(
            F.max("copies").alias("copies")
        )
        largest_hub_endpoints = _join_top_n(
            circle_limits, self._hub_edges, "hub", ["dst"]
        ).select(*_CIRCLE, "dst")
        candidates = self._with_hub_routes(
            largest_hub_endpoints.union(self._merged.df.drop("lesser")).distinct()
        )
        scores = materialize(candidates.select("circle", "dst", "hub_routes"))
        return _join_top_n(member_limits, scores, "circle", [desc("hub_routes"), "dst"])

    def _form_circles(self, hubs: DataFrame) -> None:
        """Build circles, keyed by smallest member id. With m edges there are at most sqrt(m) hubs."""
        self._hubs = hubs
        hubs_by_degree = expr(
            "sort_array(collect_list(struct(hub_degree, dst AS hub)), false) AS hubs"
        )
        edges_to_hubs = self._with_hubs(self._edges.df, "dst")
        followed_hubs = materialize(edges_to_hubs.groupBy("src").agg(hubs_by_degree)).df
        circles = followed_hubs.groupBy("hubs").agg(F.min("src").alias("circle"))
        self._circles = materialize(
            circles.selectExpr(
                "*", "hubs[0].hub AS hub", "hubs[0].hub_degree AS hub_degree"
            ),
            widest_value=max_or_zero(size("hubs")) * _BYTES_PER_HUB,
        )
        memberships = lookup_join(
            followed_hubs,
            self._circles.df,
            "hubs",
            self._circles.rows,
            **self._circles.metrics,
        )
        self.members = materialize(memberships.select("src", *_CIRCLE))
        edges_from_hubs = self._with_hubs(self._edges.df, "src", "left_semi")
        self._hub_edges = materialize(edges_from_hubs.selectExpr("src AS hub", "dst"))
        circle_hubs = self._circles.df.selectExpr(*_CIRCLE, "explode(hubs.hub) AS dst")
        smaller_hub_paths = self._second_hop(circle_hubs.where("dst != hub")).groupBy(
            *_CIRCLE, "dst"
        )
        self._merged = materialize(smaller_hub_paths.agg(count("*").alias("lesser")))

    def _with_hub_routes(self, ends: DataFrame) -> DataFrame:
        """Add path counts to ``dst`` through the circle's ``largest`` and ``lesser`` hubs."""
        flagged_hub_edges = self._hub_edges.df.withColumn("largest", lit(1))
        ends = materialize(ends).df
        ends = lookup_join(
            ends, flagged_hub_edges, ["hub", "dst"], self._hub_edges.rows, "left"
        )
        ends = lookup_join(
            ends, self._merged.df, [*_CIRCLE, "dst"], self._merged.rows, "left"
        )
        return ends.withColumn(
            "hub_routes", expr("coalesce(largest, 0) + coalesce(lesser, 0)")
        )

    def _with_hubs(self, rows: DataFrame, end: str, how: str = "inner") -> DataFrame:
        hubs = self._hubs.toDF(end, "hub_degree")
        return lookup_join(rows, hubs, end, self.degrees.metrics["hubs"], how)

    def _second_hop(self, first_hop: DataFrame, rows: int | None = None) -> DataFrame:
        second_hop = self._edges.df.toDF("via", "dst")
        num_edges = self._edges.rows
        first_hop = first_hop.withColumnRenamed("dst", "via")
        return fan_out_join(
            first_hop, second_hop, "via", num_edges if rows is None else rows, num_edges
        )


def _find_endpoints_by_block(
    edges: DataFrame, excluded_sources: DataFrame | None, paths: int, best: int | None
) -> DataFrame:
    """Find endpoints for all accounts except ``excluded_sources``. Adjacency lists must be short."""
    blocks, _ = plan_blocks_and_hubs(edges, paths / _ENTRIES_PER_ROW)
    messages = blocks.dealt(edges)
    id_type = edges.dtypes[0][1]
    if excluded_sources is not None:
        messages = messages.union(blocks.dealt(excluded_sources.toDF("skipped")))
    for step in (_request_adjacency_lists, _send_adjacency_lists):
        messages = blocks.exchanged(messages, partial(step, blocks))
    schema = f"src {id_type}, dst {id_type}, routes long, followed boolean"
    return blocks.opened(messages, partial(_count_endpoints, best), schema)


def _request_adjacency_lists(
    blocks: BlockPartitioner, block: int, own: Columns
) -> Iterator[Message]:
    if "src" in own:
        order = distinct_pair_indices(own["src"], own["dst"])
        ids, sizes, dst = group_by_owner(own["src"][order], own["dst"][order])
        is_requester = ~lookup_sorted(np.sort(own.get("skipped", ids[:0])), ids)[1]
        yield block, {"id": ids, "size": sizes, "dst": dst, "asks": is_requester}
        requested_ids = np.sort(dst[np.repeat(is_requester, sizes)])
        requested_ids = requested_ids[run_start_mask(requested_ids)]
        yield from blocks.addressed(
            {"wanted": requested_ids, "reader": ids[:1].repeat(len(requested_ids))}
        )


def _send_adjacency_lists(
    blocks: BlockPartitioner, block: int, own: Columns
) -> Iterator[Message]:
    if "id" in own:
        is_requester = own["asks"]
        via = own["dst"][np.repeat(is_requester, own["size"])]
        yield block, {
            "id": own["id"][is_requester],
            "size": own["size"][is_requester],
            "via": via,
        }
        if "wanted" in own:
            lists = RaggedLists(own["id"], own["size"], own["dst"])
            yield from lists.sent(own["wanted"], own["reader"], blocks)


def _count_endpoints(best: int | None, block: int, own: Columns) -> Iterator[Columns]:
    lists = RaggedLists(*get_received_lists(own, own["id"]))
    starts, sizes = lists.find(own["via"])
    unique_ids, src_codes, via_codes, dst_codes = factorize_ids(
        own["id"], own["via"], lists.members
    )
    src_offsets = np.repeat(src_codes, own["size"]) * len(unique_ids)
    for batch in iter_group_batches(src_offsets, sizes + 1):
        edge_indices, entry_indices = expand_ranges(starts[batch], sizes[batch])
        edge_keys = src_offsets[batch] + via_codes[batch]
        path_keys = src_offsets[batch][edge_indices] + dst_codes[entry_indices]
        # The lowest bit sorts a direct edge before the two-hop paths with the same src and dst.
        keys = np.sort(np.concatenate([2 * edge_keys, 2 * path_keys + 1]))
        pair_starts = np.flatnonzero(run_start_mask(keys >> 1))
        (src, dst), followed = (
            np.divmod(keys[pair_starts] >> 1, len(unique_ids)),
            keys[pair_starts] & 1 == 0,
        )
        routes = np.diff(pair_starts, append=len(keys)) - followed
        selected = slice(None)
        if best is not None:
            selected = np.flatnonzero(~followed & (src != dst))
            selected = selected[
                np.argsort((src * (routes.max() + 1) - routes)[selected], kind="stable")
            ]
            src_starts = np.flatnonzero(run_start_mask(src[selected]))
            selected = selected[
                expand_ranges(
                    src_starts,
                    np.diff(src_starts, append=len(selected)).clip(0, max(best, 0)),
                )[1]
            ]
        endpoints = {"src": unique_ids[src[selected]], "dst": unique_ids[dst[selected]]}
        yield endpoints | {"routes": routes[selected], "followed": followed[selected]}


def _join_top_n(
    requests: DataFrame, lists: Snapshot, key: str, order: list[Column | str]
) -> DataFrame:
    """Join each row of ``requests`` to the top ``copies`` rows of ``lists`` with the same key."""
    ranked = OrderedRows.of(lists.df, [key], order).sum_before(before=lit(1)).df
    ranked = ranked.select(key, "dst", (col("before") + 1).alias("copy_no"))
    return lookup_join(expand_copies(requests).df, ranked, [key, "copy_no"], lists.rows)


def _aggregate_routes(
    key: list[str],
    paths: DataFrame,
    direct_edges: DataFrame,
    extra_endpoints: DataFrame | None = None,
) -> DataFrame:
    rows = paths.select(*key, lit(2).alias("hops")).union(
        direct_edges.select(*key, lit(1))
    )
    if extra_endpoints is not None:
        rows = rows.union(extra_endpoints.select(*key, lit(0)))
    return rows.groupBy(*key).agg(
        count_if(col("hops") == 2).alias("routes"),
        bool_or(col("hops") == 1).alias("followed"),
    )
