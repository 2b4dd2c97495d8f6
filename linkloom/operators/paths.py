"""Count and enumerate two-hop paths a->b->c, and join them to their closing edges c->a.

Each duplicate edge produces its own paths, a path may end at its start vertex, and a self-loop
joins with itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.degrees import degrees, explode_tie_endpoints
from linkloom.operators.edges import reverse_edges, ties
from linkloom.plans.bloom import BloomFilter
from linkloom.plans.joins import fan_out_join, lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import OrderedRows, ranked_top_n
from linkloom.plans.rows import count_copies, expand_copies
from linkloom.plans.sizing import (
    Strategy,
    fits_broadcast,
    task_sizing_conf,
    estimate_table_bytes,
)

# "inner" counts a path once per copy of its closing edge; "semi" counts it once if any exists.
ClosingJoinType = Literal["inner", "semi"]

_ENDS = ["src", "dst"]
_MOST_STREAMED_COPIES = 100


def two_hop_cardinality(edges: DataFrame) -> DataFrame:
    """Compute the exact number of two-hop ``paths`` from vertex degrees alone."""
    return _count_paths_per_vertex(edges).agg(total("paths").alias("paths"))


def two_hop_hotspots(edges: DataFrame, limit: int) -> DataFrame:
    """Return the top intermediate vertices by path count, with their share of all paths."""
    path_counts = materialize(
        _count_paths_per_vertex(edges).where("paths > 0"), paths=total("paths")
    )
    top = ranked_top_n(path_counts.df, [desc("paths"), "id"], limit)
    return top.withColumn("path_share", col("paths") / path_counts.metrics["paths"])


def two_hop_paths(edges: DataFrame, strategy: Strategy = "auto") -> DataFrame:
    """Return the ``src`` and ``dst`` endpoints of every two-hop path."""
    numbered = expand_copies(count_copies(edges.select("src", "dst")))
    first_hop = numbered.df.toDF("src", "via", "first_copy")
    second_hop = numbered.df.toDF("via", "dst", "second_copy")

    def count_paths() -> int:
        return two_hop_cardinality(numbered.df).first().paths

    joined = fan_out_join(
        first_hop,
        second_hop,
        "via",
        numbered.rows,
        numbered.rows,
        strategy,
        count_paths,
    )
    return joined.select("src", "dst")


def with_closing_edges(
    paths: DataFrame, edges: DataFrame, strategy: Strategy = "auto"
) -> DataFrame:
    """Return the paths with edges from ``dst`` back to ``src``, counted in ``closing_edges``."""
    return _ClosingPairs(edges, strategy).joined_to(paths)


def close_paths(
    paths: DataFrame,
    edges: DataFrame,
    closing: ClosingJoinType = "inner",
    strategy: Strategy = "auto",
) -> DataFrame:
    """Return the paths that have a closing edge, repeated according to the ``closing`` join type.

    If the edges can be broadcast, paths are joined map-side and are never shuffled, aggregated or
    materialized. Otherwise, a Bloom filter on the closing pairs first drops nearly all open paths.
    The rest are counted per pair, joined, and expanded again across as many tasks as needed.
    Heavily duplicated closing edges also use this count-and-expand plan.
    """
    match_count = {"inner": col("closing_edges"), "semi": lit(1)}[closing]
    pairs = _ClosingPairs(edges, strategy)
    if pairs.fit_broadcast and closing == "semi":
        return paths.join(broadcast(pairs.df), _ENDS, "left_semi").select(
            *paths.columns
        )
    if pairs.fit_broadcast and pairs.most_copies <= _MOST_STREAMED_COPIES:
        copy_index = explode(sequence(lit(1), match_count))
        return (
            pairs.joined_to(paths)
            .withColumn("closing_edges", copy_index)
            .drop("closing_edges")
        )
    closed = pairs.joined_to(paths, count=True)
    path_counts = closed.select(
        *paths.columns, (col("copies") * match_count).alias("copies")
    )
    return expand_copies(path_counts).df.drop("copy_no")


def count_closed_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row counting the ``paths`` and the ``closed_walks`` they form with ``edges``.

    Paths are scanned once and never expanded. If the edges are too large to broadcast, paths that
    the Bloom filter rejects get null keys, so partial aggregation reduces them to one row per task.
    """
    pairs = _ClosingPairs(edges)
    if pairs.fit_broadcast:
        per_pair = paths.withColumn("paths", lit(1)).join(
            broadcast(pairs.df), _ENDS, "left"
        )
    else:
        masked_paths = pairs.filter.mark(paths.select(*_ENDS), "may_close").selectExpr(
            *(f"if(may_close, {column}, NULL) AS {column}" for column in _ENDS),
            "1 AS paths",
        )
        combined = masked_paths.unionByName(pairs.df, allowMissingColumns=True)
        sums = (F.sum(column).alias(column) for column in ("paths", "closing_edges"))
        per_pair = combined.groupBy(*_ENDS).agg(*sums)
    return per_pair.agg(
        total("paths").alias("paths"),
        total(col("paths") * col("closing_edges")).alias("closed_walks"),
    )


def size_below_bounds(edges: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Count ``edges`` and ``paths`` in the subgraph below each ``max_id``, omitting empty ones."""
    per_vertex = (
        explode_by_bound(edges, greatest("src", "dst"), bounds)
        .selectExpr(
            "max_id", "stack(2, dst, 1, 0, src, 0, 1) AS (id, incoming, outgoing)"
        )
        .groupBy("max_id", "id")
        .agg(F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    )
    return per_vertex.groupBy("max_id").agg(
        F.sum("outgoing").alias("edges"),
        F.sum(col("incoming") * col("outgoing")).alias("paths"),
    )


def explode_by_bound(
    rows: DataFrame, largest_id: Column, bounds: Sequence[int]
) -> DataFrame:
    """Repeat each row once for every bound ``max_id`` greater than its ``largest_id``."""
    max_id = explode(lit(sorted(set(bounds))).cast("array<long>"))
    return rows.withColumn("max_id", max_id).where(largest_id < col("max_id"))


def bounds_for_path_budgets(edges: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Find the largest vertex id bound within each budget, given as a percentage of all paths.

    An edge is included once the bound exceeds its larger id, its *level*. Cumulative degrees give
    the paths added per level, so all bounds are evaluated in two ordered passes, without a search.
    """
    degree_deltas = (
        explode_tie_endpoints(ties(edges))
        .groupBy("id", greatest("id", "other").alias("level"))
        .agg(F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    )
    path_delta = expr(
        "(in_before + incoming) * (out_before + outgoing) - in_before * out_before"
    )
    # Each edge has two endpoints, each the size of two ordinary rows during aggregation.
    with task_sizing_conf(edges.sparkSession, 4 * edges.count()):
        cumulative_degrees = OrderedRows.of(
            degree_deltas, ["id"], ["level"]
        ).sum_before(in_before=col("incoming"), out_before=col("outgoing"))
        per_level = cumulative_degrees.df.groupBy("level").agg(
            F.sum("outgoing").alias("new_edges"), F.sum(path_delta).alias("new_paths")
        )
        levels = materialize(per_level, paths=total("new_paths"))
        cumulative_counts = OrderedRows.of(levels.df, [], ["level"]).sum_before(
            edges=col("new_edges"), paths=col("new_paths")
        )
    budgets = [
        struct(
            lit(percent).alias("budget_percent"),
            lit(levels.metrics["paths"] * percent // 100).cast("long").alias("budget"),
        )
        for percent in percents
    ]
    return (
        cumulative_counts.df.select("*", inline(array(*budgets)))
        .where("paths <= budget")
        .groupBy("budget_percent", "budget")
        .agg(*(F.max(column).alias(column) for column in ("level", "edges", "paths")))
        .withColumnRenamed("level", "max_id")
    )


class _ClosingPairs:
    """Lookup table of closing edge counts, keyed by the path endpoints ``src`` and ``dst``."""

    def __init__(self, edges: DataFrame, strategy: Strategy = "auto") -> None:
        id_bytes = greatest(
            *(octet_length(col(column).cast("string")) for column in _ENDS)
        )
        edge_counts = count_copies(reverse_edges(edges).dropna()).toDF(
            *_ENDS, "closing_edges"
        )
        snapshot = materialize(
            edge_counts, most=max_or_zero("closing_edges"), widest=max_or_zero(id_bytes)
        )
        self.df = snapshot.df
        self.most_copies = snapshot.metrics["most"]
        self._rows = snapshot.rows
        self._strategy = strategy
        size_bytes = estimate_table_bytes(
            self.df, snapshot.rows, snapshot.metrics["widest"]
        )
        self.fit_broadcast = fits_broadcast(edges.sparkSession, size_bytes, strategy)
        self.filter = BloomFilter(self.df.select(*_ENDS), snapshot.rows)

    def joined_to(self, paths: DataFrame, count: bool = False) -> DataFrame:
        """Return the closed ``paths``, deduplicated with their ``copies`` if ``count`` is set."""
        if self.fit_broadcast:
            closed = paths.join(broadcast(self.df), _ENDS).select(
                *paths.columns, "closing_edges"
            )
            return count_copies(closed) if count else closed
        candidates = self.filter.sift(paths)
        candidates = materialize(count_copies(candidates) if count else candidates).df
        closed = lookup_join(
            candidates, self.df, _ENDS, self._rows, strategy=self._strategy
        )
        return closed.select(*candidates.columns, "closing_edges")


def _count_paths_per_vertex(edges: DataFrame) -> DataFrame:
    return degrees(edges).withColumn("paths", col("in_degree") * col("out_degree"))
