"""Directed triangles (a->b->c->a) and related measures of triadic closure."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from linkloom.functions.aggregates import total
from linkloom.functions.hashing import uniform_hash
from linkloom.operators.degrees import explode_tie_endpoints
from linkloom.operators.edges import (
    with_reversed_edges,
    filter_max_id,
    reverse_edges,
    simple_edges,
    ties,
    drop_self_loops,
)
from linkloom.operators.pairs import Neighborhoods
from linkloom.operators.paths import (
    ClosingJoinType,
    size_below_bounds,
    explode_by_bound,
)
from linkloom.operators.triples import TripleIndex
from linkloom.operators.walks import ClosedWalkCounter
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.rows import expand_copies, create_small_df
from linkloom.plans.sizing import Strategy

PATTERNS = (
    "cycle",
    "transitive",
    "third_follows_both",
    "both_follow_third",
    "mutual_chain",
    "two_mutual",
    "all_mutual",
)

# Accept an estimate once the error tolerance covers this many standard errors.
_STANDARD_ERRORS = 5
_PILOT_SAMPLE_EDGES = 50_000
# Assume an edge set is represented in the sample if its expected sample count is at least this.
_MIN_SAMPLED_EDGES = 5
_DEGREE_ERROR = 0.25


def closed_walk_count(
    edges: DataFrame,
    max_id: int | None = None,
    closing: ClosingJoinType = "inner",
    strategy: Strategy = "auto",
) -> DataFrame:
    """Return one row with ``closed_walks``, the number of two-hop paths with a closing edge.

    Every rotation and duplicate edge is counted, and the three accounts need not be distinct. The
    count comes from adjacency list intersection sizes, without enumerating paths or triangles.
    """
    return ClosedWalkCounter(
        filter_max_id(edges, max_id), closing, strategy
    ).closed_walks()


def triangle_count(
    edges: DataFrame,
    max_id: int | None = None,
    closing: ClosingJoinType = "inner",
    strategy: Strategy = "auto",
    simple: bool = False,
) -> DataFrame:
    """Return one row with ``closed_walks`` and ``triangles`` (``closed_walks // 3``).

    With ``simple``, duplicate edges and self-loops are dropped first, so only true cycles count.
    """
    walks = closed_walk_count(
        simple_edges(edges) if simple else edges, max_id, closing, strategy
    )
    return walks.withColumn("triangles", expr("closed_walks DIV 3"))


def closed_two_hop_paths(
    edges: DataFrame, closing: ClosingJoinType = "inner"
) -> DataFrame:
    """Derive the output of ``paths.close_paths`` for all two-hop paths directly from the cycles.

    Open paths are never generated, so this suits graphs whose hubs lie on too many paths to
    enumerate, or that have too many edges for a Bloom filter.
    """
    index = TripleIndex(ties(edges))
    loops, loop_ties = _self_follows(index)
    two_node = loop_ties.selectExpr(
        "id AS a", "id AS b", "other", "loops", "outgoing", "incoming"
    )
    one_node = loops.selectExpr("id AS src", "id AS dst", "loops * loops", "loops")
    rotations = "stack(3, a, c, ab * bc, ca, b, a, bc * ca, ab, c, b, ca * ab, bc)"
    closed_paths = (
        _find_cycles(index).union(two_node).selectExpr(rotations).union(one_node)
    )
    copies = {"inner": "routes * closing_edges", "semi": "routes"}[closing]
    counts = closed_paths.toDF("src", "dst", "routes", "closing_edges")
    return expand_copies(
        counts.selectExpr("src", "dst", f"{copies} AS copies")
    ).df.drop("copy_no")


def sweep_id_bounds(edges: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Count edges, paths, closed walks and triangles per ``max_id`` with one triangle search."""
    subgraph = filter_max_id(edges, max(bounds))
    walks = explode_by_bound(
        _closed_walks(TripleIndex(ties(subgraph))), col("top_id"), bounds
    )
    bounds_df = create_small_df(
        edges.sparkSession, [(bound,) for bound in bounds], "max_id long"
    )
    return (
        size_below_bounds(subgraph, bounds)
        .unionByName(walks, allowMissingColumns=True)
        .unionByName(bounds_df, allowMissingColumns=True)
        .groupBy("max_id")
        .agg(
            total("edges").alias("edges"),
            total("paths").alias("paths"),
            total("walks").alias("closed_walks"),
        )
        .withColumn("triangles", expr("closed_walks DIV 3"))
    )


def list_triangles(edges: DataFrame) -> DataFrame:
    """List each cycle of three distinct accounts once, starting at its smallest id."""
    return _canonicalize_cycles(_find_cycles(TripleIndex(ties(edges))))


def triangles_containing_edges(edges: DataFrame, query_edges: DataFrame) -> DataFrame:
    """Return the ``list_triangles`` rows that use any of ``query_edges``, a subset of ``edges``.

    Only the shorter adjacency list of each query edge is scanned.
    """
    graph = Neighborhoods(edges)
    return_paths = graph.routes(
        graph.with_degrees(reverse_edges(drop_self_loops(query_edges)))
    )
    return _canonicalize_cycles(
        return_paths.selectExpr("dst AS a", "src AS b", "via AS c")
    ).distinct()


def triangles_per_account(edges: DataFrame) -> DataFrame:
    """Count each account's contacts, and the cycles and two-hop paths through it.

    Duplicate edges and self-loops are ignored. ``closure_rate`` is null if there are no paths.
    """
    index = TripleIndex(ties(edges))
    return (
        _count_per_member(index, _find_cycles(index))
        .withColumn("paths", expr("followers * followees - mutuals"))
        .withColumn("closure_rate", try_divide("triangles", "paths"))
    )


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute the fraction of each account's contact pairs that are linked in either direction."""
    index = TripleIndex(ties(edges))
    num_pairs = col("contacts") * (col("contacts") - 1.0) / 2
    coefficient = coalesce(try_divide("triangles", num_pairs), lit(0.0))
    counts = _count_per_member(index, index.triples())
    return counts.select(
        "id", "contacts", "triangles", coefficient.alias("coefficient")
    )


def triangle_census(edges: DataFrame) -> DataFrame:
    """Count the fully connected ``triples`` for each ``pattern`` in ``PATTERNS``.

    A triple's edge count and the maximum and minimum out-degree within it are enough to
    distinguish the seven patterns.
    """
    out_deg = [
        (col(first_edge) > 0).cast("int") + (col(second_edge) > 0).cast("int")
        for first_edge, second_edge in (("ab", "ac"), ("ba", "bc"), ("ca", "cb"))
    ]
    num_edges = out_deg[0] + out_deg[1] + out_deg[2]
    has_sink = least(*out_deg) == 0
    pattern = (
        when(num_edges == 6, "all_mutual")
        .when(num_edges == 5, "two_mutual")
        .when(num_edges == 3, when(has_sink, "transitive").otherwise("cycle"))
        .when(has_sink, "both_follow_third")
        .when(_cycles_in_triple() > 0, "mutual_chain")
        .otherwise("third_follows_both")
    )
    classified = TripleIndex(ties(edges)).triples().select(pattern.alias("pattern"))
    counts = classified.agg(*(count_if(col("pattern") == p).alias(p) for p in PATTERNS))
    return counts.unpivot([], list(PATTERNS), "pattern", "triples")


def compare_triangles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row counting the cycles in each edge table, and those formed and broken.

    Both tables must be deduplicated. Edges are tagged with one bit per table, so a single search
    covers both.
    """
    before_bit, after_bit = 1, 2
    tagged_edges = before.select(
        "src", "dst", lit(before_bit).alias("bit")
    ).unionByName(after.select("src", "dst", lit(after_bit).alias("bit")))
    presence_mask = expr("ab & bc & ca")
    return _find_cycles(TripleIndex(ties(tagged_edges, col("bit")))).agg(
        count_if(presence_mask.isin(before_bit, before_bit | after_bit)).alias(
            "triangles_before"
        ),
        count_if(presence_mask == after_bit).alias("formed"),
        count_if(presence_mask == before_bit).alias("broken"),
        count_if(presence_mask.isin(after_bit, before_bit | after_bit)).alias(
            "triangles_after"
        ),
    )


def estimate_triangles(
    edges: DataFrame, rel_error: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return one row with ``triangles_estimate``, the cycle count to within ``rel_error``.

    Edges are sampled by hash first, and only edges adjacent to the sample are shuffled. The sample
    grows until the relative error tolerance covers both the sampling error and the maximum number
    of cycles in a dense subgraph small enough to be missed. The sample size depends on the fraction
    of edges in cycles, and very little on the size of the graph.
    """
    edges = drop_self_loops(edges).select("src", "dst")
    num_edges = edges.agg(approx_count_distinct(xxhash64("src", "dst"))).first()[0]
    rate = _PILOT_SAMPLE_EDGES / max(num_edges, 1)
    while rate < 1:
        credit = col("credit") / rate
        sampled = _compute_edge_credits(
            edges, edges.where(uniform_hash(seed, "src", "dst") < rate)
        )
        estimate, sum_sq = sampled.agg(total(credit), total(credit * credit)).first()
        max_missed = (_MIN_SAMPLED_EDGES / rate) ** 1.5 / 3
        if (
            _STANDARD_ERRORS * math.sqrt(sum_sq * (1 - rate)) + max_missed
            <= rel_error * estimate
        ):
            return create_small_df(
                edges.sparkSession, [(round(estimate),)], "triangles_estimate long"
            )
        rate *= 4
    return triangle_count(edges, simple=True).selectExpr(
        "triangles AS triangles_estimate"
    )


def _compute_edge_credits(edges: DataFrame, sample: DataFrame) -> DataFrame:
    """Compute each sampled edge's ``credit``, the sum of its shares of the cycles containing it.

    A cycle is split among its edges in inverse proportion to their lower endpoint degree. An edge
    in many cycles has two high-degree endpoints, so whether it is sampled has little effect.
    """
    pairs = materialize(reverse_edges(sample).distinct())
    out_edges, in_edges = (
        lookup_join(
            edges,
            pairs.df.select(endpoint).distinct(),
            endpoint,
            pairs.rows,
            "left_semi",
        )
        for endpoint in ("src", "dst")
    )
    subgraph = Neighborhoods(out_edges.unionByName(in_edges))
    cycles = materialize(subgraph.routes(subgraph.with_degrees(pairs.df)))

    nodes = cycles.df.selectExpr("explode(array(src, dst, via)) AS src").distinct()
    contacts = lookup_join(
        with_reversed_edges(edges), nodes, "src", 3 * cycles.rows, "left_semi"
    )
    degree = greatest(approx_count_distinct("dst", _DEGREE_ERROR), lit(1))
    inverse_degrees = materialize(contacts.groupBy("src").agg((1 / degree).alias("q")))
    weighted = cycles.df
    for node_col in ("src", "dst", "via"):
        lookup_df = inverse_degrees.df.toDF(node_col, f"{node_col}_q")
        weighted = lookup_join(weighted, lookup_df, node_col, inverse_degrees.rows)
    weight, *others = (
        greatest(*cols) for cols in combinations(("src_q", "dst_q", "via_q"), 2)
    )
    return weighted.groupBy("src", "dst").agg(
        F.sum(weight / sum(others, weight)).alias("credit")
    )


def _find_cycles(index: TripleIndex) -> DataFrame:
    """Return one rotation of each cycle ``a->b->c->a``, with its three edge multiplicities."""
    both_directions = (
        "stack(2, a, b, c, ab, bc, ca, a, c, b, ac, cb, ba) AS (a, b, c, ab, bc, ca)"
    )
    return index.triples().selectExpr(both_directions).where("least(ab, bc, ca) > 0")


def _canonicalize_cycles(cycles: DataFrame) -> DataFrame:
    return cycles.withColumn("first_id", least("a", "b", "c")).selectExpr(
        "first_id",
        "CASE first_id WHEN a THEN b WHEN b THEN c ELSE a END AS second_id",
        "CASE first_id WHEN a THEN c WHEN b THEN a ELSE b END AS third_id",
    )


def _cycles_in_triple() -> Column:
    return expr("int(least(ab, bc, ca) > 0) + int(least(ac, cb, ba) > 0)")


def _count_per_member(index: TripleIndex, triangles: DataFrame) -> DataFrame:
    nodes = triangles.select(explode(array("a", "b", "c")).alias("id"))
    counts = nodes.groupBy("id").agg(count("*").alias("triangles"))
    return index.contacts.df.join(counts, "id", "left").fillna(0, ["triangles"])


def _self_follows(index: TripleIndex) -> tuple[DataFrame, DataFrame]:
    """Return the non-zero self-loop counts per ``id``, both alone and joined to its mutual ties."""
    loops = index.ties.df.where("src = dst").selectExpr("src AS id", "forth AS loops")
    mutual_ties = explode_tie_endpoints(index.ties.df.where("forth > 0 AND back > 0"))
    return loops, lookup_join(mutual_ties, loops, "id", index.ties.metrics["loops"])


def _closed_walks(index: TripleIndex) -> DataFrame:
    """Return all closed three-step walks as ``walks`` counts with their largest id, ``top_id``."""
    loops, loop_ties = _self_follows(index)
    three_node = _find_cycles(index).selectExpr("greatest(a, b, c)", "3 * ab * bc * ca")
    two_node = loop_ties.selectExpr(
        "greatest(id, other)", "3 * loops * outgoing * incoming"
    )
    one_node = loops.selectExpr("id", "loops * loops * loops")
    return three_node.union(two_node).union(one_node).toDF("top_id", "walks")
