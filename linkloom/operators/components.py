"""Connected components, and the diameter of the largest one."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit

from linkloom.functions.hashing import hash_id
from linkloom.operators.block import DIRECTIONS, Block
from linkloom.operators.degrees import degrees
from linkloom.operators.edges import with_reversed_edges, simple_edges, drop_self_loops
from linkloom.operators.floods import run_until_converged
from linkloom.operators.graph import Graph
from linkloom.operators.link_matrix import LinkMatrix
from linkloom.operators.parcels import Columns, Message
from linkloom.operators.search import propagate_min_distances
from linkloom.plans.joins import lookup_join_endpoints, lookup_join
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.rows import create_small_df

DIAMETER_SCHEMA = (
    "component_size long, from_id long, to_id long, lower_bound long, upper_bound long"
)


def weak_components(edges: DataFrame) -> DataFrame:
    """Return each vertex's weakly connected ``component_id`` and ``component_size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration relabels every
    vertex with the smallest hash among itself and its neighbours, which merges vertices and shrinks
    the graph by a constant factor. The number of iterations grows with the logarithm of the graph's
    size, not with its diameter.
    """
    min_hash = F.min(least(hash_id("src"), hash_id("dst"))).alias("name")
    remaining = materialize(edges.select("src", "dst").distinct())
    mappings: list[Snapshot] = []
    while remaining.rows or not mappings:
        mapping = materialize(
            with_reversed_edges(remaining.df)
            .groupBy(col("src").alias("id"))
            .agg(min_hash)
        )
        mappings.append(mapping)
        contracted = lookup_join_endpoints(
            remaining.df, mapping.df, mapping.rows
        ).selectExpr(
            "least(src_name, dst_name) AS src", "greatest(src_name, dst_name) AS dst"
        )
        remaining = remaining.succeeded_by(simple_edges(contracted))

    # Labels are unique only within an iteration, so a component's key is its final (name, depth).
    labels = mappings[-1].df.withColumn("depth", lit(len(mappings) - 1))
    for depth in reversed(range(len(mappings) - 1)):
        later_labels = labels.toDF("name", "later_name", "later_depth")
        labels = lookup_join(
            mappings[depth].df, later_labels, "name", mappings[depth + 1].rows, "left"
        )
        labels = labels.selectExpr(
            "id",
            "coalesce(later_name, name) AS name",
            f"coalesce(later_depth, {depth}) AS depth",
        )
    return _add_component_stats(labels, ["name", "depth"])


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each vertex's strongly connected ``component_id`` and ``component_size``.

    Each iteration propagates the maximum random label forwards and backwards. A vertex that gets
    the same label in both directions belongs to that label's component. An edge whose endpoints
    differ in either label is in no component and is dropped. The first iteration starts from a
    single high-degree pivot, since in a social graph that finds the giant component with two plain
    reachability searches.
    """
    with LinkMatrix(edges, repeats=False) as matrix:
        pivot_result = _propagate_labels_bidirectionally(
            matrix, matrix.dealt(_select_pivot(matrix))
        )
    assignments = []
    remaining = _trim_sources_and_sinks(pivot_result.select("src", "dst").dropna())
    while remaining.rows:
        with LinkMatrix(remaining.df) as matrix:
            result = _propagate_labels_bidirectionally(matrix, None)
        assignments.append(
            result.where("label != 0").selectExpr(
                "id", "label", f"{len(assignments)} AS turn"
            )
        )
        remaining.discard()
        remaining = _trim_sources_and_sinks(result.select("src", "dst").dropna())

    pivot_component, other_vertices = (
        pivot_result.where(f"label = {label}").select("id") for label in (1, 0)
    )
    component_id, size = pivot_component.agg(F.min("id"), count("*")).first()
    components = other_vertices.selectExpr(
        "id", "id AS component_id", "1L AS component_size"
    )
    if assignments:
        small_components = materialize(
            _add_component_stats(
                reduce(DataFrame.union, assignments), ["turn", "label"]
            )
        ).df
        components = components.join(small_components, "id", "left_anti").unionByName(
            small_components
        )
    return components.union(
        pivot_component.select("id", lit(component_id).cast(matrix.id_type), lit(size))
    )


def approximate_diameter(edges: DataFrame) -> DataFrame:
    """Return bounds on the undirected diameter of the largest component.

    Uses a double-sweep BFS: a search from a central vertex finds the farthest vertex, ``from_id``,
    and a search from there finds ``to_id`` at distance ``lower_bound``. No two vertices are farther
    apart than twice the depth of any search, which gives ``upper_bound``. The result is empty if
    the graph has no edges other than self-loops.
    """
    non_loop_edges = drop_self_loops(edges)
    with Graph(with_reversed_edges(non_loop_edges)) as graph:
        max_degree_vertex = graph.degrees.orderBy(desc("out_degree"), "id").first()
        if max_degree_vertex is None:
            return create_small_df(edges.sparkSession, [], DIAMETER_SCHEMA)
        size, from_vertex = _find_farthest_vertex(graph, max_degree_vertex.id)
        # Another component can be the largest only if that search missed at least half the graph.
        if 2 * size <= graph.vertex_count:
            by_size = weak_components(non_loop_edges).orderBy(
                desc("component_size"), "component_id"
            )
            size, from_vertex = _find_farthest_vertex(
                graph, by_size.first().component_id
            )
        _, to_vertex = _find_farthest_vertex(graph, from_vertex.id)
    row = (
        size,
        from_vertex.id,
        to_vertex.id,
        to_vertex.dist,
        min(2 * from_vertex.dist, size - 1),
    )
    return create_small_df(edges.sparkSession, [row], DIAMETER_SCHEMA)


def _find_farthest_vertex(graph: Graph, source: int) -> tuple[int, Row]:
    """Return the number of vertices reachable from ``source`` and the farthest of them."""
    seed = create_small_df(
        graph.vertices.sparkSession, [(source, 0)], "id long, dist long"
    )
    reached = propagate_min_distances(graph.index, seed)
    farthest = reached.df.orderBy(desc("dist"), "id").first()
    reached.discard()
    return reached.rows, farthest


def _select_pivot(matrix: LinkMatrix) -> DataFrame:
    """Return the vertex with the largest product of in-degree and out-degree, as ``start``."""
    state = matrix.step(
        None, lambda columns: {"to_followees": np.ones(len(columns["id"]))}
    )
    vertex_degrees = matrix.rows(state, dict, "incoming", "out_degree")
    degree_product = "incoming * out_degree"
    return (
        vertex_degrees.orderBy(expr(degree_product).desc(), "id")
        .limit(1)
        .selectExpr("id AS start")
    )


def _propagate_labels_bidirectionally(
    matrix: LinkMatrix, pivot: DataFrame | None
) -> DataFrame:
    """Return each ``id`` with its ``label`` (0 if unresolved), plus a row per unresolved edge.

    The ``pivot`` propagates label 1. Without a pivot, every vertex propagates a unique label.
    """

    def propagate_labels(hop: int, block: Block) -> Iterator[Message]:
        for direction in DIRECTIONS:
            if hop:
                previous = block.own[direction]
                labels = block.take_in(direction, previous.copy(), np.maximum)
            else:
                previous = 0
                labels = _init_labels(block, label_all)[:, None]
            updates = labels * (labels > previous)
            yield block.number, {direction: labels, "moved": np.count_nonzero(updates)}
            yield from block.pass_on(direction, updates, np.maximum)

    def send_unresolved_labels(block: Block) -> Iterator[Message]:
        forward, backward = (block.own[direction][:, 0] for direction in DIRECTIONS)
        return block.announce(
            (forward != backward) | (forward == 0), above=forward, below=backward
        )

    def emit_labels_and_edges(block: Block) -> Iterator[Columns]:
        label = block.own["above"].astype(np.int64) * ~block.own["chosen"]
        yield {"id": block.ids, "label": label}
        for endpoints in block.announced("above", "below"):
            labels_match = {
                name: endpoints[f"src_{name}"] == endpoints[f"dst_{name}"]
                for name in ("above", "below")
            }
            edge_mask = (
                labels_match["above"]
                & labels_match["below"]
                & (endpoints["src_id"] != endpoints["dst_id"])
            )
            yield {
                "src": endpoints["src_id"][edge_mask],
                "dst": endpoints["dst_id"][edge_mask],
            }

    label_all, id_type = pivot is None, matrix.id_type
    state = run_until_converged(matrix, pivot, propagate_labels)
    schema = f"id {id_type}, label long, src {id_type}, dst {id_type}"
    return state.succeeded_by(
        matrix.listed(
            matrix.advance(state.df, send_unresolved_labels),
            emit_labels_and_edges,
            schema,
        )
    ).df


def _init_labels(block: Block, label_all: bool) -> np.ndarray:
    if not label_all:
        return np.isin(block.ids, block.own.get("start", [])).astype(np.uint8)
    # Each mixing step is a bijection that maps 0 to 0, so labels stay unique and nonzero.
    labels = np.arange(1, len(block.ids) + 1, dtype=np.uint64) + np.uint64(
        block.number << 32
    )
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        labels = (labels ^ (labels >> np.uint64(30))) * np.uint64(multiplier)
    return labels


def _trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Drop vertices with no incoming or no outgoing edges, since they cannot be on a cycle."""
    internal_vertices = materialize(
        degrees(edges).where("in_degree > 0 AND out_degree > 0").select("id")
    )
    internal_edges = lookup_join_endpoints(
        edges, internal_vertices.df, internal_vertices.rows
    )
    return internal_vertices.succeeded_by(internal_edges.select("src", "dst"))


def _add_component_stats(members: DataFrame, group_cols: list[str]) -> DataFrame:
    materialized = materialize(members).df
    stats = materialize(
        materialized.groupBy(*group_cols).agg(
            F.min("id").alias("component_id"), count("*").alias("component_size")
        )
    )
    return lookup_join(materialized, stats.df, group_cols, stats.rows).drop(*group_cols)
