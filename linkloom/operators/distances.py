"""Shortest-path hop distances along follow edges. A null distance means unreachable.

A source has distance 0 from itself if it is a vertex of the graph, and reaches nothing otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    min_by,
    struct,
    when,
)

from linkloom.operators.block import DIRECTIONS, Block
from linkloom.operators.degrees import follower_counts
from linkloom.operators.edge_index import EdgeIndex
from linkloom.operators.floods import (
    run_bfs,
    bfs_distances,
    get_hop_counts,
    batch_sources,
)
from linkloom.operators.graph import Graph
from linkloom.operators.link_matrix import LinkMatrix
from linkloom.operators.parcels import Columns
from linkloom.operators.search import propagate_min_distances
from linkloom.plans.joins import lookup_join_endpoints, lookup_join
from linkloom.plans.lineage import Snapshot, materialize

_LANDMARKS_AT_ONCE = 32


def relax_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Relax every distance column by one hop: ``min(current, 1 + any follower's distance)``."""
    dist_cols = [column for column in distances.columns if column != "id"]
    reached = materialize(distances.dropna(how="all", subset=dist_cols))
    src_distances = reached.df.withColumnRenamed("id", "src")
    distinct_edges = edges.select("src", "dst").distinct()
    candidates = lookup_join(distinct_edges, src_distances, "src", reached.rows).select(
        col("dst").alias("id"),
        *((col(column) + 1).alias(column) for column in dist_cols),
    )
    min_exprs = [F.min(column).alias(column) for column in dist_cols]
    return distances.unionByName(candidates).groupBy("id").agg(*min_exprs)


def shortest_distances(
    edges: DataFrame,
    source: int | str,
    max_hops: int | None = None,
    extra_vertices: DataFrame | None = None,
) -> DataFrame:
    """Return each vertex's ``dist`` from ``source``, or null beyond ``max_hops``.

    An unbounded search runs BFS over the whole graph. A bounded one reads only the edges it needs.
    """
    if max_hops is None:
        seed = edges.sparkSession.range(0, 1, 1, 1).select(lit(source), lit(0))
        with LinkMatrix(edges, extra_vertices, repeats=False) as matrix:
            return bfs_distances(matrix, seed.toDF("id", "hops"))
    with Graph(edges, extra_vertices) as graph:
        seed = _with_zero_distance(graph.vertices.where(col("id") == source))
        reached = propagate_min_distances(graph.index, seed, max_hops=max_hops)
    return graph.vertices.join(reached.df, "id", "left")


def resume_distances(
    edges: DataFrame,
    saved_distances: DataFrame,
    max_hops: int | None = None,
    source: int | str | None = None,
) -> DataFrame:
    """Relax ``saved_distances``, which may be any upper bounds, for up to ``max_hops`` more hops.

    Pass ``source`` if it may have been added to the graph after the distances were saved.
    """
    with Graph(edges, saved_distances) as graph:
        if source is not None:
            saved_distances = saved_distances.unionByName(
                _with_zero_distance(graph.vertices.where(col("id") == source))
            )
        seeds = _min_distance_per_vertex(saved_distances.where("dist IS NOT NULL"))
        reached = propagate_min_distances(graph.index, seeds, max_hops=max_hops)
    return _min_distance_per_vertex(
        reached.df.unionByName(graph.vertices, allowMissingColumns=True)
    )


def distances_wide(
    edges: DataFrame,
    sources: Sequence[int | str],
    max_hops: int | None = 10,
    extra_vertices: DataFrame | None = None,
) -> DataFrame:
    """Return each vertex's distances from a few sources, pivoted to ``dist1``, ``dist2``, etc."""
    with Graph(edges, extra_vertices) as graph:
        seeds = _init_per_source_seeds(graph.vertices.where(col("id").isin(*sources)))
        reached = propagate_min_distances(
            graph.index, seeds, ["source_id"], max_hops=max_hops
        )
    dist_exprs = [
        F.min(when(col("source_id") == source, col("dist"))).alias(f"dist{position}")
        for position, source in enumerate(sources, start=1)
    ]
    distances = reached.df.unionByName(graph.vertices, allowMissingColumns=True)
    return distances.groupBy("id").agg(*dist_exprs)


def multi_source_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``dist`` from each ``source_id`` in ``sources`` to each reachable ``id``."""
    with Graph(edges) as graph:
        reached = propagate_min_distances(
            graph.index,
            _init_per_source_seeds(graph.vertices_among(sources)),
            ["source_id"],
        )
    return reached.df.select("source_id", "id", "dist")


def indexed_distances(
    index: EdgeIndex, sources: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Like ``multi_source_distances``, but the cost depends only on the reachable subgraph.

    There is no full graph scan, so every source is assumed to be a vertex of the graph.
    """
    source_ids = sources.select(col("id").try_cast(index.id_type))
    reached = propagate_min_distances(
        index,
        _init_per_source_seeds(source_ids.dropna().distinct()),
        ["source_id"],
        max_hops=max_hops,
    )
    return reached.df.select("source_id", "id", "dist")


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each vertex's nearest ``source_id`` and its ``dist``, breaking ties by smallest id."""
    with Graph(edges) as graph:
        seeds = _init_per_source_seeds(graph.vertices_among(sources))
        reached = propagate_min_distances(
            graph.index, seeds, carry=[F.min("source_id").alias("source_id")]
        )
    return graph.vertices.join(
        reached.df.select("id", "source_id", "dist"), "id", "left"
    )


def shortest_routes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a shortest ``route`` to each reachable vertex, via the smallest ``parent_id``."""
    with Graph(edges) as graph:
        seeds = _with_zero_distance(graph.vertices_among(sources)).withColumns(
            {
                "parent_id": lit(None).cast(edges.schema["src"].dataType),
                "route": array("id"),
            }
        )
        route = array_append(min_by("route", "src"), col("dst"))
        reached = propagate_min_distances(
            graph.index,
            seeds,
            carry=[F.min("src").alias("parent_id"), route.alias("route")],
        )
    return reached.df


def frontier_sizes(distances: DataFrame) -> DataFrame:
    """Count the vertices first ``reached`` at each ``hop`` from 1, with the cumulative coverage."""
    hop_counts = distances.groupBy(col("dist").alias("hop")).agg(
        count("*").alias("reached")
    )
    running_total = F.sum("reached").over(Window.orderBy(asc_nulls_last("hop")))
    covered_share = running_total / F.sum("reached").over(Window.partitionBy())
    return hop_counts.withColumn("covered_share", covered_share).where("hop > 0")


def diameter_lower_bound(distances: DataFrame) -> DataFrame:
    """Return one row with the maximum of each ``distN`` as ``farthestN``, and the overall maximum."""
    dist_cols = [column for column in distances.columns if column != "id"]
    max_distances = distances.agg(
        *(F.max(c).alias(c.replace("dist", "farthest")) for c in dist_cols)
    )
    return max_distances.withColumn(
        "diameter_bound", array_max(array(*max_distances.columns))
    )


def bow_tie_regions(edges: DataFrame) -> DataFrame:
    """Return each vertex's bow-tie ``region`` and its hops from and to the most followed account."""
    counts = follower_counts(edges.select("src", "dst").distinct())
    centre = counts.orderBy(desc("followers"), "id").limit(1).select("id")
    with Graph(edges, two_way=True) as graph:
        reached = propagate_min_distances(
            graph.index, duplicate_seeds_by_direction(_with_zero_distance(centre))
        )
    hops = (
        reached.df.unionByName(graph.vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("min(dist) FILTER (WHERE NOT backward) AS hops_from_centre"),
            expr("min(dist) FILTER (WHERE backward) AS hops_to_centre"),
        )
    )
    is_downstream = col("hops_from_centre").isNotNull()
    is_upstream = col("hops_to_centre").isNotNull()
    region = when(is_downstream & is_upstream, "core").when(is_upstream, "upstream")
    return hops.withColumn(
        "region", region.when(is_downstream, "downstream").otherwise("other")
    )


def landmark_estimates(
    pairs: DataFrame, edges: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Bound the distance for each row of ``pairs`` by the shortest path through a landmark.

    ``upper_bound`` is that path's length and ``landmark_id`` is the smallest landmark achieving it.
    Landmarks are searched in batches of a few dozen, so runtime grows with the number of batches.
    """
    distinct_pairs = materialize(pairs.select("src", "dst").distinct()).df
    with LinkMatrix(edges, repeats=False) as matrix:
        batches = batch_sources(matrix, landmarks, _LANDMARKS_AT_ONCE)
        hop_tables = [
            (batch, _compute_bidirectional_hops(matrix, seeds, len(batch)))
            for batch, seeds in batches
        ]
    id_type = matrix.id_type
    null_exprs = (
        "bigint(NULL) AS upper_bound",
        f"cast(NULL AS {id_type}) AS landmark_id",
    )
    estimates = distinct_pairs.limit(0).selectExpr("src", "dst", *null_exprs)
    lengths_expr = "zip_with(to_followers, to_followees, (a, b) -> if(a < 0 OR b < 0, NULL, a + b))"
    for batch, hops in hop_tables:
        with_hops = distinct_pairs
        for endpoint, direction in (("src", "to_followers"), ("dst", "to_followees")):
            endpoint_hops = hops.df.select(col("id").alias(endpoint), direction)
            with_hops = lookup_join(
                with_hops,
                endpoint_hops,
                endpoint,
                hops.rows,
                widest_value=16 + 4 * len(batch),
            )
        min_length = array_min("lengths")
        landmark = get(
            lit(batch), array_position("lengths", min_length).cast("int") - 1
        )
        with_lengths = with_hops.withColumn("lengths", expr(lengths_expr))
        estimates = estimates.union(
            with_lengths.select("src", "dst", min_length, landmark.cast(id_type))
        )
    if len(hop_tables) > 1:
        best = F.min(struct("upper_bound", "landmark_id")).alias("best")
        estimates = (
            estimates.dropna()
            .groupBy("src", "dst")
            .agg(best)
            .select("src", "dst", "best.*")
        )
    bounds = materialize(estimates)
    return lookup_join(pairs, bounds.df, ["src", "dst"], bounds.rows, "left")


def refresh_distances(
    edges: DataFrame, before: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update the distances of reachable vertices for the new graph ``edges``.

    ``before`` holds the previous distances, and ``changes`` the added (``change`` 1) and removed
    (-1) edges. A change matters only if it adds a shortcut or removes an edge on a shortest path.
    Distances up to the nearest such change remain valid, and the search resumes from there.
    """
    previous = materialize(before.where("dist IS NOT NULL"))
    changes_with_dist = lookup_join_endpoints(
        changes, previous.df, previous.rows, "left"
    )
    adds_shortcut = expr("change > 0 AND (dst_dist IS NULL OR dst_dist > src_dist + 1)")
    removes_path_edge = expr("change < 0 AND dst_dist = src_dist + 1")
    max_valid_dist = (
        changes_with_dist.where(adds_shortcut | removes_path_edge)
        .agg(F.min("src_dist"))
        .first()[0]
    )
    if max_valid_dist is None:
        return previous.df
    valid_distances = previous.df.where(col("dist") <= max_valid_dist).select(
        "id", "dist"
    )
    seeds = valid_distances.selectExpr(
        "id", f"if(dist = {max_valid_dist}, 0, -1) AS hops"
    )
    with LinkMatrix(edges, repeats=False) as matrix:
        recomputed = bfs_distances(matrix, seeds).where("dist > 0")
    return valid_distances.union(
        recomputed.withColumn("dist", col("dist") + max_valid_dist)
    )


def duplicate_seeds_by_direction(seeds: DataFrame) -> DataFrame:
    """Duplicate each seed for the forward and backward layers of a bidirectional graph."""
    return seeds.withColumn("backward", explode(lit([False, True])))


def _compute_bidirectional_hops(
    matrix: LinkMatrix, seeds: DataFrame, num_sources: int
) -> Snapshot:
    """Return an array of hops from each seed per vertex and direction, negative if unreachable."""

    def emit_hop_counts(block: Block) -> Iterator[Columns]:
        yield {"id": block.ids} | {
            direction: get_hop_counts(block, direction) for direction in DIRECTIONS
        }

    state = run_bfs(matrix, seeds, num_sources, list(DIRECTIONS))
    schema = f"id {matrix.id_type}, to_followees array<int>, to_followers array<int>"
    return state.succeeded_by(matrix.listed(state.df, emit_hop_counts, schema))


def _with_zero_distance(sources: DataFrame) -> DataFrame:
    return sources.withColumn("dist", lit(0))


def _init_per_source_seeds(sources: DataFrame) -> DataFrame:
    return _with_zero_distance(sources).withColumn("source_id", col("id"))


def _min_distance_per_vertex(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("dist").alias("dist"))
