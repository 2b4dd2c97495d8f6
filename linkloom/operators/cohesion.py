"""Dense subgraph detection: k-trusses and label propagation communities.

Duplicate edges and self-loops are ignored throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from linkloom.operators.edges import mutual_follows, ties
from linkloom.operators.graph import Graph
from linkloom.operators.triples import TripleIndex
from linkloom.plans import sizing
from linkloom.plans.buckets import READ_SETTINGS, BucketedLog, BucketSpec
from linkloom.plans.joins import TILES_PER_TASK, lookup_join
from linkloom.plans.lineage import materialize, repeat, scratch_path
from linkloom.session import fixed_shuffle_conf, temporary_settings

_TIE = ["src", "dst"]
_LANE = [*_TIE, "lane"]
# Compact the log once it exceeds this many parts, so that long runs read few files.
_MAX_PASSES_APART = 30


def truss(edges: DataFrame, min_support: int = 2) -> DataFrame:
    """Return the largest subgraph in which every edge is in at least ``min_support`` triangles.

    Edges are undirected, with ``src < dst``. Triangles are enumerated once and bucketed by each of
    their edges. Each iteration removes the triangles that contain a low-support edge, until no such
    edge remains. Only the edges of newly removed triangles are shuffled, so each (edge, triangle)
    row is shuffled at most three times across all iterations.
    """
    if min_support < 1:
        raise ValueError("min_support must be positive")
    spark = edges.sparkSession
    index = TripleIndex(ties(edges))
    triangles = materialize(index.triples().select("a", "b", "c"))
    bucket_spec = BucketSpec(
        sizing.estimate_task_count(spark, 3 * triangles.rows), _LANE, ["third"]
    )
    # Only an edge between two hubs can be in enough triangles to skew a bucket.
    is_hub = col("contacts") > sizing.MAX_ROWS_PER_TASK // TILES_PER_TASK
    hubs = [hub.id for hub in index.contacts.df.where(is_hub).collect()]
    removal_log = BucketedLog(spark, bucket_spec)
    with fixed_shuffle_conf(spark, bucket_spec.count), temporary_settings(
        spark, READ_SETTINGS
    ):
        triangle_edges = bucket_spec.write(
            _explode_triangle_edges(triangles.df, bucket_spec, hubs),
            scratch_path(spark),
        )
        triangles.discard()
        remaining = candidates = triangle_edges.df
        while True:
            low_support = _find_low_support_triangles(
                candidates, remaining if hubs else None, min_support
            )
            newly_removed = removal_log.append(
                _explode_triangle_edges(low_support, bucket_spec, hubs).distinct()
            )
            if not newly_removed.rows:
                break
            if len(removal_log.parts) > _MAX_PASSES_APART:
                removal_log.compact()
            removed = removal_log.whole().df.hint("merge")
            affected = triangle_edges.df.join(
                newly_removed.df.hint("merge"), _LANE, "left_semi"
            )
            candidates = affected.join(removed, [*_LANE, "third"], "left_anti")
            remaining = triangle_edges.df.join(removed, [*_LANE, "third"], "left_anti")
        partial_counts = remaining.groupBy(*_LANE).count()
        return triangle_edges.succeeded_by(
            partial_counts.groupBy(*_TIE).agg(F.sum("count").alias("support"))
        ).df


def _explode_triangle_edges(
    triangles: DataFrame, bucket_spec: BucketSpec, hubs: list
) -> DataFrame:
    """Emit one row per triangle edge. ``lane`` salts hub-to-hub edges and is 0 for all others."""
    triangle_edges = (
        triangles.toDF("a", "b", "c")
        .selectExpr("stack(3, a, b, c, a, c, b, b, c, a) AS (one, other, third)")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst", "third")
    )
    is_hub_edge = col("src").isin(hubs) & col("dst").isin(hubs)
    salt = 1 + pmod(xxhash64("third"), lit(bucket_spec.count))
    return bucket_spec.partitioned(
        triangle_edges.withColumn("lane", is_hub_edge.cast("int") * salt)
    )


def _find_low_support_triangles(
    candidates: DataFrame, remaining: DataFrame | None, min_support: int
) -> DataFrame:
    """Return the triangles that contain an edge with support below ``min_support``.

    If ``remaining`` is given, its hub-to-hub edges are counted across all their salt values.
    """
    support = count("*").over(Window.partitionBy(*_LANE))
    with_support = candidates.where("lane < 1").withColumn("support", support)
    low_support = with_support.where(col("support") < min_support).select(
        *_TIE, "third"
    )
    if remaining is None:
        return low_support
    salted = remaining.where("lane > 0")
    low_support_hub_edges = (
        salted.groupBy(*_TIE).count().where(col("count") < min_support)
    )
    return low_support.union(
        salted.join(broadcast(low_support_hub_edges), _TIE).select(*_TIE, "third")
    )


def label_communities(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``community_id`` and ``community_size`` for each account that has a mutual follow.

    Uses synchronous label propagation: each account takes the most frequent label among itself and
    its mutual follows, breaking ties by the smallest label. Labels start as the accounts' own ids.
    """
    mutual_edges = materialize(mutual_follows(edges)).df
    propagation_edges = mutual_edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    )
    most_frequent_label = min_by("community_id", struct(-col("count"), "community_id"))
    with Graph(propagation_edges) as graph:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            label_counts = (
                graph.send(labels)
                .groupBy(col("dst").alias("id"), "community_id")
                .count()
            )
            return label_counts.groupBy("id").agg(
                most_frequent_label.alias("community_id")
            )

        labels = repeat(
            graph.vertices.withColumn("community_id", col("id")),
            propagate_labels,
            iterations,
        ).df
    sizes = materialize(
        labels.groupBy("community_id").agg(count("*").alias("community_size"))
    )
    with_sizes = lookup_join(labels, sizes.df, "community_id", sizes.rows)
    return with_sizes.select("id", "community_id", "community_size")
