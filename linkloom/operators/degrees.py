"""Follower counts, degrees and derived statistics.

All of these use grouped sums, which Spark partially aggregates before the shuffle. A hub therefore
sends one row per input partition to its reducer, regardless of its degree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.edges import simple_edges, ties, drop_self_loops
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import ranked_top_n


def follower_counts(edges: DataFrame) -> DataFrame:
    """Count the ``followers`` of each followed ``id``."""
    return edges.groupBy(col("dst").alias("id")).agg(count("*").alias("followers"))


def degrees(edges: DataFrame, extra_vertices: DataFrame | None = None) -> DataFrame:
    """Return ``in_degree`` and ``out_degree`` for every edge endpoint and extra vertex."""
    endpoints = edges.selectExpr(
        "stack(2, dst, 1, 0, src, 0, 1) AS (id, incoming, outgoing)"
    )
    if extra_vertices is not None:
        endpoints = endpoints.union(extra_vertices.select("id", lit(0), lit(0)))
    return endpoints.groupBy("id").agg(
        F.sum("incoming").alias("in_degree"), F.sum("outgoing").alias("out_degree")
    )


def explode_tie_endpoints(undirected_edges: DataFrame) -> DataFrame:
    """Emit one row per edge endpoint, with ``id``, ``other``, ``incoming`` and ``outgoing``."""
    return undirected_edges.selectExpr(
        "stack(2, src, dst, back, forth, dst, src, forth, back) AS (id, other, incoming, outgoing)"
    )


def count_contacts(undirected_edges: DataFrame) -> DataFrame:
    """Count each account's distinct ``contacts``, ``followers``, ``followees`` and ``mutuals``."""
    is_follower = col("incoming") > 0
    is_followee = col("outgoing") > 0
    return (
        explode_tie_endpoints(drop_self_loops(undirected_edges))
        .groupBy("id")
        .agg(
            count("*").alias("contacts"),
            count_if(is_follower).alias("followers"),
            count_if(is_followee).alias("followees"),
            count_if(is_follower & is_followee).alias("mutuals"),
        )
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Count ``vertices`` per ``direction`` and ``degree``, with the share at or above that degree.

    The windows run over distinct degrees, and a graph with m edges has at most about sqrt(2m).
    """
    histogram = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertices"))
    )
    direction_window = Window.partitionBy("direction")
    count_at_least = F.sum("vertices").over(direction_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", count_at_least / F.sum("vertices").over(direction_window)
    )


def top_followed(edges: DataFrame, limit: int) -> DataFrame:
    """Return the top accounts by distinct followers, with their cumulative share of all follows."""
    counts = materialize(
        follower_counts(simple_edges(edges)), follows=total("followers")
    )
    running_total = F.sum("followers").over(Window.orderBy("place"))
    top_accounts = ranked_top_n(counts.df, [desc("followers"), "id"], limit)
    return top_accounts.withColumn(
        "cumulative_share", running_total / counts.metrics["follows"]
    )


def profile_edges(raw_edges: DataFrame) -> DataFrame:
    """Return one row of data quality metrics for an edge table that may contain null ids."""
    has_both_ids = col("src").isNotNull() & col("dst").isNotNull()
    is_self_loop = col("id") == col("other")
    is_followee = col("outgoing") > 0
    vertex_stats = (
        explode_tie_endpoints(ties(raw_edges.where(has_both_ids)))
        .groupBy("id")
        .agg(
            F.sum("incoming").alias("in_degree"),
            F.sum("outgoing").alias("out_degree"),
            F.sum(when(is_self_loop, col("outgoing"))).alias("loops"),
            count_if(is_followee).alias("followees"),
            count_if(is_followee & ~is_self_loop).alias("others_followed"),
            count_if(is_followee & (col("incoming") > 0)).alias("returned"),
        )
    )
    metrics = vertex_stats.agg(
        total("out_degree").alias("edges"),
        total("followees").alias("distinct_edges"),
        total("loops").alias("self_follows"),
        count("*").alias("vertices"),
        count_if(col("out_degree") == 0).alias("dangling"),
        count_if(col("in_degree") == 0).alias("unfollowed"),
        max_or_zero("in_degree").alias("max_in_degree"),
        max_or_zero("out_degree").alias("max_out_degree"),
        try_divide(F.sum("returned"), F.sum("others_followed")).alias("reciprocity"),
    )
    null_row_count = raw_edges.agg(count_if(~has_both_ids)).scalar()
    return metrics.withColumn("null_rows", null_row_count).select(
        (col("edges") + col("null_rows")).alias("total_rows"),
        "null_rows",
        *metrics.columns[1:],
    )


def fit_power_law(counts: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Fit a power law to the ``followers`` counts at or above each cutoff ``x_min``.

    ``alpha`` is the discrete maximum-likelihood approximation of Clauset, Shalizi and Newman
    (2009), and ``max_gap`` is the Kolmogorov-Smirnov distance between the fit and the data. The
    windows run over distinct counts, and a graph with m edges has at most about sqrt(2m).
    """
    x = col("followers")
    frequency = col("accounts")
    corrected_x_min = col("x_min") - 0.5
    tails = (
        counts.groupBy("followers")
        .agg(count("*").alias("accounts"))
        .withColumn("x_min", explode(lit(list(cutoffs))))
        .where(x >= col("x_min"))
    )
    tail_window = Window.partitionBy("x_min")
    tail_size = F.sum(frequency).over(tail_window)
    fitted = tails.withColumns(
        {
            "tail_accounts": tail_size,
            "alpha": 1
            + tail_size / F.sum(frequency * log(x / corrected_x_min)).over(tail_window),
            "share": F.sum(frequency).over(tail_window.orderBy(x.desc())) / tail_size,
        }
    )
    ccdf_error = F.abs(
        col("share") - F.pow((x - 0.5) / corrected_x_min, 1 - col("alpha"))
    )
    return fitted.groupBy("x_min", "tail_accounts", "alpha").agg(
        F.max(ccdf_error).alias("max_gap")
    )
