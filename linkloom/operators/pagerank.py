"""PageRank with the rank of dangling vertices (those with no outgoing edges) redistributed.

Each duplicate edge contributes its own share of the source vertex's rank. Ranks always sum to 1.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.edges import vertices
from linkloom.operators.link_matrix import (
    Columns,
    LinkMatrix,
    get_block_metric,
    split_local_state,
)
from linkloom.plans.lineage import STEPS_PER_SNAPSHOT, materialize
from linkloom.plans.ordering import ranked_top_n, with_row_numbers
from linkloom.plans.rows import create_small_df
from linkloom.plans.sizing import task_sizing_conf

# Ranks that agree to this many decimals are tied; finer differences depend on summation order.
RANK_DECIMALS = 10

# A multiple of the most common closed cycle lengths: 1, 2 and 3.
_ITERATIONS_PER_BATCH = 6


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 1.0,
    sink_id: int | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Compute each vertex's ``rank`` after a fixed number of iterations, undamped by default.

    Initial ranks come from ``start``, default to 1/N, and are normalized to sum to 1. ``sink_id``
    identifies a dummy vertex that marks dangling vertices; it and its edges are excluded.
    """
    with _build_matrix_without_sink(edges, sink_id) as matrix:
        step = _PageRankStep(damping, matrix.vertex_count)
        if start is not None:
            start = matrix.load(start.selectExpr("id", "rank AS given"), step.even)
        return _iterate_ranks(matrix, step, start, iterations)


def pagerank_step(
    edges: DataFrame, ranks: DataFrame, sink_id: int | None = None
) -> DataFrame:
    """Return the ranks after one more undamped iteration."""
    return pagerank(edges, 1, sink_id=sink_id, start=ranks)


def trace_pagerank(
    edges: DataFrame, iterations: int, damping: float = 1.0
) -> DataFrame:
    """Return the starting ``dangling_mass`` and L1 rank change (``movement``) per ``iteration``."""
    trace_rows = []
    metrics = {name: total(get_block_metric(name)) for name in ("dangling", "movement")}
    with LinkMatrix(edges) as matrix:
        step_fn = _PageRankStep(damping, matrix.vertex_count).traced
        state = materialize(matrix.step(None, step_fn), **metrics)
        for iteration in range(1, iterations + 1 if matrix.vertex_count else 1):
            mass = state.metrics["dangling"]
            state = state.succeeded_by(matrix.step(state.df, step_fn), **metrics)
            trace_rows.append((iteration, mass, state.metrics["movement"]))
    schema = "iteration int, dangling_mass double, movement double"
    return create_small_df(edges.sparkSession, trace_rows, schema)


def personalized_pagerank(
    edges: DataFrame, sources: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank that starts at and teleports to ``sources``; empty if there are none."""
    with LinkMatrix(edges) as matrix:
        source_weights = matrix.load(
            sources.selectExpr("id", "1 AS given").distinct(), 0
        )
        start = materialize(source_weights, trusted=total(get_block_metric("total")))
        if not start.metrics["trusted"]:
            return vertices(edges).limit(0).withColumn("rank", lit(1.0))
        step = _PageRankStep(damping, matrix.vertex_count, returns_to_start=True)
        return _iterate_ranks(matrix, step, start.df, iterations)


def converged_pagerank(
    edges: DataFrame, damping: float = 0.85, error: float = 1e-3
) -> DataFrame:
    """Compute damped ranks, each guaranteed to be within the relative ``error`` of its limit.

    The limit is proportional to the solution of x = 1 + damping * incoming(x), which discards
    dangling mass (Del Corso, Gulli and Romani, 2005). This needs no global aggregation, so a batch
    of iterations runs as one Spark job. Rank circulating in closed components converges slowest and
    grows as a geometric series; each batch's ``estimate`` extrapolates the remainder of that series
    (Haveliwala et al., 2003).
    """
    if not 0 < damping < 1 or error <= 0:
        raise ValueError("damping must lie between 0 and 1, and error must be positive")
    with LinkMatrix(edges) as matrix:
        threshold = _convergence_threshold(matrix.vertex_count, damping, error)
        start = matrix.step(None, partial(_update_unscaled_ranks, damping))
        state = materialize(_run_iteration_batch(matrix, start, damping))
        while state.metrics.get("change", math.inf) > threshold:
            next_state = _run_iteration_batch(matrix, state.df, damping)
            state = state.succeeded_by(
                next_state, change=max_or_zero(get_block_metric("change"))
            )
        ranks = matrix.rows(
            state.df, lambda own: {"rank": own["estimate"] / own["total"]}, "rank"
        )
        return state.succeeded_by(ranks).df


def dangling_mass(
    edges: DataFrame, ranks: DataFrame, sink_id: int | None = None
) -> DataFrame:
    """Return one row with the rank ``mass`` of dangling vertices, ignoring edges to the sink."""
    non_sink_edges = edges if sink_id is None else edges.where(col("dst") != sink_id)
    src_ids = non_sink_edges.select(col("src").alias("id")).distinct()
    dangling_ranks = ranks.join(src_ids.hint("merge"), "id", "left_anti")
    with task_sizing_conf(edges.sparkSession, non_sink_edges.count() + ranks.count()):
        return materialize(dangling_ranks.agg(total("rank").alias("mass"))).df


def top_ranks(ranks: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` ranks with their ``place``, breaking ties by ascending id."""
    return ranked_top_n(ranks, [F.round("rank", RANK_DECIMALS).desc(), "id"], limit)


def all_places(ranks: DataFrame) -> DataFrame:
    """Return all ranks with their ``place``, breaking ties by ascending id."""
    return with_row_numbers(ranks, [desc("rank"), "id"])


def with_follower_places(top: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``followers`` and the rank by follower count (``follower_place``) to a small set of ids.

    The ranking is computed over distinct counts, of which m edges allow only about sqrt(2m).
    """
    counts_df = materialize(counts).df
    top_with_counts = top.join(counts_df, "id", "left").fillna(0, ["followers"])
    # A count of 0 must be ranked too, although it never appears in ``counts``.
    zero_bin = create_small_df(
        top.sparkSession, [(0, 0)], "followers long, accounts long"
    )
    histogram = (
        counts_df.groupBy("followers").agg(count("*").alias("accounts")).union(zero_bin)
    )
    num_higher = F.sum("accounts").over(Window.orderBy(desc("followers"))) - col(
        "accounts"
    )
    follower_ranks = histogram.select(
        "followers", (num_higher + 1).alias("follower_place")
    )
    return top_with_counts.join(follower_ranks, "followers")


def _build_matrix_without_sink(edges: DataFrame, sink_id: int | None) -> LinkMatrix:
    if sink_id is None:
        return LinkMatrix(edges)
    not_sink = (col("src") != sink_id) & (col("dst") != sink_id)
    return LinkMatrix(
        edges.where(not_sink),
        vertices(edges.where(~not_sink)).where(col("id") != sink_id),
    )


def _run_iteration_batch(
    matrix: LinkMatrix, state: DataFrame, damping: float
) -> DataFrame:
    """Run one batch and return the unscaled ``rank``, its ``estimate`` and the max ``change``."""
    messages, local_state = split_local_state(state)
    for _ in range(_ITERATIONS_PER_BATCH - 1):
        messages = matrix.step(messages, partial(_update_unscaled_ranks, damping))
    return matrix.step(messages.union(local_state), partial(_extrapolate, damping))


def _update_unscaled_ranks(damping: float, own: Columns) -> Columns:
    return _rank_contributions(1 + damping * own["incoming"], own)


def _extrapolate(damping: float, own: Columns) -> Columns:
    rank = 1 + damping * own["incoming"]
    ratio = damping**_ITERATIONS_PER_BATCH
    estimate = (rank - ratio * own.get("rank", 1)) / (1 - ratio)
    change = np.max(np.abs(estimate - own.get("estimate", 1)) / rank)
    updates = {
        "rank": rank,
        "estimate": estimate,
        "change": change,
        "total": estimate.sum(),
    }
    return _rank_contributions(rank, own) | updates


def _convergence_threshold(vertex_count: int, damping: float, error: float) -> float:
    """Return the relative change per batch below which all estimates are within ``error``.

    x(v) sums the walks that end at v. Their mean length is at most ``length_bound``, because
    x(v) >= 1 and the total weight of walks of length k is at most N * damping**k. After a change of
    c, an estimate is therefore within c * length_bound / _ITERATIONS_PER_BATCH of its limit.
    Normalizing to a sum of 1 can double that error.
    """
    length_bound = math.log(max(vertex_count, 1) / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    return error / (2 + error) * _ITERATIONS_PER_BATCH / length_bound


@dataclass(frozen=True)
class _PageRankStep:
    """One PageRank iteration as a ``LinkMatrix`` step, starting from uniform or loaded ranks.

    Teleport and dangling mass is redistributed uniformly, or according to the initial ranks if
    ``returns_to_start`` is set.
    """

    damping: float
    vertex_count: int
    returns_to_start: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.damping <= 1:
            raise ValueError("damping must lie from 0 to 1")

    @property
    def even(self) -> float:
        return 1 / max(self.vertex_count, 1)

    def ranks(self, own: Columns) -> np.ndarray:
        if "given" in own:
            return own["given"] * (1 / own["total"])
        if "dangling" not in own:
            return np.full(len(own["id"]), self.even)
        teleport_mass = 1 - self.damping + self.damping * own["dangling"]
        return self.damping * own["incoming"] + teleport_mass * own.get(
            "start", self.even
        )

    def advance(self, own: Columns) -> Columns:
        rank = self.ranks(own)
        state = {"start": own.get("start", rank)} if self.returns_to_start else {}
        return (
            _rank_contributions(rank, own)
            | state
            | {"dangling": rank[own["out_degree"] == 0].sum()}
        )

    def traced(self, own: Columns) -> Columns:
        rank = self.ranks(own)
        l1_change = np.abs(rank - own.get("rank", rank)).sum()
        return self.advance(own) | {"rank": rank, "movement": l1_change}


def _iterate_ranks(
    matrix: LinkMatrix, step: _PageRankStep, state: DataFrame | None, iterations: int
) -> DataFrame:
    if iterations < 0:
        raise ValueError("iterations must not be negative")
    take_snapshot = materialize
    for iteration in range(iterations if matrix.vertex_count else 0):
        # Take the first snapshot after one step, so recovery never recomputes from the start.
        if iteration % STEPS_PER_SNAPSHOT == 1:
            snapshot = take_snapshot(state)
            state = snapshot.df
            take_snapshot = snapshot.succeeded_by
        state = matrix.step(state, step.advance)
    return take_snapshot(
        matrix.rows(state, lambda own: {"rank": step.ranks(own)}, "rank")
    ).df


def _rank_contributions(rank: np.ndarray, own: Columns) -> Columns:
    return {"to_followees": rank / np.maximum(own["out_degree"], 1)}
