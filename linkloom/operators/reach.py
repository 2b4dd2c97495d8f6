"""Approximate counts of accounts within a few hops, for graphs too large for exact enumeration.

Each vertex holds a HyperLogLog sketch of the accounts that reach it, and each hop merges in the
sketches of its followers (Boldi, Rosa and Vigna, 2011). Only sketches that changed in the previous
hop are sent. Sketches are bounded in size, and merging is order-independent.

Shuffling one sketch per edge would take many times the space of the sketches themselves, so each
hop processes receivers in batches and frees the shuffle files batch by batch. Sketches and edges
are co-bucketed, so a batch shuffles only its messages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.degrees import degrees
from linkloom.operators.edges import drop_self_loops
from linkloom.plans import sizing
from linkloom.plans.buckets import READ_SETTINGS, BucketedLog, BucketSpec
from linkloom.plans.lineage import (
    FREE_SHUFFLE_FILES,
    Snapshot,
    materialize,
    scratch_path,
)
from linkloom.plans.rows import create_small_df
from linkloom.session import fixed_shuffle_conf, temporary_settings

# Each vertex is hashed to one of these slots, and a batch covers a contiguous range of slots.
_NUM_HASH_SLOTS = 1024
# HLL registers are small values stored as whole bytes, so compressing them needs entropy coding.
_SETTINGS = (
    READ_SETTINGS | FREE_SHUFFLE_FILES | {"spark.sql.parquet.compression.codec": "zstd"}
)
# Above this many receivers (default 128), a task uses sort-based aggregation and may spill.
_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def estimate_audiences(edges: DataFrame, hops: int, precision: int = 11) -> DataFrame:
    """Estimate each vertex's ``audience``: how many other vertices reach it within ``hops``.

    The relative standard error is 1.04 / sqrt(2 ** precision); small audiences are nearly exact.
    """
    sketches, _ = _propagate_sketches(drop_self_loops(edges), hops, precision)
    return sketches.select("id", (col("size") - 1).alias("audience"))


def estimate_hop_plot(
    edges: DataFrame, max_hops: int, precision: int = 10
) -> DataFrame:
    """Estimate the number of ordered pairs within each distance from 1 to ``max_hops``."""
    _, pair_counts = _propagate_sketches(edges, max_hops, precision)
    rows = enumerate(accumulate(pair_counts, max), start=1)
    return create_small_df(edges.sparkSession, rows, "hops int, pairs_estimate long")


def _propagate_sketches(
    edges: DataFrame, hops: int, precision: int
) -> tuple[DataFrame, list[int]]:
    """Return each vertex's final ``size`` estimate, and the sum of the estimates after each hop."""
    spark = edges.sparkSession
    with temporary_settings(spark, FREE_SHUFFLE_FILES):
        degree_stats = materialize(
            degrees(edges), total=total("out_degree"), peak=max_or_zero("out_degree")
        )
    sketch_rows = degree_stats.rows * 2**precision / sizing.ORDINARY_ROW_BYTES
    bucket_spec = BucketSpec(
        sizing.estimate_task_count(spark, degree_stats.metrics["total"] + sketch_rows),
        ["id"],
    )
    sketch_bytes = octet_length("sketch")
    size_metrics = {
        "held": total(sketch_bytes),
        "due": total(when(col("grew"), sketch_bytes * col("out_degree"))),
    }
    settings = _SETTINGS | {
        _AGG_FALLBACK_THRESHOLD_KEY: str(_max_bytes_per_task() // 2**precision)
    }
    with fixed_shuffle_conf(spark, bucket_spec.count), temporary_settings(
        spark, settings
    ):
        bucketed_edges = _BucketedEdges(edges, degree_stats, bucket_spec)
        vertices = bucket_spec.partitioned(degree_stats.df).groupBy("id", "out_degree")
        initial_df = vertices.agg(hll_sketch_agg("id", precision).alias("sketch"))
        initial_df = initial_df.selectExpr(
            "*", "true AS grew", "1L AS size"
        ).withColumn("lot", _hash_slot("id"))
        state, pair_counts = (
            _stored(spark, bucket_spec, [initial_df], **size_metrics),
            [],
        )
        for hop in range(1, hops + 1):
            merged = (
                _merged(state.df, bucketed_edges, batch_filter)
                for batch_filter in _plan_receiver_batches(state)
            )
            if hop == hops:
                merged, size_metrics = (
                    batch.select("id", "size") for batch in merged
                ), {}
            next_state = _stored(
                spark, bucket_spec, merged, pairs=total("size"), **size_metrics
            )
            state.discard()
            state = next_state
            pair_counts.append(state.metrics["pairs"])
    return state.df, pair_counts


class _BucketedEdges:
    """Deduplicated edges bucketed by follower, with hub edges stored separately to avoid skew.

    A hub has more outgoing edges than the average bucket, so there are fewer hubs than buckets.
    """

    def __init__(
        self, edges: DataFrame, degree_stats: Snapshot, bucket_spec: BucketSpec
    ) -> None:
        id_type = degree_stats.df.schema["id"].dataType
        typed_edges = edges.select(
            *(col(column).cast(id_type) for column in ("src", "dst"))
        )
        keyed_edges = typed_edges.toDF("id", "dst")
        slot_column = {"lot": _hash_slot("dst")}
        edges_per_bucket = degree_stats.metrics["total"] // bucket_spec.count
        self._is_hub = col("out_degree") > edges_per_bucket
        self._of_hubs = None
        if degree_stats.metrics["peak"] > edges_per_bucket:
            hubs = broadcast(degree_stats.df.where(self._is_hub).select("id"))
            hub_edges = keyed_edges.join(hubs, "id", "left_semi").distinct()
            self._of_hubs = materialize(hub_edges.withColumns(slot_column)).df
            keyed_edges = keyed_edges.join(hubs, "id", "left_anti")
        non_hub_edges = (
            bucket_spec.partitioned(keyed_edges).distinct().withColumns(slot_column)
        )
        self._others = bucket_spec.write(
            non_hub_edges, scratch_path(edges.sparkSession)
        ).df

    def send(self, state: DataFrame, batch_filter: Column) -> DataFrame:
        """Send each vertex's ``sketch`` to every ``dst`` it follows within the batch."""
        messages = (
            self._others.where(batch_filter).hint("shuffle_hash").join(state, "id")
        )
        messages = messages.select("dst", "sketch")
        if self._of_hubs is None:
            return messages
        hub_messages = self._of_hubs.where(batch_filter).join(
            broadcast(state.where(self._is_hub)), "id"
        )
        return messages.union(hub_messages.select("dst", "sketch"))


def _plan_receiver_batches(state: Snapshot) -> list[Column]:
    """Return a receiver filter per batch, targeting a message volume near the total sketch size."""
    batch_bytes = max(state.metrics["held"], _max_bytes_per_task())
    num_batches = min(
        max(1, math.ceil(state.metrics["due"] / batch_bytes)), _NUM_HASH_SLOTS
    )
    boundaries = (_NUM_HASH_SLOTS * i // num_batches for i in range(num_batches + 1))
    return [col("lot").between(start, end - 1) for start, end in pairwise(boundaries)]


def _merged(
    state: DataFrame, bucketed_edges: _BucketedEdges, batch_filter: Column
) -> DataFrame:
    """Advance the vertices matching ``batch_filter`` by one hop, merging in incoming sketches."""
    messages = bucketed_edges.send(state.where("grew"), batch_filter).toDF(
        "id", "offer"
    )
    incoming_sketches = messages.groupBy("id").agg(
        hll_union_agg("offer").alias("offer")
    )
    # The estimate of an incrementally built sketch depends on insertion order.
    # A self-union makes the estimate depend only on the registers.
    size = hll_sketch_estimate(hll_union("sketch", "sketch")).alias("size")
    has_changed = (col("sketch") != col("before")).alias("grew")
    return (
        state.where(batch_filter)
        .withColumnRenamed("sketch", "before")
        .join(incoming_sketches.hint("merge"), "id", "left")
        .withColumn("sketch", coalesce(hll_union("before", "offer"), "before"))
        .select("id", "out_degree", "lot", "sketch", has_changed, size)
    )


def _stored(
    spark: SparkSession,
    bucket_spec: BucketSpec,
    batches: Iterable[DataFrame],
    **metric_exprs: Column,
) -> Snapshot:
    log = BucketedLog(spark, bucket_spec)
    metrics = Counter()
    for batch in batches:
        metrics.update(log.append(batch, **metric_exprs).metrics)
    return replace(log.whole(), metrics=metrics)


def _max_bytes_per_task() -> int:
    return sizing.MAX_ROWS_PER_TASK * sizing.ORDINARY_ROW_BYTES


def _hash_slot(id_column: str) -> Column:
    return pmod(xxhash64(id_column), lit(_NUM_HASH_SLOTS)).cast("int")
