"""Approximate maximum inner product search over inverted lists (IVF) with adaptive pruning.

Each vector is assigned to the list of its nearest centroid in a two-level ``codebook``. The lists
are concatenated and split into equal-sized shards, so a large list spans several shards and small
nearby lists share one. A query first scans its home shard, one shard of its nearest list. The k-th
best score found there is a lower bound for the remaining probes, which lets ``dimension_scan``
prune most candidates early.

Vectors are shuffled only in their original form and precision. The task that scans a shard rotates
it and splits it into column blocks, which is cheaper than also shuffling those blocks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from linkloom.llm import arrays
from linkloom.llm.codebook import (
    Codebook,
    as_matrix,
    normalize_rows,
    fit_codebook,
    slice_batches,
    sample,
)
from linkloom.llm.dimension_scan import (
    TopKCandidates,
    Vectors,
    compute_pruning_thresholds,
    scan_lists,
)
from linkloom.llm.frames import materialize_and_free_shuffle
from linkloom.plans.lineage import Snapshot
from linkloom.plans.rows import create_small_df
from linkloom.plans.sizing import broadcast_if_small

SHARD_ROWS = 32_768
QUERIES_PER_TASK = 32_768
# Maximum vector components on either side of a task. Lowers both limits above for wide vectors.
VALUES_PER_TASK = 2**22
BLOCK_DIMENSIONS = 16
SIGNIFICANCE = 0.005
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 200

_ROWS_PER_STEP = 1024
_ROUTE = "visits array<struct<shard long, lists array<int>>>, home long"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``rows`` holds each vector with its list and shard. No list is empty."""

    rows: DataFrame
    codebook: Codebook
    rotation: np.ndarray
    list_offsets: np.ndarray
    shard_rows: int


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors, using centroids that ``fit_codebook`` learns from a bounded sample.

    Rows are dropped if the id is null or the vector is null, all zeros, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter
    vectors are zero-padded.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dim = valid_vectors.metrics["width"] or 1
    codebook = fit_codebook(valid_vectors, dim, seed)

    def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, nearest in codebook.ranked(batches, 1):
            yield batch.append_column("list", pa.array(nearest[:, 0]))

    schema = f"{valid_vectors.df.schema.toDDL()}, list long"
    assigned = valid_vectors.succeeded_by(
        valid_vectors.df.mapInArrow(assign_lists, schema)
    ).df
    list_counts = assigned.groupBy("list").count().toArrow().sort_by("list")
    list_ids = list_counts["list"].to_numpy()
    sizes = list_counts["count"].to_numpy()
    offsets = arrays.lengths_to_offsets(sizes)
    rows_per_core = valid_vectors.rows // spark.sparkContext.defaultParallelism + 1
    shard_rows = min(shard_rows, rows_per_core, math.ceil(VALUES_PER_TASK / dim))
    layout_rows = list(
        zip(list_ids.tolist(), range(len(list_ids)), offsets.tolist(), sizes.tolist())
    )
    layout = create_small_df(
        spark, layout_rows, "list long, number long, first long, size long"
    )
    shard_expr = f"(first + pmod(xxhash64(id), size)) div {shard_rows} AS shard"
    with_layout = assigned.join(broadcast(layout), "list")
    rows = with_layout.selectExpr("id", "vector", "number AS list", shard_expr)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim))).Q
    return VectorIndex(rows, codebook.only(list_ids), rotation, offsets, shard_rows)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    significance: float = SIGNIFICANCE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product of the original vectors, in double precision. Ties go to
    the smaller id, and the vector with the query's own id is excluded. Queries are filtered and
    deduplicated as in ``build_index``. The result is empty if there are no queries or no vectors.

    A query probes its nearest ``probes`` lists, and more if those hold too few vectors. By default,
    ``probes`` is the smallest value at which about ``CALIBRATION_QUERIES`` sampled queries reach
    ``TARGET_RECALL`` against brute force. Each pruning test discards a true neighbour with
    probability at most ``significance``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col)
    if not valid_queries.rows or not index.list_offsets[-1]:
        return _select_top_k(create_small_df(queries.sparkSession, [], _FOUND), k)
    route = partial(
        _route_queries,
        codebook=index.codebook,
        offsets=index.list_offsets,
        shard_rows=index.shard_rows,
        probes=probes
        or _estimate_num_probes(
            index, sample(valid_queries, CALIBRATION_QUERIES, 0), k
        ),
        k=k,
    )
    schema = f"{valid_queries.df.schema.toDDL()}, {_ROUTE}"
    routed = valid_queries.succeeded_by(valid_queries.df.mapInArrow(route, schema)).df
    thresholds = compute_pruning_thresholds(
        [block.shape[1] for block in _blocks(index.rotation)], significance
    )

    def probe_shards(queries_with_bounds: DataFrame, condition: str) -> DataFrame:
        shard_queries = queries_with_bounds.select("*", inline("visits")).where(
            condition
        )
        return _scan(index, shard_queries.drop("visits", "home"), k, thresholds)

    home_results = materialize_and_free_shuffle(
        probe_shards(routed.withColumn("floor", lit(-math.inf)), "shard = home")
    ).df
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    lower_bounds = home_results.groupBy(col("query_id").alias("id")).agg(kth_score)
    other_results = probe_shards(
        routed.join(lower_bounds, "id", "left").fillna(-math.inf, "floor"),
        "shard != home",
    )
    return _select_top_k(home_results.union(other_results), k)


def _filter_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> Snapshot:
    input_type = vectors.select(vector_col).dtypes[0][1]
    vector_type = input_type if input_type == "array<float>" else "array<double>"
    typed_df = vectors.select(
        col(id_col).cast("long"), col(vector_col).cast(vector_type)
    )
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    by_id = typed_df.toDF("id", "vector").where(is_valid).groupBy("id")
    return materialize_and_free_shuffle(
        by_id.agg(F.min("vector").alias("vector")), width=F.max(size("vector"))
    )


def _estimate_num_probes(index: VectorIndex, queries: DataFrame, k: int) -> int:
    """Find the fewest probes at which the queries reach ``TARGET_RECALL`` against brute force."""
    query_table = queries.toArrow().sort_by("id")
    dim = len(index.rotation)
    query_ids = query_table["id"].to_numpy()
    query_matrix = as_matrix(query_table["vector"], dim)

    def brute_force_top_k(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(len(query_ids), k)
        for batch in slice_batches(batches, _ROWS_PER_STEP):
            vec_ids = batch["id"].to_numpy()
            scores = query_matrix @ as_matrix(batch["vector"], dim).T
            scores[query_ids[:, None] == vec_ids] = -np.inf
            kth = -min(k, len(vec_ids))
            query_idx, vec_idx = np.nonzero(
                scores >= np.partition(scores, kth)[:, [kth]]
            )
            top_k.offer(query_idx, vec_ids[vec_idx], scores[query_idx, vec_idx])
        yield pa.record_batch(
            list(top_k.found()), names=["query_id", "vec_id", "score"]
        )

    ground_truth = _select_top_k(
        index.rows.select("id", "vector").mapInArrow(brute_force_top_k, _FOUND), k
    )
    # Safe to broadcast: k rows per sampled query, regardless of the index size.
    neighbours = index.rows.join(broadcast(ground_truth), col("id") == col("vec_id"))
    neighbour_lists = neighbours.select("query_id", "list").toArrow()
    num_lists = len(index.codebook)
    required_keys = (
        neighbour_lists["query_id"].to_numpy() * num_lists
        + neighbour_lists["list"].to_numpy()
    )

    def meets_target_recall(probes: int) -> bool:
        ranked = index.codebook.ranked(query_table.to_batches(), probes)
        probed_keys = (
            np.vstack([nearest for _, nearest in ranked])
            + num_lists * np.c_[: len(query_ids)]
        )
        return np.isin(required_keys, probed_keys).sum() >= TARGET_RECALL * len(
            required_keys
        )

    upper_bound = 1
    while not meets_target_recall(upper_bound):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, upper_bound // 2 + 1, key=meets_target_recall
    )


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    codebook: Codebook,
    offsets: np.ndarray,
    shard_rows: int,
    probes: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Add each query's lists to probe, grouped by shard, and the ``home`` shard to scan first."""
    sizes = np.diff(offsets)
    first_shard = offsets[:-1] // shard_rows
    shard_count = (offsets[1:] - 1) // shard_rows - first_shard + 1
    for batch, nearest in codebook.ranked(batches, max(probes, k + 1)):
        preceding_rows = np.cumsum(sizes[nearest], axis=1) - sizes[nearest]
        query_idx, list_rank = np.nonzero(
            (np.arange(nearest.shape[1]) < probes) | (preceding_rows <= k)
        )
        list_ids = nearest[query_idx, list_rank]
        shard_ids = arrays.concat_ranges(first_shard[list_ids], shard_count[list_ids])
        query_idx, list_ids = (
            np.repeat(values, shard_count[list_ids]) for values in (query_idx, list_ids)
        )
        home_shards = shard_ids[arrays.run_start_mask(query_idx)]

        order = np.lexsort((shard_ids, query_idx))
        query_idx, shard_ids, list_ids = (
            query_idx[order],
            shard_ids[order],
            list_ids[order],
        )
        is_group_start = arrays.run_start_mask(query_idx) | arrays.run_start_mask(
            shard_ids
        )
        lists_by_shard = arrays.group_into_lists(
            np.cumsum(is_group_start) - 1,
            is_group_start.sum(),
            list_ids.astype(np.int32),
        )
        routes = arrays.make_struct_array(
            shard=shard_ids[is_group_start], lists=lists_by_shard
        )
        routes = arrays.group_into_lists(query_idx[is_group_start], len(batch), routes)
        yield batch.append_column("visits", routes).append_column(
            "home", pa.array(home_shards)
        )


def _scan(
    index: VectorIndex, shard_queries: DataFrame, k: int, thresholds: list[float]
) -> DataFrame:
    """Cogroup shards with their queries and scan them, salting hot shards across several tasks."""
    rotation = index.rotation

    def rotate_vectors(table: pa.Table) -> Vectors:
        matrix = as_matrix(table["vector"], len(rotation))
        return Vectors(
            table["id"].to_numpy(), matrix, _blocks(normalize_rows(matrix) @ rotation)
        )

    def scan_shard(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        queries = rotate_vectors(query_table)
        shard = rotate_vectors(shard_table)
        probe_lists = query_table["lists"].combine_chunks()
        probes = (
            probe_lists.value_parent_indices().to_numpy(),
            probe_lists.flatten().to_numpy(),
        )
        lower_bounds = query_table["floor"].to_numpy()
        list_ids = shard_table["list"].to_numpy()
        query_idx, vec_ids, scores = scan_lists(
            queries, lower_bounds, probes, shard, list_ids, k, thresholds
        ).found()
        candidates = pa.table(
            {"query_id": queries.ids[query_idx], "vec_id": vec_ids, "score": scores}
        )
        return candidates.filter(scores >= lower_bounds[query_idx])

    queries_per_task = min(QUERIES_PER_TASK, VALUES_PER_TASK / len(rotation))
    salt_counts = materialize_and_free_shuffle(
        shard_queries.groupBy("shard").agg(
            ceil(count("*") / queries_per_task).alias("n")
        )
    )
    salt_lookup = broadcast_if_small(salt_counts.df, salt_counts.rows)
    salted_queries = shard_queries.join(salt_lookup, "shard").withColumn(
        "turn", pmod(xxhash64("id"), "n")
    )
    salted_vectors = index.rows.join(salt_lookup.toDF("shard", "turns"), "shard")
    salted_vectors = salted_vectors.withColumn(
        "turn", expr("explode(sequence(0L, turns - 1))")
    )
    cogrouped = salted_queries.groupBy("shard", "turn").cogroup(
        salted_vectors.groupBy("shard", "turn")
    )
    return cogrouped.applyInArrow(scan_shard, _FOUND)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _blocks(matrix: np.ndarray) -> list[np.ndarray]:
    split_points = range(BLOCK_DIMENSIONS, matrix.shape[1], BLOCK_DIMENSIONS)
    return [
        block.astype(np.float32) for block in np.split(matrix, split_points, axis=1)
    ]
