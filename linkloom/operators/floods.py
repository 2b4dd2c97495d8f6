"""Breadth-first search (BFS) over ``LinkMatrix`` blocks, for searches that visit most of a graph.

A hop requires no sorts or joins. Searches that run in the same batch are called *lanes*, and
frontier messages use one bit per lane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linkloom.functions.aggregates import total
from linkloom.operators.block import Block
from linkloom.operators.link_matrix import LinkMatrix, get_block_metric
from linkloom.operators.parcels import Columns, Message
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.rows import create_small_df

# Added to stored hop counts so that 0 means unvisited and the values fit an unsigned type.
_HOP_OFFSET = 2


def run_until_converged(
    matrix: LinkMatrix,
    initial_state: DataFrame | None,
    step_fn: Callable[[int, Block], Iterable[Message]],
    max_hops: int | None = None,
) -> Snapshot:
    """Iterate until the ``moved`` metric is 0 or ``max_hops`` is reached; return the final state.

    ``step_fn`` receives the hop number, starting at 0, and a block.
    """
    hop, moved = 0, total(get_block_metric("moved"))
    state = materialize(
        matrix.advance(initial_state, partial(step_fn, hop)), moved=moved
    )
    while state.metrics["moved"] and hop != max_hops:
        hop += 1
        state = state.succeeded_by(
            matrix.advance(state.df, partial(step_fn, hop)), moved=moved
        )
    return state


def run_bfs(
    matrix: LinkMatrix,
    seeds: DataFrame,
    lanes: int = 1,
    directions: Sequence[str] = ("to_followees",),
    max_hops: int | None = None,
) -> Snapshot:
    """Run BFS from each seed ``id`` with 0 ``hops``, in its ``lane``, and return the final state.

    A seed with -1 hops is treated as already visited, so the search skips it.
    """
    initial_state = matrix.dealt(seeds.select("id", "lane", "hops"))
    return run_until_converged(
        matrix, initial_state, partial(_expand_frontier, lanes, directions), max_hops
    )


def get_hop_counts(block: Block, direction: str = "to_followees") -> np.ndarray:
    """Return hop counts by vertex and lane from a ``run_bfs`` state; negative if unreached."""
    return block.own[direction].astype(np.int32) - _HOP_OFFSET


def bfs_distances(matrix: LinkMatrix, seeds: DataFrame) -> DataFrame:
    """Run a single-lane BFS and return each vertex's ``dist``, or null if it was not reached."""

    def emit_distances(block: Block) -> Iterator[Columns]:
        yield {"id": block.ids, "dist": get_hop_counts(block)[:, 0]}

    state = run_bfs(matrix, seeds.withColumn("lane", lit(0)))
    distances = state.succeeded_by(
        matrix.listed(state.df, emit_distances, f"id {matrix.id_type}, dist long")
    )
    return distances.df.selectExpr("id", "if(dist >= 0, dist, NULL) AS dist")


def batch_sources(
    matrix: LinkMatrix, sources: DataFrame, batch_size: int
) -> Iterator[tuple[list, DataFrame]]:
    """Yield sorted, distinct sources in batches of ``(ids, seeds)``, with one lane per source."""
    ids = (
        sources.select(col("id").try_cast(matrix.id_type))
        .dropna()
        .distinct()
        .orderBy("id")
    )
    for batch in batched((row.id for row in ids.collect()), batch_size):
        rows = [(source, lane, 0) for lane, source in enumerate(batch)]
        schema = f"id {matrix.id_type}, lane int, hops int"
        yield list(batch), create_small_df(sources.sparkSession, rows, schema)


def build_seed_matrix(block: Block, lanes: int) -> np.ndarray:
    """Build a vertex-by-lane matrix of offset hop counts: positive for seeds, 0 elsewhere."""
    encoded_hops = np.zeros((len(block.ids), lanes), np.uint8)
    if "lane" in block.own:
        vertex_idx, is_known = block.places(block.own["id"])
        encoded_hops[vertex_idx, block.own["lane"][is_known]] = (
            block.own["hops"][is_known] + _HOP_OFFSET
        )
    return encoded_hops


def _expand_frontier(
    lanes: int, directions: Sequence[str], hop: int, block: Block
) -> Iterator[Message]:
    hop_code = hop + _HOP_OFFSET
    for direction in directions:
        if hop:
            encoded_hops = block.own[direction].astype(np.min_scalar_type(hop_code))
            incoming_bits = np.zeros((len(encoded_hops), (lanes + 7) // 8), np.uint8)
            block.take_in(direction, incoming_bits, np.bitwise_or)
            encoded_hops[
                np.unpackbits(incoming_bits, axis=1, count=lanes).view(bool)
                & (encoded_hops == 0)
            ] = hop_code
        else:
            encoded_hops = build_seed_matrix(block, lanes)
        frontier = encoded_hops == hop_code
        yield block.number, {
            direction: encoded_hops,
            "moved": np.count_nonzero(frontier),
        }
        yield from block.pass_on(
            direction, np.packbits(frontier, axis=1), np.bitwise_or
        )
