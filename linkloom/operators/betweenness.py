"""Betweenness centrality over the shortest paths from a given set of sources."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from linkloom.functions.aggregates import total
from linkloom.operators.block import Block
from linkloom.operators.edges import drop_self_loops
from linkloom.operators.floods import batch_sources, build_seed_matrix
from linkloom.operators.link_matrix import (
    LinkMatrix,
    get_block_metric,
    split_local_state,
)
from linkloom.operators.parcels import LOCAL_STATE, Columns, Message
from linkloom.plans.lineage import STEPS_PER_SNAPSHOT, Snapshot, materialize

_SOURCE_BATCH_SIZE = 8


def source_betweenness(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each vertex's unnormalized ``betweenness``, summed over ``sources`` and all targets.

    Runs Brandes' algorithm (2001) on batches of sources. A forward BFS counts the shortest paths
    (``routes``) to each vertex. A backward pass from the deepest level then accumulates, for each
    vertex, the sum of 1 / routes over all shortest-path continuations. In both passes, an edge
    carries one value per source. Duplicate edges and self-loops are ignored.
    """
    with LinkMatrix(drop_self_loops(edges), repeats=False) as matrix:
        scores, checkpoint = None, materialize
        for batch, seeds in batch_sources(matrix, sources, _SOURCE_BATCH_SIZE):
            levels = _levels(matrix, seeds, len(batch))
            for dist in range(len(levels) - 2, 0, -1):
                level = split_local_state(levels[dist].df)[1]
                state = level if scores is None else scores.union(level)
                scores = matrix.advance(
                    state, partial(_accumulate_dependencies, len(batch), dist)
                )
                if dist % STEPS_PER_SNAPSHOT == 1:
                    snapshot = checkpoint(scores)
                    scores, checkpoint = snapshot.df, snapshot.succeeded_by
            for level in levels:
                level.discard()
        return checkpoint(
            matrix.listed(
                scores, _emit_betweenness, f"id {matrix.id_type}, betweenness double"
            )
        ).df


def _levels(matrix: LinkMatrix, seeds: DataFrame, lanes: int) -> list[Snapshot]:
    """Return a snapshot per BFS level, ending with the first that reaches no new vertices."""
    levels, state = [], matrix.dealt(seeds)
    while not levels or levels[-1].metrics["moved"]:
        next_state = matrix.advance(state, partial(_count_shortest_paths, lanes))
        levels.append(materialize(next_state, moved=total(get_block_metric("moved"))))
        state = split_local_state(levels[-1].df)[0]
    return levels


def _count_shortest_paths(lanes: int, block: Block) -> Iterator[Message]:
    path_counts = (build_seed_matrix(block, lanes) > 0).astype(float)
    visited = block.own.get(
        "seen", np.zeros((len(path_counts), (lanes + 7) // 8), np.uint8)
    )
    block.take_in("to_followees", path_counts, np.add)
    path_counts[_unpack_lane_bits(visited, lanes)] = 0
    in_frontier = path_counts > 0
    frontier = np.packbits(in_frontier, axis=1)
    yield LOCAL_STATE, {"level": frontier, "routes": path_counts[in_frontier]}
    yield block.number, {
        "seen": visited | frontier,
        "moved": np.count_nonzero(frontier),
    }
    yield from block.pass_on("to_followees", path_counts, np.add)


def _accumulate_dependencies(lanes: int, dist: int, block: Block) -> Iterator[Message]:
    in_level = _unpack_lane_bits(block.own["level"], lanes)
    path_counts = block.own["routes"]
    successor_sums = block.take_in("to_followers", np.zeros(in_level.shape), np.add)[
        in_level
    ]
    dependencies = np.bincount(
        np.nonzero(in_level)[0], path_counts * successor_sums, len(in_level)
    )
    yield block.number, {
        "betweenness": block.own.get("betweenness", 0.0) + dependencies
    }
    if dist > 1:
        contributions = np.zeros(in_level.shape)
        contributions[in_level] = 1 / path_counts + successor_sums
        yield from block.pass_on("to_followers", contributions, np.add)


def _unpack_lane_bits(bits: np.ndarray, lanes: int) -> np.ndarray:
    return np.unpackbits(bits, axis=1, count=lanes).view(bool)


def _emit_betweenness(block: Block) -> Iterator[Columns]:
    yield {
        "id": block.ids,
        "betweenness": block.own.get("betweenness", np.zeros(len(block.ids))),
    }
