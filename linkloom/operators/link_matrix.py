"""Iterative message passing over a block-partitioned adjacency matrix.

A join followed by a grouped sum would shuffle a full row and id for every value in every iteration,
even though the ids never change. Instead, vertices are range-partitioned by id into *blocks*, and
the order of the values exchanged between each pair of blocks is fixed up front. Each iteration is
then a single shuffle of value arrays (Lakhotia, Kannan and Prasanna, 2018).

An edge is stored in the block of its *near* endpoint. This is normally the follower, but hub edges
are partitioned by followee to reduce skew. A block has one *slot* per distinct *far* endpoint of
its edges, and exchanges one value per slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_element_at, when

from linkloom.functions.aggregates import total
from linkloom.operators.block import DIRECTIONS, EDGE_KINDS, Block
from linkloom.operators.parcels import (
    LOCAL_STATE,
    MESSAGE_SCHEMA,
    Columns,
    Message,
    ddl_to_arrow_schema,
    to_arrow_table,
    plan_blocks_and_hubs,
    serialize_messages,
    split,
    deserialize_messages,
)
from linkloom.plans.lineage import FREE_SHUFFLE_FILES, materialize
from linkloom.session import fixed_shuffle_conf, temporary_settings

Update = Callable[[Columns], Columns]


class LinkMatrix:
    """An adjacency matrix stored as cached blocks of edges.

    Use it as a context manager, and materialize results before the context exits.

    Duplicate edges are counted unless ``repeats`` is false. Edges with a null id are dropped.
    A *state* is a DataFrame that only this matrix can decode; it can be materialized as usual.
    """

    def __init__(
        self,
        edges: DataFrame,
        extra_vertices: DataFrame | None = None,
        *,
        repeats: bool = True,
    ) -> None:
        links = edges.selectExpr("src AS near", "dst AS far", "1L AS copies")
        if extra_vertices is not None:
            links = links.union(extra_vertices.select("id", "id", lit(0)))
        self.id_type = links.select(coalesce("near", "far")).dtypes[0][1]
        id_casts = {
            endpoint: col(endpoint).cast(self.id_type) for endpoint in ("near", "far")
        }
        links = links.withColumns(id_casts).dropna()
        blocks, hubs = plan_blocks_and_hubs(links.select("near", "far"))
        self._blocks = blocks

        oriented_edges = links.withColumn("hub", lit(False))
        if hubs:
            is_hub_edge = col("near").isin(hubs)
            reversed_hub_edges = (
                links.where(is_hub_edge).groupBy("far", "near").sum("copies")
            )
            oriented_edges = oriented_edges.where(~is_hub_edge).union(
                reversed_hub_edges.withColumn("hub", lit(True))
            )
        indexed_edges = blocks.exchanged(
            self.dealt(oriented_edges), partial(_index_edges, blocks.bounds, repeats)
        )
        layout_df = blocks.exchanged(
            indexed_edges, partial(_index_vertices, blocks.count)
        )
        with temporary_settings(edges.sparkSession, FREE_SHUFFLE_FILES):
            snapshot = materialize(
                layout_df, vertices=total(get_block_metric("vertices"))
            )
        self.vertex_count = int(snapshot.metrics["vertices"])
        self._layout = blocks.delivered(snapshot.df).sortWithinPartitions("block")
        self._undo = ExitStack()

    def __enter__(self) -> LinkMatrix:
        spark = self._layout.sparkSession
        with ExitStack() as stack:
            stack.enter_context(fixed_shuffle_conf(spark, self._blocks.count))
            stack.enter_context(temporary_settings(spark, FREE_SHUFFLE_FILES))
            stack.callback(self._layout.persist().unpersist)
            self._undo = stack.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self._undo.close()

    def dealt(self, df: DataFrame) -> DataFrame:
        """Build a state by partitioning rows into blocks by the id in their first column.

        Rows containing nulls are dropped.
        """
        typed_df = df.withColumn(df.columns[0], df[0].try_cast(self.id_type))
        return self._blocks.dealt(typed_df.dropna())

    def load(self, values: DataFrame, default: float) -> DataFrame:
        """Build a state with the sum of ``given`` values per ``id`` and their overall ``total``."""
        partitioned_values = self.dealt(
            values.selectExpr("id AS near", "double(given) AS given")
        )
        return self.step(partitioned_values, partial(_align_to_vertices, default))

    def step(self, state: DataFrame | None, update_fn: Update) -> DataFrame:
        """Apply ``update_fn`` to the vertices of each block and return the next state.

        ``update_fn`` receives their ``id``, ``out_degree`` and ``incoming`` sum, plus the previous
        step's output. Arrays returned as ``to_followees`` or ``to_followers`` are sent along the
        edges and summed into the next ``incoming``. Scalars are summed across blocks, and every
        block receives the total.
        """
        num_blocks = self._blocks.count

        def process_block(block: Block) -> Iterator[Message]:
            return _send_messages(
                num_blocks,
                block.layout,
                update_fn(_aggregate_messages(block.layout, block.own)),
            )

        return self.advance(state, process_block)

    def rows(
        self, state: DataFrame | None, update_fn: Update, *names: str
    ) -> DataFrame:
        """Return one row per vertex with its ``id`` and the ``update_fn`` outputs in ``names``."""

        def process_block(block: Block) -> Iterator[Columns]:
            yield update_fn(_aggregate_messages(block.layout, block.own)) | {
                "id": block.ids
            }

        fields = [f"id {self.id_type}", *(f"{name} double" for name in names)]
        return self.listed(state, process_block, ", ".join(fields))

    def advance(
        self, state: DataFrame | None, block_fn: Callable[[Block], Iterable[Message]]
    ) -> DataFrame:
        """Return the next state, letting ``block_fn`` control what each block sends and retains."""
        return self._beside_layout(
            state,
            lambda block: serialize_messages(block.number, block_fn(block)),
            MESSAGE_SCHEMA,
        )

    def listed(
        self,
        state: DataFrame | None,
        block_fn: Callable[[Block], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return its output as rows with the given schema."""
        arrow_schema = ddl_to_arrow_schema(schema)
        return self._beside_layout(
            state, lambda block: to_arrow_table(block_fn(block), arrow_schema), schema
        )

    def _beside_layout(
        self,
        state: DataFrame | None,
        block_fn: Callable[[Block], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_group(layout_table: pa.Table, messages: pa.Table) -> pa.Table:
            if not len(layout_table):
                return pa.table({})
            return block_fn(
                Block(
                    layout_table["block"][0].as_py(),
                    deserialize_messages(layout_table),
                    deserialize_messages(messages),
                )
            )

        grouped_layout = self._layout.groupBy("block")
        if state is None:
            return grouped_layout.applyInArrow(
                lambda layout_table: process_group(layout_table, layout_table[:0]),
                schema,
            )
        grouped_messages = self._blocks.delivered(state).groupBy("block")
        return grouped_layout.cogroup(grouped_messages).applyInArrow(
            process_group, schema
        )


def get_block_metric(name: str) -> Column:
    """Extract each block's scalar metric ``name`` from a state; null on all other rows."""
    return when(col("block") == col("sender"), try_element_at("figures", lit(name)))


def split_local_state(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a state into messages and block-local arrays, which can be added to a later state."""
    return state.where(col("sender") != LOCAL_STATE), state.where(
        col("sender") == LOCAL_STATE
    )


def _index_edges(
    bounds: np.ndarray, repeats: bool, block: int, held: Columns
) -> Iterator[Message]:
    """Merge a block's duplicate edges and send each slot's vertex id to the block that owns it."""
    for kind, mask in zip(EDGE_KINDS, (~held["hub"], held["hub"])):
        near_ids, near_idx = np.unique(held["near"][mask], return_inverse=True)
        far_ids, slot_idx = np.unique(held["far"][mask], return_inverse=True)
        _, first_idx, edge_idx = np.unique(
            near_idx * len(far_ids) + slot_idx, True, True
        )
        near_idx = near_idx[first_idx].astype(np.int32)
        slot_idx = slot_idx[first_idx].astype(np.int32)
        edge_counts = np.bincount(edge_idx, held["copies"][mask]).clip(
            0, np.inf if repeats else 1
        )
        edge_counts = edge_counts.astype(
            np.min_scalar_type(int(edge_counts.max(initial=0)))
        )
        split_offsets = np.searchsorted(far_ids, bounds)
        local_arrays = {
            "near_ids": near_ids,
            "near": near_idx,
            "slot": slot_idx,
            "copies": edge_counts,
            "cuts": split_offsets,
        }
        outgoing_arrays = {
            "far_ids": far_ids,
            "holder": np.full(len(far_ids), block, np.int32),
        }
        if kind == "hub":
            outgoing_arrays["edges"] = np.bincount(slot_idx, edge_counts)
        yield block, {f"{kind}_{name}": values for name, values in local_arrays.items()}
        yield from split(
            {f"{kind}_{name}": values for name, values in outgoing_arrays.items()},
            split_offsets,
        )


def _index_vertices(blocks: int, block: int, layout: Columns) -> Iterator[Message]:
    """Build a block's sorted vertex array and replace all ids with indices into it."""
    id_arrays = {
        name: layout.pop(name) for name in list(layout) if name.endswith("_ids")
    }
    ids, vertex_idx = np.unique(
        np.concatenate(list(id_arrays.values())), return_inverse=True
    )
    end_offsets = np.cumsum([len(id_array) for id_array in id_arrays.values()])
    index_arrays = dict(
        zip(id_arrays, np.split(vertex_idx.astype(np.int32), end_offsets))
    )
    for kind in EDGE_KINDS:
        if f"{kind}_near_ids" in index_arrays:
            layout[f"{kind}_near"] = index_arrays[f"{kind}_near_ids"][
                layout[f"{kind}_near"]
            ]
        if f"{kind}_far_ids" in index_arrays:
            layout[f"{kind}_far"] = index_arrays[f"{kind}_far_ids"]
            layout[f"{kind}_far_cuts"] = layout.pop(f"{kind}_holder").searchsorted(
                range(1, blocks)
            )
    out_degree = np.zeros(len(ids))
    for vertex_key, count_key in (
        ("plain_near", "plain_copies"),
        ("hub_far", "hub_edges"),
    ):
        if vertex_key in layout:
            out_degree += np.bincount(layout[vertex_key], layout[count_key], len(ids))
    yield block, layout | {"id": ids, "out_degree": out_degree, "vertices": len(ids)}


def _align_to_vertices(default: float, own: Columns) -> Columns:
    ids = own["id"]
    input_ids = own.get("near", own["id"][:0])
    vertex_idx = np.searchsorted(ids[:-1], input_ids)
    is_known = ids[vertex_idx] == input_ids
    values = np.full(len(ids), float(default))
    values[vertex_idx[is_known]] = 0
    values += np.bincount(
        vertex_idx[is_known], own.get("given", values[:0])[is_known], len(ids)
    )
    return {"given": values, "total": values.sum()}


def _send_messages(blocks: int, layout: Columns, columns: Columns) -> Iterator[Message]:
    """Yield a block's outgoing messages, scalar metrics and local state.

    Values from near endpoints are pre-aggregated by slot and sent as ``sums``. Values from far
    endpoints are sent to their slots as ``values``.
    """
    for name, (near_kind, far_kind) in DIRECTIONS.items():
        outgoing = columns.pop(name, None)
        if outgoing is not None and f"{near_kind}_near" in layout:
            edge_values = (
                outgoing[layout[f"{near_kind}_near"]] * layout[f"{near_kind}_copies"]
            )
            sums = np.bincount(layout[f"{near_kind}_slot"], edge_values)
            yield from split({f"{near_kind}_sums": sums}, layout[f"{near_kind}_cuts"])
        if outgoing is not None and f"{far_kind}_far" in layout:
            values = outgoing[layout[f"{far_kind}_far"]]
            yield from split(
                {f"{far_kind}_values": values}, layout[f"{far_kind}_far_cuts"]
            )
    if metrics := {
        name: columns.pop(name) for name in list(columns) if np.isscalar(columns[name])
    }:
        yield from ((block, metrics) for block in range(blocks))
    yield LOCAL_STATE, columns


def _aggregate_messages(layout: Columns, received: Columns) -> Columns:
    incoming = np.zeros(len(layout["id"]))
    for kind in EDGE_KINDS:
        if (sums := received.pop(f"{kind}_sums", None)) is not None:
            incoming += np.bincount(layout[f"{kind}_far"], sums, len(incoming))
        if (values := received.pop(f"{kind}_values", None)) is not None:
            edge_values = values[layout[f"{kind}_slot"]] * layout[f"{kind}_copies"]
            incoming += np.bincount(layout[f"{kind}_near"], edge_values, len(incoming))
    return received | {
        "id": layout["id"],
        "out_degree": layout["out_degree"],
        "incoming": incoming,
    }
