"""Shuffle arrays between blocks of consecutive ids.

A shuffled row of two ids is three times the size of the ids themselves. Where that overhead
matters, all data sent from one block to another is packed into one row: a *message* of compressed
arrays.
"""

from __future__ import annotations

import pickle
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.joins import TILES_PER_TASK
from linkloom.plans.sizing import estimate_task_count

# Pickle step functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# ``Columns`` maps names to arrays or scalars; a ``Message`` pairs them with a destination block.
Columns = dict[str, Any]
Message = tuple[int, Columns]

MESSAGE_SCHEMA = "block int, sender int, figures map<string, double>, arrays binary"
# Sentinel destination that distinguishes block-local state from all other messages.
LOCAL_STATE = -1

_SAMPLES_PER_BLOCK = 200
_BATCHES_PER_DISPATCH = 100


@dataclass(frozen=True)
class BlockPartitioner:
    """Range partitioner for ids. ``bounds`` holds the lower bound of each block after the first."""

    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, ids, "right")

    def addressed(self, columns: Columns) -> Iterator[Message]:
        """Partition rows into per-block messages by the id in the first column."""
        ids = next(iter(columns.values()))
        order = np.argsort(ids)
        offsets = np.searchsorted(ids, self.bounds, sorter=order)
        return split({name: values[order] for name, values in columns.items()}, offsets)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Serialize ``df``, which must not contain nulls, into messages routed by ``addressed``."""

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in batched(batches, _BATCHES_PER_DISPATCH):
                table = pa.Table.from_batches(group)
                columns = {name: table[name].to_numpy() for name in table.column_names}
                yield from serialize_messages(0, self.addressed(columns)).to_batches()

        return df.mapInArrow(pack, MESSAGE_SCHEMA)

    def delivered(self, messages: DataFrame) -> DataFrame:
        return messages.repartitionById(self.count, "block")

    def exchanged(
        self, messages: DataFrame, func: Callable[[int, Columns], Iterable[Message]]
    ) -> DataFrame:
        """Apply ``func`` to each block's index and received data; return the messages it emits."""

        def process_block(received: pa.Table) -> pa.Table:
            block = received["block"][0].as_py()
            return serialize_messages(
                block, func(block, deserialize_messages(received))
            )

        return (
            self.delivered(messages)
            .groupBy("block")
            .applyInArrow(process_block, MESSAGE_SCHEMA)
        )

    def opened(
        self,
        messages: DataFrame,
        func: Callable[[int, Columns], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Like ``exchanged``, but ``func`` produces ordinary rows instead of messages."""
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block(received: pa.Table) -> pa.Table:
            return to_arrow_table(
                func(received["block"][0].as_py(), deserialize_messages(received)),
                arrow_schema,
            )

        # With a single partition, Spark would run all downstream aggregations in that one task too.
        partitioned = messages.repartitionById(max(self.count, 2), "block")
        return partitioned.groupBy("block").applyInArrow(process_block, schema)


def plan_blocks_and_hubs(
    edges: DataFrame, workload_rows: float = 0
) -> tuple[BlockPartitioner, list]:
    """Return a partitioner for id pairs and the sorted source ids that would overload their block.

    As in any range partitioning, both are estimated from a sample and affect only load balance.
    The number of blocks is sized for the edges or for ``workload_rows``, whichever needs more.
    """
    num_edges = edges.count()
    num_blocks = estimate_task_count(
        edges.sparkSession, max(2 * num_edges, workload_rows)
    )
    if num_blocks == 1 or not num_edges:
        return BlockPartitioner(np.empty(0, np.int64)), []
    sample = edges.sample(
        min(1.0, _SAMPLES_PER_BLOCK * num_blocks / num_edges), seed=0
    ).toArrow()
    src, dst = (column.to_numpy() for column in sample.columns)
    unique_src, src_index, counts = np.unique(
        src, return_inverse=True, return_counts=True
    )
    is_hub = counts * TILES_PER_TASK * num_blocks > len(sample)
    partition_keys = np.sort(
        np.concatenate([np.where(is_hub[src_index], dst, src), np.unique(dst)])
    )
    bounds = np.unique(
        partition_keys[np.arange(1, num_blocks) * len(partition_keys) // num_blocks]
    )
    return BlockPartitioner(bounds), unique_src[is_hub].tolist()


def messages_to_rows(messages: DataFrame, schema: str) -> DataFrame:
    """Unpack the equal-length arrays in each message into rows, without a shuffle."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from to_arrow_table(
                    [deserialize_messages(batch[i : i + 1])], arrow_schema
                ).to_batches()

    return messages.mapInArrow(unpack, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(chunks: Iterable[Columns], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table, filling missing columns with nulls and making matrix rows arrays."""

    def to_array(chunk: Columns, field: pa.Field) -> pa.Array:
        if field.name not in chunk:
            return pa.nulls(len(next(iter(chunk.values()))), field.type)
        values = chunk[field.name]
        if values.ndim == 1:
            return pa.array(values).cast(field.type)
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            field.type
        )

    converted = ([to_array(chunk, field) for field in schema] for chunk in chunks)
    return pa.Table.from_batches(
        [pa.record_batch(arrays, schema=schema) for arrays in converted], schema
    )


def split(columns: Columns, offsets: np.ndarray) -> Iterator[Message]:
    size = max(map(len, columns.values()))
    for block, (start, end) in enumerate(pairwise([0, *offsets, size])):
        if start < end:
            yield block, {name: values[start:end] for name, values in columns.items()}


def serialize_messages(sender: int, messages: Iterable[Message]) -> pa.Table:
    """Serialize messages into an Arrow table with one row per message."""
    codec, rows = pa.Codec("zstd"), []
    for block, columns in messages:
        scalars = {
            name: float(value) for name, value in columns.items() if np.isscalar(value)
        }
        arrays = {
            name: _encode_byte_planes(values)
            for name, values in columns.items()
            if name not in scalars
        }
        payload = b""
        if arrays:
            pickled = pickle.dumps(arrays)
            payload = len(pickled).to_bytes(8) + codec.compress(pickled, asbytes=True)
        address = (sender, LOCAL_STATE) if block == LOCAL_STATE else (block, sender)
        rows.append((*address, list(scalars.items()), payload))
    types = (pa.int32(), pa.int32(), pa.map_(pa.string(), pa.float64()), pa.binary())
    arrow_columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    return pa.table(arrow_columns, names=["block", "sender", "figures", "arrays"])


def deserialize_messages(messages: pa.Table | pa.RecordBatch) -> Columns:
    """Deserialize and merge messages: concatenate arrays in sender order and sum scalars."""
    codec = pa.Codec("zstd")
    chunks = defaultdict(list)
    scalars = Counter()
    for row in sorted(messages.to_pylist(), key=lambda row: row["sender"]):
        scalars.update(dict(row["figures"]))
        if payload := memoryview(row["arrays"]):
            arrays = pickle.loads(
                codec.decompress(payload[8:], int.from_bytes(payload[:8]))
            )
            for name, planes in arrays.items():
                chunks[name].append(
                    _decode_byte_planes(*planes)
                    if isinstance(planes, tuple)
                    else planes
                )
    return {name: np.concatenate(parts) for name, parts in chunks.items()} | dict(
        scalars
    )


def _encode_byte_planes(values: np.ndarray) -> np.ndarray | tuple:
    """Split values into one plane per byte position, omitting planes that are all zero."""
    if values.dtype.hasobject:
        return values
    flat, width = values.ravel(), values.itemsize
    mask = np.bitwise_or.reduce(flat.view(f"u{width}"), keepdims=True).tobytes()
    planes = {
        i: flat.view("u1")[i::width].copy().tobytes() for i in range(width) if mask[i]
    }
    return values.shape, values.dtype.str, planes


def _decode_byte_planes(
    shape: tuple[int, ...], dtype: str, planes: dict[int, bytes]
) -> np.ndarray:
    values = np.zeros(shape, dtype)
    for i, plane in planes.items():
        values.ravel().view("u1")[i :: values.itemsize] = np.frombuffer(plane, "u1")
    return values
