"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each document first fills as many full sequences as it can. The remaining tails are bin-packed into
as few sequences as will hold them: partial solutions are merged by pairing the fullest bins of one
with the emptiest of the other, which keeps the loads nearly equal. If a bin then exceeds the
capacity, differencing is retried with more bins.

Each task packs its own rows, a bounded number of tokens at a time. This needs no shuffle, tokenizes
each text once, and roughly preserves the document order from an earlier global shuffle.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from linkloom.llm import arrays
from linkloom.llm.tokens import TextEncoder

CAPACITY = 1024
GRAIN = 256
TOKENS_PER_GROUP = 2_000_000

_TEXT_BLOCK_BYTES = 512 * 1024
_WINDOW_GROWTH = 1.002
_SEQUENCE_BITS_PER_PART = 32
_ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class _Piece(NamedTuple):
    doc: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    grain: int = GRAIN,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_per_group: int = TOKENS_PER_GROUP,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Only the id column is carried over.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    stores ``length`` of them, from ``start``, in ``token_ids`` as little-endian uint32 values. It
    is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.

    Each tail is split once more, at a multiple of ``grain``, because small pieces help balance the
    bins. With ``grain=capacity`` tails are not split, at the cost of a few percent of padding.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and
    null ids. Pieces of equal length are processed in input order. Empty input gives empty output.
    """
    if min(capacity, grain) < 1:
        raise ValueError("capacity and grain must be positive")
    encoder = TextEncoder(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            sequence_ids = count(
                first_batch["part"][0].as_py() << _SEQUENCE_BITS_PER_PART
            )
            for doc_ids, tokens in _iter_token_groups(
                chain([first_batch], batches), tokens_per_group, encoder, end_id
            ):
                sequences = _plan_sequences(
                    [len(doc) for doc in tokens], capacity, grain
                )
                yield _sequences_to_batch(doc_ids, tokens, sequences, sequence_ids)

    texts = docs.select(id_col, make_valid_utf8(text_col), spark_partition_id())
    texts = texts.toDF("id", "text", "part").fillna("", "text")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {_PIECES_SCHEMA}"
    return texts.mapInArrow(pack_partition, schema).withColumnRenamed("id", id_col)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_all: bool = False
) -> DataFrame:
    """Return one row per sequence, with its zero-padded ``token_ids`` and its ``piece_lengths``.

    A sequence whose length is a power of two can already be batched with others of that length, so
    it is padded to ``capacity`` only if ``pad_all`` is set.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_bytes = array_join(col("parts.token_ids").cast("array<string>"), "").cast(
        "binary"
    )
    skip_padding = (bit_count("tokens") == 1) & lit(not pad_all)
    num_bytes = (
        when(skip_padding, col("tokens")).otherwise(capacity) * _ID_TYPE.itemsize
    )
    padded = rpad(token_bytes, num_bytes, lit(b"\0")).alias("token_ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").cast("int").alias("tokens"))
        .select("sequence_id", padded, col("parts.length").alias("piece_lengths"))
    )


def bin_pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of size at most ``capacity`` into few bins and return each bin's item indexes."""
    num_bins = math.ceil(sum(sizes) / capacity)
    while True:
        bins = difference(sizes, num_bins)
        if all(load <= capacity for load, _ in bins):
            return sorted(sorted(items) for _, items in bins)
        num_bins = math.ceil(num_bins * _WINDOW_GROWTH)


def difference(sizes: Sequence[int], num_bins: int) -> list[tuple[int, list[int]]]:
    """Return the load and items of each non-empty bin, using the largest differencing method.

    Each item starts as its own partial solution. The two with the largest spread between their
    maximum and minimum load are merged until one remains. A solution is a heap of its non-empty
    bins, so a merge only combines the bins that cannot be paired with an empty one.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tiebreaker, max_load, merged = heapq.heappop(partials)
        _, _, other_max_load, other = heapq.heappop(partials)
        if len(merged) < len(other):
            merged, other = other, merged
        overlap = range(len(merged) + len(other) - num_bins)
        ascending = [heapq.heappop(merged) for _ in overlap]
        descending = [heapq.heappop(other) for _ in overlap][::-1]
        paired = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in zip(ascending, descending)
        ]
        for bin_entry in other + paired:
            heapq.heappush(merged, bin_entry)
        max_load = max(max_load, other_max_load, *(load for load, _ in paired))
        min_load = merged[0][0] if len(merged) == num_bins else 0
        heapq.heappush(partials, (min_load - max_load, tiebreaker, max_load, merged))
    return partials[0][-1] if partials else []


def _iter_token_groups(
    batches: Iterable[pa.RecordBatch],
    tokens_per_group: int,
    encoder: TextEncoder,
    end_id: int,
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield ids and tokens of consecutive documents, about ``tokens_per_group`` tokens at a time."""
    end_token = np.array([end_id], _ID_TYPE)
    doc_ids, tokens = [], []
    for batch in batches:
        for block in arrays.blocks(
            arrays.byte_lengths(batch["text"]), _TEXT_BLOCK_BYTES
        ):
            doc_ids.append(batch["id"][block])
            tokens += [
                np.concatenate((doc, end_token))
                for doc in encoder.encode(batch["text"][block])
            ]
            if sum(map(len, tokens)) >= tokens_per_group:
                yield pa.concat_arrays(doc_ids), tokens
                doc_ids, tokens = [], []
    if tokens:
        yield pa.concat_arrays(doc_ids), tokens


def _plan_sequences(
    lengths: Sequence[int], capacity: int, grain: int
) -> list[list[_Piece]]:
    full_sequences, tails = [], []
    for doc_idx, length in enumerate(lengths):
        tail_start = length - length % capacity
        split_point = length - length % capacity % grain
        full_sequences += [
            [_Piece(doc_idx, start, capacity)]
            for start in range(0, tail_start, capacity)
        ]
        tails += [
            _Piece(doc_idx, start, end - start)
            for start, end in ((tail_start, split_point), (split_point, length))
            if end > start
        ]
    bins = bin_pack([piece.length for piece in tails], capacity)
    return sorted(
        full_sequences + [[tails[item] for item in bin_items] for bin_items in bins]
    )


def _sequences_to_batch(
    doc_ids: pa.Array,
    tokens: list[np.ndarray],
    sequences: list[list[_Piece]],
    sequence_ids: Iterator[int],
) -> pa.RecordBatch:
    pieces = [piece for sequence in sequences for piece in sequence]
    doc_indices, starts, lengths = np.array(pieces).T
    piece_counts = np.array([len(sequence) for sequence in sequences])
    offsets = arrays.lengths_to_offsets(lengths)[:-1]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "token_ids": [
                tokens[doc_idx][start : start + length].astype(_ID_TYPE).tobytes()
                for doc_idx, start, length in pieces
            ],
            "doc_tokens": np.array([len(doc_tokens) for doc_tokens in tokens])[
                doc_indices
            ],
            "sequence_id": np.repeat(
                np.fromiter(sequence_ids, np.int64, len(piece_counts)), piece_counts
            ),
            "offset": offsets
            - np.repeat(
                offsets[arrays.lengths_to_offsets(piece_counts)[:-1]], piece_counts
            ),
        }
    )
