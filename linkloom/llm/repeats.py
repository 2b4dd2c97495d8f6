"""Exact substring deduplication with a depth-limited suffix array.

Suffixes are ordered by a most-significant-digit radix sort that stops after ``window`` bytes. The
groups that are still equal at that depth are exactly the repeated windows.

Shuffling every suffix would move many times the corpus size. Instead, the leading digit, which
partitions suffixes across tasks, is a window's *anchor*: the minimum hash of its fixed-length
substrings (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, and adjacent
windows usually share an anchor, so they are shuffled together as one *segment* of bytes. As in any
radix sort, a singleton bucket needs no more work, so most segments are never shuffled. All further
digits are the bytes themselves: a hash collision costs time, but cannot change the result.

An oversized bucket is split into parts that are sorted separately. Each part finds its own repeats
and forwards one copy of each distinct window to another pass with longer, more selective anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.llm import arrays
from linkloom.llm.frames import (
    ROW_KEY_BYTES,
    join_lookup,
    map_texts,
    row_key,
    plan_key_split,
    materialize_and_free_shuffle,
)
from linkloom.plans.lineage import Snapshot, union_snapshots

WINDOW_BYTES = 400
BUCKET_BYTES = 256 * 1024
WINDOWS_PER_PIECE = 32 * 1024

_HASH_BLOCK_BYTES = 128 * 1024
_SORT_BLOCK_BYTES = 512 * 1024
_FIRST_DIGIT_BYTES, _DIGIT_BYTES = 8, 56
_HASH_BASE = 0x9E3779B97F4A7C15
_TOKEN_BYTES = 3

_LOCATION_SCHEMA = "doc struct<id_hash: long, text_hash: long>, start long"
_SEGMENTS_SCHEMA = (
    f"{_LOCATION_SCHEMA}, skip int, bytes int, anchor long, recurs boolean"
)
_MATCHES_SCHEMA = f"{_LOCATION_SCHEMA}, end long, data binary"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    window_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Text is treated as UTF-8. All occurrences are removed, including the first and any that overlap
    within a document. Adds ``removed_spans``, the maximal removed byte ranges (end-exclusive), and
    ``kept_bytes``, which is binary because a span boundary may split a character.

    A passage of many short words can still be shorter than the window. If ``window_words`` is set,
    the same sort also runs over words, and ``repeated_words`` reports the matches as word offsets
    without removing them. Words are split on ASCII whitespace and compared by 24-bit hashes, so
    about one match in several million is one word too long.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. Time per document
    is linear in its length, regardless of span count. Each row is a separate document regardless of
    its id, so duplicate rows count as repeated text. Empty input produces empty output.
    """
    if (
        window < 1
        or bucket_bytes < 4 * window
        or (window_words is not None and window_words < 1)
    ):
        raise ValueError(
            "windows must be positive, and bucket_bytes must hold four of them"
        )
    key = row_key(id_col, text_col)
    text_bytes = coalesce(col(text_col).cast("binary"), lit(b""))
    snapshots = [
        _find_repeated_spans(docs.select(key, text_bytes), window, bucket_bytes)
    ]
    spans = snapshots[0].df.toDF("doc", "removed_spans")
    if window_words is not None:
        tokens = docs.select(
            key, map_texts(_hash_words, text_col, "binary", _SORT_BLOCK_BYTES)
        )
        token_window = _TOKEN_BYTES * window_words
        snapshots.append(
            _find_repeated_spans(
                tokens, token_window, bucket_bytes // window * token_window
            )
        )
        word_spans_sql = f"""transform(spans, span -> struct(
            (span.start + {_TOKEN_BYTES - 1}) DIV {_TOKEN_BYTES} AS start,
            span.end DIV {_TOKEN_BYTES} AS end)) AS repeated_words"""
        spans = spans.join(
            snapshots[1].df.selectExpr("doc", word_spans_sql), "doc", "full"
        )
    lookup_bytes = ROW_KEY_BYTES * sum(
        snapshot.rows + snapshot.metrics["spans"] for snapshot in snapshots
    )
    with_spans = join_lookup(docs, key, spans, lookup_bytes).withColumns(
        {name: coalesce(name, array()) for name in spans.columns[1:]}
    )
    bytes_to_clean = when(size("removed_spans") > 0, text_bytes)
    cleaned_bytes = arrow_udf(_remove_spans, "binary")(bytes_to_clean, "removed_spans")
    return with_spans.withColumn("kept_bytes", coalesce(cleaned_bytes, text_bytes))


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> Snapshot:
    runs = _find_repeated_runs(texts.toDF("doc", "data"), window, bucket_bytes)
    ranges = runs.df.where("end IS NOT NULL").drop("data")
    spans = materialize_and_free_shuffle(_merged(ranges), spans=total(size("spans")))
    runs.discard()
    return spans


def _hash_words(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its word hashes."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
    padding_bits = 8 * np.maximum(8 - (np.repeat(lengths, n_chunks) - chunk_offsets), 0)
    mixed = uint64_view[
        np.repeat(starts, n_chunks) + chunk_offsets
    ] << padding_bits.view(np.uint64)
    mixed += (chunk_offsets + padding_bits).view(np.uint64)
    for _ in range(2):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(_HASH_BASE)
    hashes = np.add.reduceat(mixed, arrays.lengths_to_offsets(n_chunks)[:-1])
    tokens = hashes.view(np.uint8).reshape(-1, 8)[:, -_TOKEN_BYTES:].tobytes()
    bounds = pairwise((_TOKEN_BYTES * np.searchsorted(starts, offsets)).tolist())
    return pa.array([tokens[start:end] for start, end in bounds], pa.binary())


def _find_repeated_runs(texts: DataFrame, window: int, bucket_bytes: int) -> Snapshot:
    """Return matches whose byte ranges, which may overlap, cover exactly the repeated windows."""
    starts = sequence(
        lit(0).cast("long"), length("data") - window, lit(WINDOWS_PER_PIECE)
    )
    piece = substring(
        "data", col("start").cast("int") + 1, WINDOWS_PER_PIECE + window - 1
    )
    pieces = (
        texts.where(length("data") >= window)
        .withColumn("start", explode(starts))
        .withColumn("data", piece)
    )
    anchor_lengths = chain((max(1, window // 4), window - window // 12), repeat(window))
    passes = []
    while not passes or passes[-1].metrics["unsettled"]:
        base = _HASH_BASE + 8 * len(passes)
        segment_fn = partial(
            _segment_by_anchor,
            window=window,
            anchor_bytes=next(anchor_lengths),
            base=base,
        )
        segments = materialize_and_free_shuffle(
            pieces.mapInArrow(segment_fn, _SEGMENTS_SCHEMA)
        )
        buckets = _build_candidate_buckets(segments, pieces, bucket_bytes)
        matches = buckets.mapInArrow(
            partial(_sort_buckets, window=window), _MATCHES_SCHEMA
        )
        passes.append(materialize_and_free_shuffle(matches, unsettled=count("data")))
        segments.discard()
        pieces = passes[-1].df.where("data IS NOT NULL").drop("end")
    return union_snapshots(passes)


def _build_candidate_buckets(
    segments: Snapshot, pieces: DataFrame, bucket_bytes: int
) -> DataFrame:
    """Return the bytes of segments with a repeated anchor, partitioned and sorted by ``bucket``."""
    anchor_stats = segments.df.groupBy("anchor").agg(
        count("*").alias("left_rows"),
        bool_or("recurs").alias("recurs"),
        ceil(F.sum("bytes") / bucket_bytes).alias("parts"),
    )
    repeated_anchors = materialize_and_free_shuffle(
        anchor_stats.where("left_rows > 1 OR recurs"), peak=max_or_zero("left_rows")
    )
    candidates = (
        plan_key_split(repeated_anchors, ["anchor"], segments.rows)
        .join(segments.df, repeated_anchors.df.select("anchor", "parts"), "inner")
        .groupBy("doc", "start")
        .agg(collect_set(struct("skip", "bytes", "anchor", "parts")).alias("wanted"))
    )
    return (
        pieces.join(candidates.hint("shuffle_hash"), ["doc", "start"])
        .select("doc", "start", "data", inline("wanted"))
        .selectExpr(
            "doc",
            "start + skip AS start",
            "substring(data, skip + 1, bytes) AS data",
            "xxhash64(anchor, pmod(xxhash64(doc, start + skip, anchor), parts)) AS bucket",
            "parts > 1 AS divided",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into maximal ``spans``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span_no", count_if("opens").over(doc_window))
        .groupBy("doc", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove ``spans``, which must be in ascending order, from each non-null text."""

    def clean_text(text: bytes, text_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(pos for span in text_spans for pos in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = zip((text.as_py() for text in texts), spans.to_pylist())
    return pa.array(
        [text and clean_text(text, text_spans) for text, text_spans in pairs],
        pa.binary(),
    )


def _segment_by_anchor(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int, base: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, a run of consecutive windows with the same anchor.

    A window can repeat within a segment only if the anchor ``recurs`` at multiple positions in it.
    """
    max_block_bytes = _HASH_BLOCK_BYTES + WINDOWS_PER_PIECE + window
    powers = np.cumprod(np.full(max_block_bytes, base, np.uint64))
    inverses = np.cumprod(
        np.full(max_block_bytes, pow(base, -1, 2**64), np.uint64)
    ) * np.uint64(base)
    hashes_per_window = window - anchor_bytes + 1
    for batch in batches:
        for block in arrays.blocks(
            arrays.byte_lengths(batch["data"]), _HASH_BLOCK_BYTES
        ):
            data, offsets = arrays.flatten_bytes(batch["data"][block])
            prefix_sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
            hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
            hashes *= inverses[: len(hashes)]
            anchors = _sliding_minimum(hashes, hashes_per_window)

            ends = offsets[1:] - window + 1
            run_starts = np.flatnonzero(arrays.run_start_mask(anchors))
            bounds = np.union1d(run_starts, np.concatenate((offsets[:-1], ends)))
            piece_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
            in_piece = bounds[:-1] < ends[piece_idx]
            first = bounds[:-1][in_piece]
            last = bounds[1:][in_piece] - 1
            piece_idx = piece_idx[in_piece]

            window_hashes = sliding_window_view(hashes, hashes_per_window)
            yield pa.record_batch(
                {
                    "doc": batch["doc"][block].take(piece_idx),
                    "start": batch["start"][block].take(piece_idx),
                    "skip": (first - offsets[piece_idx]).astype(np.int32),
                    "bytes": (last - first + window).astype(np.int32),
                    "anchor": anchors[first].view(np.int64),
                    "recurs": first + window_hashes[first].argmin(1)
                    != last + window_hashes[last].argmin(1),
                }
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        bucket_starts = np.flatnonzero(
            arrays.run_start_mask(batch["bucket"].to_numpy())
        )
        bucket_sizes = np.add.reduceat(
            arrays.byte_lengths(batch["data"]), bucket_starts
        )
        bounds = [*bucket_starts.tolist(), len(batch)]
        for block in arrays.blocks(bucket_sizes, _SORT_BLOCK_BYTES):
            yield from _find_matches(
                batch[bounds[block.start] : bounds[block.stop]], window
            )


def _find_matches(block: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges in a block of buckets, then any ``data`` needing another pass."""
    encoded = block["data"].dictionary_encode()
    data, offsets = arrays.flatten_bytes(encoded.dictionary)
    _, first_row, counts = np.unique(
        encoded.indices.to_numpy(), return_index=True, return_counts=True
    )
    bucket = np.cumsum(arrays.run_start_mask(block["bucket"].to_numpy()[first_row]))
    is_split = block["divided"].to_numpy(zero_copy_only=False)[first_row]
    n_windows = np.diff(offsets) - window + 1

    def get_window_starts(mask: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(offsets[:-1][mask], n_windows[mask])

    needs_sort = (counts == 1) | is_split | (np.bincount(bucket)[bucket] > 1)
    leading_digits = np.repeat(bucket[needs_sort], n_windows[needs_sort])
    duplicate_starts, is_first = find_duplicate_windows(
        data, get_window_starts(needs_sort), leading_digits, window
    )

    is_repeated = np.zeros(len(data), bool)
    is_repeated[duplicate_starts] = is_repeated[get_window_starts(counts > 1)] = True
    segment_idx, run_offsets, run_lengths = _marked_runs(is_repeated, offsets, window)
    runs = arrays.group_into_lists(
        segment_idx, len(first_row), pa.array(np.arange(len(segment_idx)))
    )
    runs = runs.take(encoded.indices)
    row_idx = runs.value_parent_indices().to_numpy()
    run_idx = runs.flatten().to_numpy()
    start = block["start"].to_numpy()[row_idx] + run_offsets[run_idx]
    columns = [
        block["doc"].take(row_idx),
        start,
        start + run_lengths[run_idx],
        pa.nulls(len(run_idx), pa.binary()),
    ]
    yield pa.record_batch(columns, names=["doc", "start", "end", "data"])

    is_pending = np.zeros(len(data), bool)
    is_pending[get_window_starts(is_split)] = True
    is_pending[duplicate_starts[~is_first]] = False
    segment_idx, run_offsets, run_lengths = _marked_runs(is_pending, offsets, window)
    if len(segment_idx):
        start = block["start"].to_numpy()[first_row[segment_idx]] + run_offsets
        pending_data = [
            data[pos : pos + n].tobytes()
            for pos, n in zip(offsets[segment_idx] + run_offsets, run_lengths)
        ]
        null_ends = pa.nulls(len(segment_idx), pa.int64())
        columns = [
            block["doc"].take(first_row[segment_idx]),
            start,
            null_ends,
            pa.array(pending_data),
        ]
        yield pa.record_batch(columns, names=["doc", "start", "end", "data"])


def _marked_runs(
    mask: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, relative offset and byte length of each run of marked windows."""
    is_run_start = arrays.run_start_mask(mask)
    is_run_start[offsets[:-1]] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(mask))
    is_marked = mask[bounds[:-1]]
    run_starts = bounds[:-1][is_marked]
    segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        segment_idx,
        run_starts - offsets[segment_idx],
        np.diff(bounds)[is_marked] + window - 1,
    )


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, leading_digits: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``starts``, grouped by leading digit, to a depth of ``window``.

    Each pass sorts the groups whose members differ in the next digit, then drops singleton groups.
    Returns the start offsets of the duplicate windows and a mask marking the first in each group.
    """
    is_first = arrays.run_start_mask(leading_digits)
    depth = 0
    while depth < window and len(starts):
        width = min(_DIGIT_BYTES if depth else _FIRST_DIGIT_BYTES, window - depth)
        digit_view = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
        digits = digit_view[starts + depth]
        group = np.cumsum(is_first)
        needs_sort = np.zeros(group[-1] + 1, bool)
        needs_sort[group[arrays.run_start_mask(digits) & ~is_first]] = True
        to_sort = np.flatnonzero(needs_sort[group])

        keys = np.empty(len(to_sort), [("group", ">u4"), ("digit", digits.dtype)])
        keys["group"], keys["digit"] = group[to_sort], digits[to_sort]
        keys = keys.view(f"S{keys.itemsize}")
        order = np.argsort(keys, kind="stable")
        starts[to_sort], is_first[to_sort] = starts[
            to_sort[order]
        ], arrays.run_start_mask(keys[order])

        has_duplicate = ~(is_first & np.append(is_first[1:], True))
        starts = starts[has_duplicate]
        is_first = is_first[has_duplicate]
        depth += width
    return starts, is_first
