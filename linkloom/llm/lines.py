"""Deduplication of lines shared by many documents, such as licences, menus and cookie notices.

Each line that meets the minimum length becomes one small row: a 128-bit hash, its document and its
position. These rows are range-partitioned and sorted by hash, document and position, so a task
scans each line's first occurrence followed by all its duplicates. The result is a run-length
encoded bitmap of the lines to keep, computed without shuffling any text.

The partition key includes the document, which avoids skew by spreading a very common line over
many tasks. A task cannot resolve its first and last line on its own, because their occurrences may
continue in an adjacent partition. It defers their leading documents to a second pass, whose size
depends only on the number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from linkloom.functions.aggregates import total
from linkloom.llm import arrays
from linkloom.llm.frames import (
    ROW_KEY_BYTES,
    join_lookup,
    map_texts,
    row_key,
    materialize_and_free_shuffle,
)
from linkloom.plans.lineage import Snapshot

_WHITE_SPACE = " \t\n\v\f\r"
_HASHED_LINES_TYPE = "array<struct<high: long, low: long, position: int>>"


@dataclass(frozen=True)
class LineRule:
    """Line deduplication settings. Comparison trims ASCII whitespace and lowercases A-Z.

    A line of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents
    is kept in only one: the one with the largest id, or the smallest if ``keep_largest_id`` is
    false. With ``keep_once``, only its first occurrence in that document is kept.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_largest_id: bool = True
    keep_once: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("min_documents must be positive")


def with_keep_runs(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``keep_runs``: alternating run lengths of kept and dropped lines, starting with kept.

    All lines after the last run are kept, so a document with no dropped lines has no runs. Texts of
    any length are split on line feeds, and a null or empty text counts as one empty line.

    A document is identified by its id and text. Duplicate rows count once and get the same result.
    Texts that share an id are ordered by hash, and a document with a null id keeps a common line
    only if no other id contains it. Other columns pass through, and empty input gives empty output.
    """
    bitmaps = _compute_keep_runs(docs, rule, id_col, text_col)
    estimated_bytes = 2 * ROW_KEY_BYTES * bitmaps.rows + 4 * bitmaps.metrics["runs"]
    joined_df = join_lookup(
        docs, row_key(id_col, text_col), bitmaps.df, estimated_bytes
    )
    return joined_df.withColumn("keep_runs", coalesce("keep_runs", array()))


def drop_common_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the lines flagged by ``with_keep_runs``, and add ``n_lines`` and ``n_dropped``.

    ``n_lines`` is the original line count. A null text stays null, and a text whose lines are all
    dropped becomes empty.
    """
    text, runs = col(text_col), col("keep_runs")
    lines = split(text, "\n")
    dropped_runs = F.filter(runs, lambda _, i: i % 2 == 1)
    return with_keep_runs(docs, rule, id_col, text_col).withColumns(
        {
            "n_lines": when(text.isNull(), 1).otherwise(size(lines)).cast("long"),
            "n_dropped": aggregate(
                dropped_runs, lit(0), lambda acc, run: acc + run
            ).cast("long"),
            text_col: when(size(runs) == 0, text).otherwise(
                _apply_keep_runs(lines, runs)
            ),
        }
    )


def _apply_keep_runs(lines: Column, runs: Column) -> Column:
    drop_mask = flatten(transform(runs, lambda run, i: array_repeat(i % 2 == 1, run)))
    kept_lines = zip_with(
        lines, drop_mask, lambda line, dropped: when(dropped, None).otherwise(line)
    )
    return array_join(kept_lines, "\n")


def _compute_keep_runs(
    docs: DataFrame, rule: LineRule, id_col: str, text_col: str
) -> Snapshot:
    """Return the ``doc`` join key and ``keep_runs`` for each document with dropped lines."""
    line_hashes = map_texts(
        partial(_hash_lines, min_chars=rule.min_chars), text_col, _HASHED_LINES_TYPE
    )
    hashed_df = docs.select(id_col, row_key(id_col, text_col), line_hashes).toDF(
        "id", "doc", "lines"
    )
    occurrences = materialize_and_free_shuffle(
        hashed_df.select("id", "doc", inline("lines"))
    )

    id_order = desc_nulls_last("id") if rule.keep_largest_id else asc_nulls_last("id")
    range_keys = ["high", "low", id_order, "doc"]
    output_schema = occurrences.df.withColumn(
        "dropped", lit(None).cast("boolean")
    ).schema

    def scan_partitions(partitioned_df: DataFrame, open_ends: bool) -> DataFrame:
        scan_fn = partial(_scan_occurrences, rule=rule, open_ends=open_ends)
        sorted_df = partitioned_df.sortWithinPartitions(*range_keys, "position")
        return sorted_df.mapInArrow(scan_fn, output_schema)

    first_pass = materialize_and_free_shuffle(
        scan_partitions(occurrences.df.repartitionByRange(*range_keys), open_ends=True)
    )
    occurrences.discard()
    unresolved_df = first_pass.df.where("NOT dropped").drop("dropped")
    second_pass_df = scan_partitions(
        unresolved_df.repartition("high", "low"), open_ends=False
    )
    dropped_df = first_pass.df.where("dropped").unionByName(second_pass_df)
    positions_df = dropped_df.groupBy("doc").agg(
        sort_array(collect_list("position")).alias("gone")
    )
    bitmaps = materialize_and_free_shuffle(
        _run_length_encode(positions_df), runs=total(size("keep_runs"))
    )
    first_pass.discard()
    return bitmaps


def _run_length_encode(positions_df: DataFrame) -> DataFrame:
    starts_sql = "filter(gone, (at, n) -> n = 0 OR gone[n - 1] < at - 1)"
    ends_sql = "filter(gone, (at, n) -> n = size(gone) - 1 OR gone[n + 1] > at + 1)"
    boundaries_sql = f"sort_array(concat({starts_sql}, transform({ends_sql}, at -> at + 1))) AS flips"
    lengths_sql = (
        "transform(flips, (at, n) -> at - coalesce(get(flips, n - 1), 0)) AS keep_runs"
    )
    return positions_df.selectExpr("doc", boundaries_sql).selectExpr("doc", lengths_sql)


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.flatten(), _WHITE_SPACE)
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    text_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(eligible_indices).cast(pa.binary()).to_pylist(),
        )
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    positions = (eligible_indices - lines.offsets.to_numpy()[text_indices]).astype(
        np.int32
    )
    line_hashes = arrays.make_struct_array(high=high, low=low, position=positions)
    return arrays.group_into_lists(text_indices, len(texts), line_hashes)


def _scan_occurrences(
    batches: Iterable[pa.RecordBatch], rule: LineRule, open_ends: bool
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences and yield those to drop, flagged as ``dropped``.

    With ``open_ends``, unresolved occurrences at the partition boundaries are also yielded, with
    ``dropped`` set to false. Only a line's first ``min_documents`` documents can be unresolved, so
    no more than these are buffered between batches.
    """
    buffered, first_hash = None, None
    for batch in filter(len, batches):
        batch = batch if buffered is None else pa.concat_batches([buffered, batch])
        high = batch["high"].to_numpy()
        low = batch["low"].to_numpy()
        first_hash = first_hash or (high[0], low[0])
        is_leading, should_drop = _classify_occurrences(batch, rule)
        should_buffer = is_leading & (high == high[-1]) & (low == low[-1])
        is_unresolved = (
            is_leading
            & ~should_buffer
            & (high == first_hash[0])
            & (low == first_hash[1])
            & open_ends
        )
        yield _marked(
            batch.filter(should_drop & ~should_buffer & ~is_unresolved), dropped=True
        )
        yield _marked(batch.filter(is_unresolved), dropped=False)
        buffered = batch.filter(should_buffer)
    if buffered is not None and open_ends:
        yield _marked(buffered, dropped=False)
    elif buffered is not None:
        yield _marked(
            buffered.filter(_classify_occurrences(buffered, rule)[1]), dropped=True
        )


def _classify_occurrences(
    batch: pa.RecordBatch, rule: LineRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: rows in each line's first ``min_documents`` documents, and rows to drop."""

    def detect_changes(columns: Iterable[pa.Array]) -> np.ndarray:
        return np.logical_or.reduce(
            [arrays.run_start_mask(column.to_numpy()) for column in columns]
        )

    is_new_line = detect_changes([batch["high"], batch["low"]])
    is_new_doc = is_new_line | detect_changes(batch["doc"].flatten())
    line_idx = np.cumsum(is_new_line) - 1
    doc_idx = np.cumsum(is_new_doc)
    doc_rank = doc_idx - doc_idx[is_new_line][line_idx]
    is_common = np.bincount(line_idx, is_new_doc)[line_idx] >= rule.min_documents
    return doc_rank < rule.min_documents, is_common & (
        ~is_new_line if rule.keep_once else doc_rank > 0
    )


def _marked(batch: pa.RecordBatch, dropped: bool) -> pa.RecordBatch:
    return batch.append_column("dropped", pa.repeat(dropped, len(batch)))
