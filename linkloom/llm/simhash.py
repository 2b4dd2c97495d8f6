"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits and are split into ``d // 2 + 1`` segments, one
segment differs in at most one bit (Zhang et al., 2013). Each distinct segment value is indexed
once per bit, with that bit as a wildcard. A variant then matches at most two values, so the
equi-join on variants has no hot key. Fingerprints that share a value, or have either of two matched
values, form a *cell*: a candidate bucket in which Hamming distances are verified and only a
spanning forest is kept.

Cell assignment for a very common value is spread across several tasks. A cell that is too large to
verify at once is re-indexed on the bits outside its segment.

In a dense cluster of near-duplicates, one fingerprint belongs to many cells. Each task therefore
merges the forests of its cells, and the per-task forests are merged again by fingerprint, which
leaves about one edge per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from linkloom.functions.aggregates import max_or_zero
from linkloom.llm import arrays
from linkloom.llm.frames import (
    ROW_KEY_BYTES,
    join_lookup,
    map_texts,
    row_key,
    unique_column_name,
    materialize_and_free_shuffle,
)
from linkloom.operators.components import weak_components
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import Snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 256
HASH_SEED = 42

_BITS = 64
_SHINGLES_PER_STEP = 65_536
_FOREST_LINKS = 500_000
_LINKS = "src long, dst long"


def fingerprint(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. A text with too few words is treated
    as one shingle. Null texts and texts without words have the fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        digests = [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return map_texts(hash_batch, text_col, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning only each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words share the
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null id
    are matched too, but never supply the ``component_id``. Empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_col, text_col)
    representatives = _select_representatives(fingerprints, max_distance)
    component_ids = representatives.df.selectExpr(
        "fingerprint", "leader.id AS component_id"
    )
    with_components = join_lookup(
        fingerprints,
        col("fingerprint"),
        component_ids,
        ROW_KEY_BYTES * representatives.rows,
    )
    return with_components.select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns.

    A row with the smallest id is kept. A null id is chosen only if every id in the group is null.
    """
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words, id_col, text_col), max_distance
    )
    has_duplicates_col = unique_column_name(docs, "repeated")
    keys_to_keep = representatives.df.where("leads").select(
        "leader.key", col("repeated").alias(has_duplicates_col)
    )
    result = join_lookup(
        docs,
        row_key(id_col, text_col),
        keys_to_keep,
        ROW_KEY_BYTES * representatives.rows,
        "inner",
    )
    if representatives.metrics["repeated"]:
        deduplicated = result.where(col(has_duplicates_col)).dropDuplicates(
            [id_col, text_col]
        )
        result = result.where(~col(has_duplicates_col)).union(deduplicated)
    return result.drop(has_duplicates_col)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``src``, ``dst`` edges that span the near-duplicate graph of distinct fingerprints.

    They give the same connected components as all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    num_segments = max_distance // 2 + 1
    entries = fingerprints.selectExpr(
        "0L AS cell", "fingerprint", "fingerprint AS rest"
    )
    width, final_cells = _BITS, []
    while True:
        members = _split_cells(entries, width, num_segments)
        width -= width // num_segments
        # With too few bits left to split, a cell cannot hold many distinct fingerprints anyway.
        is_oversized = (col("size") > cell_size) & lit(width >= 2 * num_segments)
        snapshot = materialize_and_free_shuffle(members, crowded=count_if(is_oversized))
        final_cells.append(
            snapshot.df.where(~is_oversized).select("cell", "fingerprint")
        )
        if not snapshot.metrics["crowded"]:
            break
        entries = snapshot.df.where(is_oversized)
    cells = (
        reduce(DataFrame.union, final_cells)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    forests = cells.mapInArrow(
        lambda batches: _merged(_verify_candidates(batches, max_distance)), _LINKS
    )
    return forests.repartition("src").mapInArrow(_merged, _LINKS)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    columns = [
        col(id_col),
        row_key(id_col, text_col),
        fingerprint(text_col, shingle_words),
    ]
    return materialize_and_free_shuffle(
        docs.select(*columns).toDF("id", "key", "fingerprint")
    ).df


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> Snapshot:
    """Map each fingerprint to its group's representative row, and flag that row's own fingerprint."""
    row = struct(isnull("id").alias("unnamed"), "id", "key", "copies")
    first_rows = materialize_and_free_shuffle(
        fingerprints.groupBy("fingerprint", "id", "key")
        .agg(count("*").alias("copies"))
        .groupBy("fingerprint")
        .agg(F.min(row).alias("first"))
    ).df
    components = weak_components(find_spanning_edges(first_rows, max_distance))
    # Avoid a broadcast join: in memory, these rows take several times their stored size.
    first_rows = first_rows.hint("merge")
    connected = materialize_and_free_shuffle(
        first_rows.join(
            components.withColumnRenamed("id", "fingerprint"), "fingerprint"
        )
    ).df
    per_component = connected.groupBy("component_id").agg(F.min("first").alias("best"))
    best_rows = materialize_and_free_shuffle(
        per_component, id_bytes=max_or_zero(octet_length(col("best.id").cast("string")))
    )
    max_value_bytes = 2 * ROW_KEY_BYTES + best_rows.metrics["id_bytes"]
    assignments = lookup_join(
        connected,
        best_rows.df,
        "component_id",
        best_rows.rows,
        widest_value=max_value_bytes,
    )
    assignments = assignments.select("fingerprint", "best")
    representatives = first_rows.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(best, first) AS leader",
        "coalesce(best, first).key = first.key AS leads",
        "first.copies > 1 AS repeated",
    )
    return materialize_and_free_shuffle(representatives, repeated=count_if("repeated"))


def _split_cells(entries: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Split each cell on the lowest ``width`` bits of ``rest``, dropping singleton cells."""
    bounds = [width * i // num_segments for i in range(num_segments + 1)]
    segment_structs = [
        struct(
            xxhash64("cell", lit(low)).alias("segment"),
            lit(high - low).alias("bits"),
            _bits(low, high).alias("value"),
            _bits(0, low).bitwiseOR(shiftleft(_bits(high, width), low)).alias("rest"),
        )
        for low, high in pairwise(bounds)
    ]
    segments = entries.select("fingerprint", inline(array(*segment_structs)))
    value_counts = segments.groupBy("segment", "bits", "value").agg(
        count("*").alias("size")
    )
    variants = value_counts.selectExpr(
        "*", "explode(sequence(0, bits - 1)) AS wildcard"
    ).selectExpr(
        "segment",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "bit_get(value, wildcard) = 1 AS is_set",
        "size",
    )
    # Spark's size estimate ignores that each value has many variants, and would broadcast them.
    with_bit_set = (
        variants.where("is_set").withColumnRenamed("size", "other_size").hint("merge")
    )
    matches = variants.where("NOT is_set").join(
        with_bit_set, ["variant", "segment", "wildcard"]
    )
    near_match_cells = matches.selectExpr(
        "segment",
        "explode(array(variant, variant | shiftleft(1L, wildcard))) AS value",
        "xxhash64(segment, variant, wildcard) AS cell",
        "size + other_size AS size",
    )
    exact_match_cells = value_counts.where("size > 1").selectExpr(
        "segment", "value", "xxhash64(segment, value) AS cell", "size"
    )
    cells = materialize_and_free_shuffle(near_match_cells.union(exact_match_cells))
    members = lookup_join(segments, cells.df, ["value", "segment"], cells.rows)
    return members.select("cell", "size", "fingerprint", "rest")


def _bits(low: int, high: int) -> Column:
    mask = -1 if high - low == _BITS else (1 << (high - low)) - 1
    return shiftrightunsigned("rest", low).bitwiseAND(lit(mask).cast("long"))


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each cell and link each match to its component's root."""
    for batch in arrays.rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        cell_end = np.searchsorted(cells, cells, "right")
        rows, offset = np.arange(len(cells)), 1
        while len(rows := rows[rows + offset < cell_end[rows]]):
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matched_rows = rows[distances <= max_distance]
            roots = _union_components(
                roots, node_indices[matched_rows], node_indices[matched_rows + offset]
            )
            offset += 1
        yield _edges_to_roots(nodes, roots)


def _merged(forests: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge spanning forests into one, or into several if needed to bound memory use."""

    def merge(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        merged = _edges_to_roots(
            nodes,
            _union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1)),
        )
        return merged.cast(batches[0].schema)

    buffer, num_edges = [], 0
    for forest in filter(len, forests):
        buffer = [*buffer, forest]
        num_edges = num_edges + len(forest)
        if num_edges > 2 * _FOREST_LINKS:
            buffer = [merge(buffer)]
            if len(buffer[0]) > _FOREST_LINKS:
                yield buffer.pop()
            num_edges = sum(map(len, buffer))
    if buffer:
        yield merge(buffer)


def _edges_to_roots(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find on the ``left``, ``right`` node pairs and return each node's root."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
