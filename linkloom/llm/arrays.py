"""Arrow and NumPy helpers for processing a task's rows in blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCAN_CHUNK = 500


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets (see ``lengths_to_offsets``) of non-null values."""
    binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(owners: np.ndarray, count: int, values: pa.Array) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by parent index. ``owners`` must be ascending."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each exceeding ``limit`` by less than the size of its last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def split_into_segments(
    texts: pa.Array, boundary: re.Pattern, min_chars: int
) -> pa.ListArray:
    """Split non-null texts before the next ``boundary`` after every ``min_chars`` code points."""

    def split_text(text: str) -> list[str]:
        starts = [0]
        while match := boundary.search(text, starts[-1] + min_chars):
            starts.append(match.start())
        return [text[start:end] for start, end in pairwise([*starts, len(text)])]

    if byte_lengths(texts).max(initial=0) <= min_chars:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32), texts
        )
    return pa.array(map(split_text, texts.to_pylist()), pa.list_(texts.type))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans multiple batches."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_key_start = int(
            np.flatnonzero(run_start_mask(combined[key].to_numpy()))[-1]
        )
        if last_key_start:
            yield combined[:last_key_start]
        pending = combined[last_key_start:]
    if pending is not None:
        yield pending


def scan(
    step_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the state after each column of ``values``, grouped into sequences by ``lengths``.

    Every sequence has initial state ``start``. ``step_fn`` maps state and value columns to the next
    states, which must not be NaN. Long sequences are split into chunks processed in lockstep.
    A chunk is recomputed whenever the previous chunk's final state changes, so the result is exact,
    and a recurrence that converges from any initial state needs two passes (Maleki et al., 2014).
    """
    chunk_counts = -(-lengths // SCAN_CHUNK)
    relative_starts = SCAN_CHUNK * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    chunk_starts = (
        np.repeat(lengths_to_offsets(lengths)[:-1], chunk_counts) + relative_starts
    )
    sizes = np.diff(chunk_starts, append=values.shape[1])
    dependent_chunks = np.flatnonzero(relative_starts)
    initial_states = np.tile(start[:, None], len(chunk_starts))
    states = np.empty((len(start), values.shape[1]), start.dtype)
    stale = np.arange(len(chunk_starts))
    while len(stale):
        stale = stale[np.argsort(-sizes[stale], kind="stable")]
        state = initial_states[:, stale]
        columns = chunk_starts[stale] - 1
        for num_active in len(stale) - np.cumsum(np.bincount(sizes[stale]))[:-1]:
            columns = columns[:num_active] + 1
            states[:, columns] = state = step_fn(
                state[:, :num_active], values.take(columns, axis=1)
            )
        carry_states = states[:, chunk_starts[dependent_chunks] - 1]
        stale = dependent_chunks[
            (carry_states != initial_states[:, dependent_chunks]).any(axis=0)
        ]
        initial_states[:, dependent_chunks] = carry_states
    return states


class PackedSequences:
    """Time-major layout for vectorizing a recurrence across variable-length sequences.

    ``values[order]`` holds the first elements of all sequences, longest sequence first, then their
    second elements, and so on. Each entry in ``steps`` is a pair of slices into that layout:
    elements at one time step and their successors at the next.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        sequence_ids = longest_first[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.order = lengths_to_offsets(lengths)[sequence_ids] + np.repeat(
            np.arange(len(batch_sizes)), batch_sizes
        )
        starts = lengths_to_offsets(batch_sizes).tolist()
        self.steps = [
            (slice(start, start + size), slice(next_start, next_start + size))
            for start, next_start, size in zip(
                starts, starts[1:], batch_sizes[1:].tolist()
            )
        ]

    def restored(self, values: np.ndarray) -> np.ndarray:
        """Unpack time-major ``values`` into the original sequence order."""
        unpacked = np.empty_like(values)
        unpacked[self.order] = values
        return unpacked
