"""Count transducers: weighted acyclic automata that map phrases to their frequencies.

A *symbol* is a word with one trailing space, and a *phrase* is a concatenation of symbols. No symbol
is a prefix of another, so sorting phrases by bytes or by symbols gives the same order.

A transducer is built incrementally from sorted phrases: each phrase reuses the path of its common
prefix with the previous one and adds arcs only for the rest (Daciuk et al., 2000). Common suffixes
are not merged, since that would couple all parts of the transducer. Instead, arcs are stored in
depth-first order, so each prefix range is a contiguous slice that can be shuffled independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm import arrays

SPACE = ord(" ")
MAX_DEPTH = 127
SLICE_COLUMNS = "symbols binary, shapes binary, weights binary"


@dataclass(frozen=True)
class Phrases:
    """Weighted phrases, one per column of ``labels``, which are indices into ``symbols``.

    Symbols are sorted in ascending order. The first is empty and is used to pad shorter phrases.
    """

    symbols: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def parse(cls, phrases: pa.Array, weights: np.ndarray) -> Phrases:
        data, offsets = arrays.flatten_bytes(phrases)
        symbols, labels = encode_symbols(data)
        lengths = np.diff(np.searchsorted(np.flatnonzero(data == SPACE), offsets))
        padded_labels = np.zeros((len(phrases), lengths.max(initial=1)), np.int32)
        padded_labels[np.arange(padded_labels.shape[1]) < lengths[:, None]] = labels
        return cls(symbols, padded_labels.T, weights)

    def spelled(self, columns: np.ndarray | slice = slice(None)) -> pa.Array:
        parts = (self.symbols.take(row[columns]) for row in self.labels)
        return pc.binary_join_element_wise(*parts, self.symbols[0])

    def sorted(self) -> Phrases:
        """Return the distinct phrases in ascending order, summing the weights of duplicates."""
        label_bits = len(self.symbols).bit_length()
        keys = np.zeros(len(self.weights), np.int64)
        used_bits = 0
        for row in self.labels:
            if used_bits + label_bits > 63:
                keys, used_bits = (
                    np.unique(keys, return_inverse=True)[1],
                    len(keys).bit_length(),
                )
            keys = keys << label_bits | row
            used_bits = used_bits + label_bits
        order = np.argsort(keys)
        group_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        weights = np.add.reduceat(self.weights[order], group_starts)
        return Phrases(
            self.symbols, self.labels.take(order[group_starts], axis=1), weights
        )


@dataclass(frozen=True)
class Transducer:
    """A count transducer stored as arcs in depth-first order.

    An arc's source state is the target of the closest preceding arc one level up. Each state is
    identified by the index of its incoming arc. ``finals`` lists the states in which a phrase ends,
    and ``weights`` holds their outputs.
    """

    symbols: pa.Array
    labels: np.ndarray
    depths: np.ndarray
    finals: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, phrases: Phrases, slice_starts: np.ndarray | None = None
    ) -> Transducer:
        """Build from ``Phrases.sorted`` output. Phrases at ``slice_starts`` start new root paths."""
        is_new_arc = np.empty(phrases.labels.shape[::-1], bool)
        has_diverged = np.zeros(len(is_new_arc), bool)
        if slice_starts is not None:
            has_diverged[slice_starts] = True
        for depth, row in enumerate(phrases.labels):
            has_diverged |= arrays.run_start_mask(row)
            is_new_arc[:, depth] = has_diverged & (row > 0)
        phrase_indices, depths = np.nonzero(is_new_arc)
        finals = np.flatnonzero(np.diff(phrase_indices, append=len(is_new_arc)))
        labels = phrases.labels[depths, phrase_indices]
        return cls(
            phrases.symbols, labels, depths.astype(np.uint8), finals, phrases.weights
        )

    @classmethod
    def union(cls, slices: pa.Table) -> Transducer:
        """Return the deterministic union of ``slices``, summing the weights of equal phrases."""
        text, shapes, weights = (
            arrays.flatten_bytes(slices[name].combine_chunks())[0]
            for name in ("symbols", "shapes", "weights")
        )
        finals = np.flatnonzero(shapes & 1)
        combined = cls(
            *encode_symbols(text), shapes >> 1, finals, weights.view(np.int64)
        )
        return cls.build(combined.phrases(finals, combined.weights).sorted())

    def slices(self, slice_starts: np.ndarray) -> pa.RecordBatch:
        """Serialize one ``SLICE_COLUMNS`` row per slice, given the starts passed to ``build``."""
        phrase_bounds = np.append(slice_starts, len(self.finals))
        arc_bounds = np.append(0, self.finals + 1)[phrase_bounds]
        text, offsets = arrays.flatten_bytes(self.symbols.take(self.labels))
        shapes = self.depths << 1
        shapes[self.finals] |= 1
        columns = {
            "symbols": _to_binary_array(text, offsets[arc_bounds]),
            "shapes": _to_binary_array(shapes, arc_bounds),
            "weights": _to_binary_array(
                self.weights, self.weights.itemsize * phrase_bounds
            ),
        }
        return pa.record_batch(
            {name: column.cast(pa.binary()) for name, column in columns.items()}
        )

    def phrases(self, states: np.ndarray, weights: np.ndarray) -> Phrases:
        """Return the phrases that lead to ``states``, with the given ``weights``."""
        state_depths, rows = self.depths[states], []
        for depth, arcs in enumerate(self._levels()):
            ancestor_indices = np.searchsorted(arcs, states, "right") - 1
            rows.append(self.labels[arcs][ancestor_indices] * (state_depths >= depth))
        return Phrases(self.symbols, np.array(rows), weights)

    def prefix_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight of the phrases through each state, and a boundary mask.

        The mask marks the states on the path of the first or last phrase.
        """
        cumulative = np.zeros(len(self.labels) + 1, np.int64)
        cumulative[self.finals + 1] = self.weights
        np.cumsum(cumulative, out=cumulative)
        subtree_ends = np.empty(len(self.labels), np.intp)
        for depth in range(self.depths.max(), -1, -1):
            arcs = np.flatnonzero(self.depths <= depth)
            subtree_ends[arcs] = np.append(arcs[1:], len(subtree_ends))
        return cumulative[subtree_ends] - cumulative[:-1], (cumulative[:-1] == 0) | (
            subtree_ends == len(subtree_ends)
        )

    def compose(self, other: Transducer) -> Phrases:
        """Return the phrases accepted by both transducers, with their weights multiplied.

        Both are traversed level by level; ``matched_states`` pairs states reached by the same prefix.
        """
        label_map = pc.index_in(self.symbols, other.symbols).fill_null(0).to_numpy()
        matched_states = np.full(len(self.labels), -1)
        parent_arcs = None
        for arcs, other_arcs in zip(self._levels(), other._levels()):
            keys = label_map[self.labels[arcs]]
            other_keys = other.labels[other_arcs]
            if parent_arcs:
                keys = (
                    matched_states[_find_source_states(arcs, parent_arcs[0])]
                    * len(other.symbols)
                    + keys
                )
                other_keys = (
                    _find_source_states(other_arcs, parent_arcs[1]) * len(other.symbols)
                    + other_keys
                )
            positions = np.searchsorted(other_keys[:-1], keys)
            matched_states[arcs] = np.where(
                other_keys[positions] == keys, other_arcs[positions], -1
            )
            parent_arcs = arcs, other_arcs
        outputs = np.zeros(len(other.labels) + 1, np.int64)
        outputs[other.finals] = other.weights
        products = self.weights * outputs[matched_states[self.finals]]
        return self.phrases(self.finals[products > 0], products[products > 0])

    def _levels(self) -> Iterator[np.ndarray]:
        return (
            np.flatnonzero(self.depths == depth)
            for depth in range(int(self.depths.max()) + 1)
        )


def encode_symbols(text: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``text`` as sorted distinct symbols (empty symbol first) and labels."""
    encoded = _to_binary_array(
        text, np.append(0, np.flatnonzero(text == SPACE) + 1)
    ).dictionary_encode()
    symbols = pa.concat_arrays([pa.array([b""], pa.large_binary()), encoded.dictionary])
    order = pc.array_sort_indices(symbols).to_numpy()
    labels = np.empty(len(order), np.int32)
    labels[order] = np.arange(len(order))
    return symbols.take(order), labels[1:].take(encoded.indices.to_numpy())


def _find_source_states(arcs: np.ndarray, parent_arcs: np.ndarray) -> np.ndarray:
    return parent_arcs[np.searchsorted(parent_arcs, arcs) - 1]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
