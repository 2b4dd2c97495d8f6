"""Message passing for one ``LinkMatrix`` block, in steps where only some vertices are active."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from linkloom.operators.parcels import Columns, Message, split

EDGE_KINDS = ("plain", "hub")
# Maps each direction to the edge kind traversed from its near endpoint, then the other kind.
DIRECTIONS = {"to_followees": EDGE_KINDS, "to_followers": EDGE_KINDS[::-1]}


@dataclass(frozen=True)
class Block:
    """A block's edge ``layout`` and the messages it received from the previous step (``own``)."""

    number: int
    layout: Columns
    own: Columns

    @property
    def ids(self) -> np.ndarray:
        return self.layout["id"]

    def places(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the local indices of the ``ids`` in this block, and a mask of which were found."""
        indices = np.searchsorted(self.ids[:-1], ids)
        found = self.ids[indices] == ids
        return indices[found], found

    def edges(self, kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the near vertex index and the slot of each edge of the given ``kind``."""
        empty = np.empty(0, np.int32)
        return self.layout.get(f"{kind}_near", empty), self.layout.get(
            f"{kind}_slot", empty
        )

    def pass_on(
        self, direction: str, values: np.ndarray, reducer: np.ufunc
    ) -> Iterator[Message]:
        """Send the nonzero entries of ``values`` (one row per vertex) along the distinct edges."""
        if not values.any():
            return
        (near_kind, far_kind), lanes = DIRECTIONS[direction], values.shape[1]
        near, slot = self.edges(near_kind)
        if len(near):
            slot_values = np.zeros((slot.max() + 1, lanes), values.dtype)
            _scatter_reduce(values, near, slot_values, slot, reducer)
            mask = slot_values.ravel() != 0
            offsets = self.layout[f"{near_kind}_cuts"] * lanes
            yield from self._posted(
                f"{direction}_{near_kind}", offsets, mask, slot_values.ravel()[mask]
            )
        if f"{far_kind}_far" in self.layout:
            far_values = values[self.layout[f"{far_kind}_far"]].ravel()
            mask = far_values != 0
            offsets = self.layout[f"{far_kind}_far_cuts"] * lanes
            yield from self._posted(
                f"{direction}_{far_kind}", offsets, mask, far_values[mask]
            )

    def take_in(
        self, direction: str, values: np.ndarray, reducer: np.ufunc
    ) -> np.ndarray:
        """Reduce the previous step's messages into ``values`` in place and return the array."""
        (near_kind, far_kind), lanes = DIRECTIONS[direction], values.shape[1]
        if (name := f"{direction}_{near_kind}") in self.own:
            far_idx, lane = np.divmod(
                self._origins(name, f"{near_kind}_far_cuts", lanes), lanes
            )
            vertex_idx = self.layout[f"{near_kind}_far"][far_idx].astype(np.int64)
            reducer.at(values.reshape(-1), vertex_idx * lanes + lane, self.own[name])
        if (name := f"{direction}_{far_kind}") in self.own:
            near, slot = self.edges(far_kind)
            slot_values = np.zeros((slot.max() + 1, lanes), values.dtype)
            slot_values.put(
                self._origins(name, f"{far_kind}_cuts", lanes), self.own[name]
            )
            _scatter_reduce(slot_values, slot, values, near, reducer)
        return values

    def tell_slots(
        self,
        kind: str,
        name: str,
        values: np.ndarray,
        vertex_mask: np.ndarray | None = None,
    ) -> Iterator[Message]:
        """Send vertex ``values`` to their slots, optionally filtered by ``vertex_mask``."""
        if (far := self.layout.get(f"{kind}_far")) is not None:
            slot_mask = (
                np.ones(len(far), bool) if vertex_mask is None else vertex_mask[far]
            )
            offsets = self.layout[f"{kind}_far_cuts"]
            yield from self._posted(
                f"{kind}_{name}", offsets, slot_mask, values[far[slot_mask]]
            )

    def told(self, kind: str, name: str) -> np.ndarray:
        """Return the values received from ``tell_slots``, in slot order."""
        return self.own.get(f"{kind}_{name}", np.empty(0, np.uint8))

    def announce(
        self, vertex_mask: np.ndarray, **values: np.ndarray
    ) -> Iterator[Message]:
        """Send the data the next step needs to list the subgraph induced by ``vertex_mask``."""
        yield self.number, values | {"chosen": vertex_mask}
        for kind in EDGE_KINDS:
            for name, array in (values | {"id": self.ids}).items():
                yield from self.tell_slots(kind, name, array, vertex_mask)

    def announced(self, *names: str) -> Iterator[Columns]:
        """Yield the edges between the vertices selected in ``announce``.

        Each endpoint's ``id`` and requested values are returned as ``src_*`` and ``dst_*`` columns.
        """
        local_columns = self.own | {"id": self.ids}
        for kind, (near_end, far_end) in zip(
            EDGE_KINDS, (("src", "dst"), ("dst", "src"))
        ):
            if f"{kind}_id" in self.own:
                near, slot = self.edges(kind)
                received_slots = self._origins(f"{kind}_id", f"{kind}_cuts")
                value_idx = np.full(slot.max() + 1, -1)
                value_idx[received_slots] = np.arange(len(received_slots))
                is_real_edge = self.layout[f"{kind}_copies"] > 0
                in_subgraph = (
                    is_real_edge
                    & local_columns["chosen"][near]
                    & (value_idx[slot] >= 0)
                )
                near = near[in_subgraph]
                value_idx = value_idx[slot[in_subgraph]]
                endpoints = {}
                for name in ("id", *names):
                    endpoints[f"{near_end}_{name}"] = local_columns[name][near]
                    endpoints[f"{far_end}_{name}"] = self.told(kind, name)[value_idx]
                yield endpoints

    def _posted(
        self, name: str, offsets: np.ndarray, slot_mask: np.ndarray, values: np.ndarray
    ) -> Iterator[Message]:
        """Yield per-block messages with the selected slots' ``values`` and a bitmap of those slots."""
        start = 0
        for block_id, chunk in split({"chosen": slot_mask}, offsets):
            if count := np.count_nonzero(chunk["chosen"]):
                bitmap = np.packbits(chunk["chosen"])
                payload = values[start : start + count]
                run_header = np.array([[self.number, count, 8 * len(bitmap)]])
                yield block_id, {
                    name: payload,
                    f"{name}_bits": bitmap,
                    f"{name}_runs": run_header,
                }
                start += count

    def _origins(self, name: str, offsets_key: str, lanes: int = 1) -> np.ndarray:
        """Decode the received bitmaps into a local slot index for each value."""
        senders, counts, lengths = self.own[f"{name}_runs"].T
        starts = np.append(0, self.layout[offsets_key])[senders] * lanes
        set_bits = np.flatnonzero(np.unpackbits(self.own[f"{name}_bits"]).view(bool))
        return set_bits + np.repeat(starts - (lengths.cumsum() - lengths), counts)


def _scatter_reduce(
    values: np.ndarray,
    src_idx: np.ndarray,
    out: np.ndarray,
    dst_idx: np.ndarray,
    reducer: np.ufunc,
) -> None:
    for source, target in zip(values.T, out.T):
        if (is_nonzero := source != 0).any():
            active_edges = np.flatnonzero(is_nonzero.take(src_idx))
            reducer.at(target, dst_idx[active_edges], source[src_idx[active_edges]])
