"""Find social circles: the connected components among each account's contacts (its ego network).

Accounts are ranked by degree, and each lists its higher-ranked contacts. The lists of an account's
contacts contain every edge among them exactly once, so its circles can be computed locally within
its block (Epasto, Lattanzi and Paes Leme, 2017).

A hub's contacts are never collected in one task. Instead, each (hub, contact) pair becomes a
numbered proxy vertex (the ``seat`` column), and each triangle links two proxies of every hub in it.
The circles of all hubs are the connected components of that proxy graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from linkloom.operators.block import Block
from linkloom.operators.components import weak_components
from linkloom.operators.edges import (
    with_reversed_edges,
    unify_id_types,
    drop_self_loops,
)
from linkloom.operators.floods import run_bfs, get_hop_counts
from linkloom.operators.link_matrix import LinkMatrix
from linkloom.operators.parcels import (
    BlockPartitioner,
    Columns,
    Message,
    plan_blocks_and_hubs,
    split,
)
from linkloom.operators.short_lists import (
    RaggedLists,
    factorize_ids,
    distinct_pair_indices,
    run_start_mask,
    group_by_owner,
    lookup_sorted,
    iter_group_batches,
    get_received_lists,
    expand_ranges,
)
from linkloom.operators.triples import TripleIndex
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import FREE_SHUFFLE_FILES, materialize
from linkloom.plans.rows import create_small_df
from linkloom.session import temporary_settings

# Proxies within this many hops of a hub's highest-degree proxy are merged before computing
# connected components.
_MERGE_SEARCH_HOPS = 7


def contact_circles(edges: DataFrame) -> DataFrame:
    """Return the circle id (its smallest contact) and circle size for each ``id`` and ``contact``.

    Two contacts share a circle if they are connected by a path through only that account's
    contacts. Edge direction, duplicate edges and self-loops are ignored.
    """
    spark = edges.sparkSession
    links = with_reversed_edges(unify_id_types(drop_self_loops(edges)))
    links, id_type = links.select("src", "dst"), links.dtypes[0][1]
    partitioner, hubs = plan_blocks_and_hubs(links)
    src_is_hub = col("src").isin(hubs)
    dst_is_hub = col("dst").isin(hubs)
    # There are only a few hubs per block, so the hub-to-hub edges can be sent to every task.
    hub_edges = (
        links.where(src_is_hub & dst_is_hub)
        .where("src < dst")
        .distinct()
        .sort("src")
        .toArrow()
    )
    src, dst = (column.to_numpy() for column in hub_edges.columns)
    finder = _CircleFinder(
        partitioner, np.array(hubs, src.dtype), group_by_owner(src, dst)
    )
    degree_messages = partitioner.exchanged(
        partitioner.dealt(links.where(~src_is_hub)), finder.tell_sizes
    )
    schema = f"id {id_type}, contact {id_type}, circle_id {id_type}, circle_size long"
    list_messages = partitioner.exchanged(degree_messages, finder.send_lists)
    with temporary_settings(spark, FREE_SHUFFLE_FILES):
        results = materialize(
            partitioner.opened(
                list_messages, finder.find, f"{schema}, src long, dst long"
            )
        ).df
    circles = results.where("src IS NULL").drop("src", "dst")
    if not hubs:
        return circles

    hub_edge_rows = zip(src.tolist(), dst.tolist(), *finder.mutual_seats(src, dst))
    hub_edges_df = create_small_df(
        spark, hub_edge_rows, f"src {id_type}, dst {id_type}, forth long, back long"
    )
    proxies = results.selectExpr("id", "contact", "src AS seat").dropna()
    proxies = proxies.union(
        hub_edges_df.selectExpr("stack(2, src, dst, forth, dst, src, back)")
    )
    proxy_edges = results.select("src", "dst").dropna()
    if len(hub_edges) > 2:
        triples = TripleIndex(hub_edges_df).triples()
        proxy_edges = proxy_edges.union(
            triples.selectExpr("stack(3, ab, ac, ba, bc, ca, cb)")
        )
    return circles.union(_find_hub_circles(proxies, proxy_edges, len(hubs)))


@dataclass(frozen=True)
class _CircleFinder:
    """The three per-block steps of circle detection. Hubs rank above all other accounts, by id."""

    blocks: BlockPartitioner
    hubs: np.ndarray
    hub_lists: tuple[np.ndarray, ...]

    def tell_sizes(self, block_id: int, inbox: Columns) -> Iterator[Message]:
        """Send each account's degree and local index to the blocks of its contacts."""
        distinct_idx = distinct_pair_indices(inbox["src"], inbox["dst"])
        ids, degrees, contacts = group_by_owner(
            inbox["src"][distinct_idx], inbox["dst"][distinct_idx]
        )
        yield block_id, {"id": ids, "size": degrees, "contact": contacts}
        keys = np.sort(
            self.blocks.of(contacts) * len(ids)
            + np.repeat(np.arange(len(ids)), degrees)
        )
        target_blocks, local_idx = np.divmod(keys[run_start_mask(keys)], len(ids))
        payload = {"told_size": degrees[local_idx], "told_place": local_idx}
        for target, chunk in split(
            payload, target_blocks.searchsorted(range(1, self.blocks.count))
        ):
            yield target, chunk | {"told_id": ids[chunk["told_place"]]}

    def send_lists(self, block_id: int, inbox: Columns) -> Iterator[Message]:
        if "id" not in inbox:
            return
        accounts = np.repeat(inbox["id"], inbox["size"])
        contacts = inbox["contact"]
        local_idx, is_higher = lookup_sorted(self.hubs, contacts)
        non_hub = np.flatnonzero(~is_higher)
        if len(non_hub):
            unique_contacts, inverse = np.unique(contacts[non_hub], return_inverse=True)
            received_idx = np.searchsorted(inbox["told_id"], unique_contacts)[inverse]
            degree_diff = (
                inbox["told_size"][received_idx]
                - np.repeat(inbox["size"], inbox["size"])[non_hub]
            )
            is_higher[non_hub] = (degree_diff > 0) | (degree_diff == 0) & (
                contacts[non_hub] > accounts[non_hub]
            )
            local_idx[non_hub] = inbox["told_place"][received_idx]
        state = {name: inbox[name] for name in ("id", "size", "contact")}
        yield block_id, state | {
            "higher": is_higher,
            "higher_place": local_idx[is_higher],
        }
        adjacency = RaggedLists(
            *group_by_owner(accounts[is_higher], contacts[is_higher])
        )
        yield from adjacency.sent(accounts[non_hub], contacts[non_hub], self.blocks)

    def find(self, block_id: int, inbox: Columns) -> Iterator[Columns]:
        """Yield the circles of a block's accounts, their proxies at hubs, and the proxy edges."""
        if "id" not in inbox:
            return
        ids = inbox["id"]
        contacts = inbox["contact"]
        is_higher = inbox["higher"]
        account_idx = np.repeat(np.arange(len(ids)), inbox["size"])
        hub_idx, is_hub = lookup_sorted(self.hubs, contacts)
        contact_blocks = np.where(is_hub, self.blocks.count, self.blocks.of(contacts))
        local_idx = hub_idx.copy()
        local_idx[is_higher] = inbox["higher_place"]
        proxy_ids = self._seat(hub_idx, block_id, account_idx)
        yield {
            "id": contacts[is_hub],
            "contact": ids[account_idx[is_hub]],
            "src": proxy_ids[is_hub],
        }

        adjacency = RaggedLists(
            *map(np.concatenate, zip(get_received_lists(inbox, ids), self.hub_lists))
        )
        starts, sizes = adjacency.find(contacts)
        unique_ids, contact_codes, member_codes = factorize_ids(
            contacts, adjacency.members
        )
        keys = account_idx * len(unique_ids) + contact_codes
        for batch in iter_group_batches(account_idx, sizes + 1):
            lower, member_idx = expand_ranges(starts[batch], sizes[batch])
            upper, found = lookup_sorted(
                keys[batch],
                account_idx[batch][lower] * len(unique_ids) + member_codes[member_idx],
            )
            lower, upper = lower[found], upper[found]
            roots = _label_components(batch.stop - batch.start, lower, upper)
            circles = {
                "circle_id": contacts[batch][roots],
                "circle_size": np.bincount(roots)[roots],
            }
            yield {"id": ids[account_idx[batch]], "contact": contacts[batch]} | circles
            # Only the lowest-ranked vertex of a triangle emits the proxy edges for its hubs.
            is_lowest = is_higher[batch][lower]
            endpoints = lower[is_lowest] + batch.start, upper[is_lowest] + batch.start
            for u, v in (endpoints, endpoints[::-1]):
                u, v = u[is_hub[u]], v[is_hub[u]]
                yield {
                    "src": proxy_ids[u],
                    "dst": self._seat(hub_idx[u], contact_blocks[v], local_idx[v]),
                }

    def mutual_seats(self, src: np.ndarray, dst: np.ndarray) -> list[list[int]]:
        """Return the proxy ids of ``dst`` at ``src`` and ``src`` at ``dst`` for hub-to-hub edges."""
        endpoints = np.searchsorted(self.hubs, src), np.searchsorted(self.hubs, dst)
        return [
            self._seat(u, self.blocks.count, v).tolist()
            for u, v in (endpoints, endpoints[::-1])
        ]

    def _seat(
        self, hub_idx: np.ndarray, block_id: np.ndarray | int, local_idx: np.ndarray
    ) -> np.ndarray:
        """Encode a proxy id from a hub and a contact's block and local index.

        Contacts that are themselves hubs are treated as belonging to one extra block.
        """
        return (local_idx * (self.blocks.count + 1) + block_id) * len(
            self.hubs
        ) + hub_idx


def _label_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex index with the smallest index in its connected component."""
    parent = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _find_hub_circles(
    proxies: DataFrame, proxy_edges: DataFrame, num_hubs: int
) -> DataFrame:
    merged_labels, contracted_edges = _contract_dominant_circles(proxy_edges, num_hubs)
    components = materialize(
        weak_components(contracted_edges).selectExpr("id AS name", "component_id")
    )
    labeled = proxies.join(merged_labels, "seat", "left").withColumn(
        "name", coalesce("name", "seat")
    )
    labeled = materialize(labeled.drop("seat")).df
    groups = labeled.groupBy("name").agg(
        F.min("contact").alias("least"), count("*").alias("size")
    )
    groups = groups.join(components.df, "name", "left")
    groups = materialize(
        groups.withColumn("component_id", coalesce("component_id", "name"))
    )
    circles = groups.df.groupBy("component_id").agg(
        F.min("least").alias("circle_id"), F.sum("size").alias("circle_size")
    )
    circle_lookup = lookup_join(
        groups.df.drop("least", "size"), circles, "component_id", groups.rows
    )
    memberships = lookup_join(
        labeled, circle_lookup.drop("component_id"), "name", groups.rows
    )
    return memberships.select("id", "contact", "circle_id", "circle_size")


def _contract_dominant_circles(
    proxy_edges: DataFrame, num_hubs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the proxies merged under a shared ``name`` label, and the contracted graph's edges.

    Most of a hub's contacts belong to one circle, which a depth-limited BFS finds cheaply.
    """

    def get_labels(block: Block) -> np.ndarray:
        return np.where(
            get_hop_counts(block)[:, 0] >= 0, -1 - block.ids % num_hubs, block.ids
        )

    def emit_merged_labels(block: Block) -> Iterator[Columns]:
        labels = get_labels(block)
        yield {"seat": block.ids[labels < 0], "name": labels[labels < 0]}

    def send_labels(block: Block) -> Iterator[Message]:
        hops = get_hop_counts(block)[:, 0]
        return block.announce(
            (hops < 0) | (hops == _MERGE_SEARCH_HOPS), name=get_labels(block)
        )

    def emit_edges(block: Block) -> Iterator[Columns]:
        for endpoints in block.announced("name"):
            is_canonical = endpoints["src_name"] < endpoints["dst_name"]
            yield {
                "src": endpoints["src_name"][is_canonical],
                "dst": endpoints["dst_name"][is_canonical],
            }

    degrees_by_hub = proxy_edges.groupBy("dst").count().groupBy(col("dst") % num_hubs)
    top_proxies = degrees_by_hub.agg(F.max(struct("count", "dst")).alias("best"))
    with LinkMatrix(with_reversed_edges(proxy_edges), repeats=False) as matrix:
        seeds = top_proxies.selectExpr("best.dst AS id", "0 AS lane", "0 AS hops")
        state = run_bfs(matrix, seeds, max_hops=_MERGE_SEARCH_HOPS)
        merged_labels = materialize(
            matrix.listed(state.df, emit_merged_labels, "seat long, name long")
        ).df
        contracted_edges = matrix.listed(
            matrix.advance(state.df, send_labels), emit_edges, "src long, dst long"
        )
        return merged_labels, state.succeeded_by(contracted_edges).df
