"""Similarity and coverage of follower sets. Duplicate edges and self-loops are ignored."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, desc, greatest, lit

from linkloom.functions.aggregates import total
from linkloom.operators.degrees import follower_counts
from linkloom.operators.edges import simple_edges, unify_id_types, drop_self_loops
from linkloom.operators.parcels import (
    BlockPartitioner,
    Columns,
    Message,
    plan_blocks_and_hubs,
)
from linkloom.operators.short_lists import (
    RaggedLists,
    factorize_ids,
    distinct_pair_indices,
    group_by_owner,
    lookup_sorted,
    iter_group_batches,
    expand_ranges,
)
from linkloom.plans.joins import fan_out_join, lookup_join
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.rows import create_small_df

COVER_SCHEMA = (
    "place int, id long, followers long, newly_reached long, total_reached long"
)

_SHORTLIST = 63
_ROUNDING_SLACK = 1e-12


def similar_audiences(
    edges: DataFrame, min_overlap: float, min_common: int
) -> DataFrame:
    """Find all pairs ``src < dst`` meeting the ``common_followers`` and Jaccard ``overlap`` minimums.

    This is an exact similarity join with prefix filtering (Xiao, Wang, Lin and Yu, 2008). All
    audiences share one sort order, by ascending follower out-degree. The first follower that a
    similar pair shares precedes all its other shared followers, so only the prefix of each audience
    is joined. High-degree followers sort last and are counted only during candidate verification.

    Audiences are sorted and compared as lists within blocks of accounts. The few hubs whose
    audience would overload a block are instead joined against all sufficiently large accounts.
    """
    if not 0 < min_overlap <= 1 or min_common < 1:
        raise ValueError(
            "min_overlap must lie in (0, 1], and min_common must be positive"
        )

    def meets_thresholds(common_count: Column, combined_size: Column) -> Column:
        min_fraction = min_overlap / (1 + min_overlap) - _ROUNDING_SLACK
        return common_count >= greatest(combined_size * min_fraction, lit(min_common))

    follows = unify_id_types(drop_self_loops(edges)).toDF("fan", "id")
    partitioner, hubs = plan_blocks_and_hubs(follows.select("id", "fan"))
    audiences = _build_ordered_audiences(
        follows.where(~col("id").isin(hubs)), partitioner, min_common
    )
    members = materialize(audiences)

    size, suffix_size = col("size"), col("rest")
    index_prefixes = members.df.where(meets_thresholds(suffix_size, 2 * size))
    probe_prefixes = members.df.where(
        meets_thresholds(suffix_size, (1 + min_overlap) * size)
    )
    probe_prefixes = probe_prefixes.toDF("fan", "other", "other_size", "other_rest")
    candidates = materialize(
        fan_out_join(index_prefixes, probe_prefixes, "fan", members.rows, members.rows)
        .where("size < other_size OR size = other_size AND id < other")
        .where(
            meets_thresholds(F.least("rest", "other_rest"), size + col("other_size"))
        )
        .selectExpr("id", "other", "size + other_size AS both")
        .distinct(),
        entries=total("both"),
    )
    pair_counts = _count_common_followers(candidates, members.df, min_common)
    if hubs:
        pair_counts = pair_counts.unionByName(
            _count_hub_overlaps(follows, hubs, min_overlap)
        )
    scored_pairs = pair_counts.where(col("count") >= min_common).selectExpr(
        "least(id, other) AS src",
        "greatest(id, other) AS dst",
        "count AS common_followers",
        "count / (both - count) AS overlap",
    )
    return scored_pairs.where(col("overlap") >= min_overlap)


def audience_cover(edges: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` accounts by greedy maximum coverage of their followers.

    Each pick adds the most uncovered followers, with ties broken by the smaller id. Selection stops
    once no account adds coverage. The result matches the plain greedy algorithm exactly, but the
    edges are rescanned only when the candidate shortlist is exhausted.
    """
    follows = remaining = materialize(simple_edges(edges))
    gains: dict[int, int] = {}
    while remaining.rows and len(gains) < limit:
        counts = follower_counts(remaining.df).orderBy(desc("followers"), "id")
        picks = _iter_greedy_picks(remaining.df, counts.take(_SHORTLIST + 1))
        gains.update(islice(picks, limit - len(gains)))
        if len(gains) < limit:
            selected_edges = remaining.df.where(col("dst").isin(*gains))
            covered = materialize(selected_edges.select("src").distinct())
            remaining = materialize(
                lookup_join(remaining.df, covered.df, "src", covered.rows, "left_anti")
            )
    followers = dict(
        follower_counts(follows.df.where(col("dst").isin(list(gains)))).collect()
    )
    ranks = range(1, len(gains) + 1)
    rows = zip(
        ranks,
        gains,
        map(followers.get, gains),
        gains.values(),
        accumulate(gains.values()),
    )
    return create_small_df(edges.sparkSession, rows, COVER_SCHEMA)


def _build_ordered_audiences(
    follows: DataFrame, partitioner: BlockPartitioner, min_size: int
) -> DataFrame:
    """Return audience memberships for each ``fan`` that follows multiple accounts.

    ``size`` is the audience size, and ``rest`` is the length of the suffix starting at that follower.
    """
    fan_partitioner, hub_fans = plan_blocks_and_hubs(follows)

    def count_followees(block_id: int, inbox: Columns) -> Iterator[Message]:
        distinct_idx = distinct_pair_indices(inbox["fan"], inbox["id"])
        fans, counts, ids = group_by_owner(
            inbox["fan"][distinct_idx], inbox["id"][distinct_idx]
        )
        fan = np.repeat(fans, counts)
        followees = np.repeat(counts, counts)
        return partitioner.addressed({"id": ids, "fan": fan, "followees": followees})

    def rank_followers(block_id: int, inbox: Columns) -> Iterator[Columns]:
        distinct_idx = distinct_pair_indices(inbox["id"], inbox["fan"])
        ids, sizes, fan = group_by_owner(
            inbox["id"][distinct_idx], inbox["fan"][distinct_idx]
        )
        account_idx = np.repeat(np.arange(len(ids)), sizes)
        degrees, degree_idx = np.unique(
            inbox["followees"][distinct_idx], return_inverse=True
        )
        rank = np.empty(len(fan), np.int64)
        rank[np.argsort(account_idx * len(degrees) + degree_idx, kind="stable")] = (
            np.arange(len(fan))
        )
        suffix_size = sizes.cumsum()[account_idx] - rank
        size = sizes[account_idx]
        mask = (degrees[degree_idx] > 1) & (size >= min_size)
        yield {
            "fan": fan[mask],
            "id": ids[account_idx[mask]],
            "size": size[mask],
            "rest": suffix_size[mask],
        }

    # Skip the degree count for followers that would overload their block, and sort them last.
    is_hub_fan = col("fan").isin(hub_fans)
    id_type = follows.dtypes[0][1]
    with_degrees = fan_partitioner.exchanged(
        fan_partitioner.dealt(follows.where(~is_hub_fan)), count_followees
    )
    if hub_fans:
        max_degree = lit(np.iinfo(np.int64).max).alias("followees")
        with_degrees = with_degrees.union(
            partitioner.dealt(follows.where(is_hub_fan).select("id", "fan", max_degree))
        )
    return partitioner.opened(
        with_degrees,
        rank_followers,
        f"fan {id_type}, id {id_type}, size long, rest long",
    )


def _count_common_followers(
    candidates: Snapshot, members: DataFrame, least: int
) -> DataFrame:
    """Return the candidate pairs whose ``count`` of shared followers is ``least`` or more."""
    planning_rows = members.select("id", "id").union(
        candidates.df.select("other", "id")
    )
    partitioner, _ = plan_blocks_and_hubs(
        planning_rows.toDF("near", "far"), candidates.metrics["entries"] / 2
    )

    def send_smaller_audiences(block_id: int, inbox: Columns) -> Iterator[Message]:
        distinct_idx = distinct_pair_indices(inbox["account"], inbox["fan"])
        audiences = group_by_owner(
            inbox["account"][distinct_idx], inbox["fan"][distinct_idx]
        )
        yield block_id, dict(zip(("account", "size", "fan"), audiences))
        if "id" in inbox:
            yield from partitioner.addressed(
                {name: inbox[name] for name in ("other", "id", "both")}
            )
            yield from RaggedLists(*audiences).sent(
                inbox["id"], inbox["other"], partitioner
            )

    def count_intersections(block_id: int, inbox: Columns) -> Iterator[Columns]:
        if "id" not in inbox:
            return
        order = np.argsort(inbox["other"])
        pairs = {name: inbox[name][order] for name in ("id", "other", "both")}
        unique_ids, fan_codes, member_codes = factorize_ids(
            inbox["fan"], inbox["members"]
        )
        keys = (
            np.repeat(np.arange(len(inbox["size"])), inbox["size"]) * len(unique_ids)
            + fan_codes
        )
        key_offsets = np.searchsorted(inbox["account"], pairs["other"]) * len(
            unique_ids
        )
        starts, sizes = RaggedLists(inbox["owners"], inbox["sizes"], member_codes).find(
            pairs["id"]
        )
        for batch in iter_group_batches(order, sizes):
            pair_idx, member_idx = expand_ranges(starts[batch], sizes[batch])
            is_shared = lookup_sorted(
                keys, key_offsets[batch][pair_idx] + member_codes[member_idx]
            )[1]
            count = np.bincount(pair_idx[is_shared], minlength=batch.stop - batch.start)
            pair_counts = {name: values[batch] for name, values in pairs.items()} | {
                "count": count
            }
            yield {name: values[count >= least] for name, values in pair_counts.items()}

    id_type = members.dtypes[0][1]
    audience_blocks = partitioner.dealt(members.selectExpr("id AS account", "fan"))
    messages = partitioner.exchanged(
        audience_blocks.union(partitioner.dealt(candidates.df)), send_smaller_audiences
    )
    return partitioner.opened(
        messages,
        count_intersections,
        f"id {id_type}, other {id_type}, both long, count long",
    )


def _count_hub_overlaps(
    follows: DataFrame, hubs: list, min_overlap: float
) -> DataFrame:
    """Count the followers that each hub shares with each sufficiently large account."""
    is_hub = col("id").isin(hubs)
    hub_edges = materialize(follows.where(is_hub).distinct())
    min_hub_size = hub_edges.df.groupBy("id").count().agg(F.min("count")).first()[0]
    non_hub_edges = follows.where(~is_hub)
    eligible = (
        non_hub_edges.groupBy("id")
        .count()
        .where(col("count") >= int(min_overlap * min_hub_size))
    )
    eligible = materialize(eligible.select("id"))
    eligible_edges = materialize(
        lookup_join(
            non_hub_edges, eligible.df, "id", eligible.rows, "left_semi"
        ).distinct()
    )
    edges = hub_edges.df.unionByName(eligible_edges.df)
    num_edges = hub_edges.rows + eligible_edges.rows
    pair_counts = (
        fan_out_join(
            edges, hub_edges.df.toDF("fan", "other"), "fan", num_edges, hub_edges.rows
        )
        .where(~is_hub | (col("id") < col("other")))
        .groupBy("id", "other")
        .count()
    )
    sizes = materialize(edges.groupBy("id").count()).df
    with_sizes = pair_counts.join(sizes.toDF("id", "size"), "id").join(
        sizes.toDF("other", "its"), "other"
    )
    return with_sizes.selectExpr("id", "other", "size + its AS both", "count")


def _iter_greedy_picks(
    edges: DataFrame, top_accounts: Sequence[Row]
) -> Iterator[tuple[int, int]]:
    """Yield greedy ``(account, gain)`` picks from a shortlist while no other account can beat them.

    Marginal gains never increase, so the first account outside the shortlist is an upper bound for
    the rest. Followers are aggregated into counts per bitmask of the shortlisted accounts they follow.
    """
    shortlist = [
        (row.id, 1 << bit) for bit, row in enumerate(top_accounts[:_SHORTLIST])
    ]
    bounds = [(-row.followers, row.id) for row in top_accounts[_SHORTLIST:]]
    account_bits = broadcast(
        create_small_df(edges.sparkSession, shortlist, "dst long, bit long")
    )
    follower_masks = (
        edges.join(account_bits, "dst").groupBy("src").agg(bit_or("bit").alias("mask"))
    )
    mask_counts = materialize(follower_masks.groupBy("mask").count()).df
    exploded_masks = mask_counts.selectExpr(
        "*", f"explode(sequence(0, {len(shortlist) - 1})) AS bit"
    )
    selected_mask = 0
    while True:
        uncovered = exploded_masks.where(
            f"mask & {selected_mask}L = 0 AND bit_get(mask, bit) = 1"
        )
        gains = uncovered.groupBy("bit").sum("count").collect()
        candidates = [(-gain, *shortlist[bit]) for bit, gain in gains]
        if not candidates or any(bound < min(candidates) for bound in bounds):
            return
        negated_gain, account, bit = min(candidates)
        selected_mask |= bit
        yield account, -negated_gain
