"""Graph partitioning into balanced shards that co-locate connected accounts.

Uses balanced label propagation (Ugander and Backstrom, 2013). The shards start as id ranges. In
each iteration, accounts request a move to a shard that holds more of their contacts. Only the
request counts per shard pair are collected to the driver, which sets move quotas within the balance
constraint. The quotas go to the accounts with the highest gain.

Simultaneous moves can cancel each other's gain, so an iteration is accepted only if it improves
locality. After a rejection, accounts are only swapped between disjoint pairs of shards, with fewer
swaps on each retry. A single swap of two accounts that each gain two contacts always improves
locality, which guarantees termination.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from linkloom.functions.aggregates import total
from linkloom.functions.hashing import uniform_hash
from linkloom.operators.edges import with_reversed_edges, drop_self_loops
from linkloom.operators.graph import Graph
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.ordering import OrderedRows, with_row_numbers
from linkloom.plans.rows import create_small_df

# Minimum gain in local contacts for an account to prefer another shard over its own.
PREFERENCE = 2

# Fraction of accounts eligible to move per iteration, so that most keep some contacts in place.
_MOVE_CANDIDATE_FRACTION = 0.7
# Once stable, continue only while each iteration makes over this fraction of all contacts local.
_MIN_GAIN = 0.01

MoveCounts = Counter[tuple[int, int]]


@dataclass(frozen=True)
class _ShardAssignment:
    """Each account's ``shard`` and per-shard contact counts (``near``), with aggregate metrics."""

    accounts: Snapshot
    sizes: list[int]
    preferences: MoveCounts

    @property
    def local(self) -> int:
        return self.accounts.metrics["local"]

    def swaps(self) -> MoveCounts:
        """Count the mutually beneficial account swaps for each pair of shards."""
        requested = self.preferences
        return +Counter(
            {
                (a, b): min(n, requested[b, a])
                for (a, b), n in requested.items()
                if a < b
            }
        )


def balanced_shards(
    edges: DataFrame, shards: int = 8, slack_percent: int = 5, unstable_percent: int = 1
) -> DataFrame:
    """Assign each connected account a ``shard``, and count its ``contacts`` and ``local_contacts``.

    No shard exceeds the average size by more than ``slack_percent``, rounded up. Locality is at
    least as high as with equal id ranges. The number of account pairs that would still prefer each
    other's shard is at most ``unstable_percent`` of all accounts. Edge direction, duplicate edges
    and self-loops are ignored, and the result is deterministic for a given set of connections.
    """
    if shards < 1 or min(slack_percent, unstable_percent) < 0:
        raise ValueError("shards must be positive, and no percentage may be negative")
    with Graph(with_reversed_edges(drop_self_loops(edges))) as graph:
        num_vertices = graph.vertex_count
        capacity = -(-num_vertices * (100 + slack_percent) // (100 * shards))
        range_shard_expr = (
            f"int((place - 1) * {shards} DIV {max(num_vertices, 1)}) AS shard"
        )
        initial_df = with_row_numbers(graph.vertices, ["id"]).selectExpr(
            "id", range_shard_expr
        )
        assignment = _evaluate_assignment(graph, initial_df, shards)
        total_contacts = assignment.accounts.metrics["contacts"]
        gain, failed_attempts = total_contacts, 0
        for seed in count():
            is_stable = (
                100 * assignment.swaps().total() <= unstable_percent * num_vertices
            )
            if is_stable and gain <= _MIN_GAIN * total_contacts:
                break
            if failed_attempts:
                move_requests, quotas = _plan_pairwise_swaps(
                    assignment, failed_attempts
                )
            else:
                move_requests, quotas = _plan_moves_within_capacity(
                    assignment, capacity, seed
                )
            candidate = _evaluate_assignment(
                graph,
                _apply_moves(assignment.accounts.df, move_requests, quotas, seed),
                shards,
            )
            gain = candidate.local - assignment.local
            assignment, discarded = (
                (candidate, assignment) if gain > 0 else (assignment, candidate)
            )
            failed_attempts = 0 if gain > 0 else failed_attempts + 1
            discarded.accounts.discard()
    return assignment.accounts.df.selectExpr(
        "id", "shard", "contacts", "near[shard] AS local_contacts"
    )


def _evaluate_assignment(
    graph: Graph, assignment_df: DataFrame, shards: int
) -> _ShardAssignment:
    def count_per_shard(column: str) -> Column:
        return array(*(count_if(col(column) == shard) for shard in range(shards)))

    snapshot = materialize(assignment_df)
    contact_shards = graph.send(snapshot.df).selectExpr("dst AS id", "shard AS heard")
    contact_counts = contact_shards.groupBy("id").agg(
        count_per_shard("heard").alias("near"), expr("count(*) contacts")
    )
    accounts = snapshot.succeeded_by(
        contact_counts.join(snapshot.df.hint("merge"), "id"),
        local=total(expr("near[shard]")),
        contacts=total("contacts"),
        sizes=array_join(count_per_shard("shard").cast("array<string>"), " "),
    )
    target_counts = accounts.df.selectExpr("*", "posexplode(near) AS (target, there)")
    preferences = _count_moves(
        target_counts.where(f"there >= near[shard] + {PREFERENCE}")
    )
    return _ShardAssignment(
        accounts, list(map(int, accounts.metrics["sizes"].split())), preferences
    )


def _count_moves(move_requests: DataFrame) -> MoveCounts:
    counts = sorted(move_requests.groupBy("shard", "target").count().collect())
    return Counter({(shard, target): n for shard, target, n in counts})


def _plan_moves_within_capacity(
    assignment: _ShardAssignment, capacity: int, seed: int
) -> tuple[DataFrame, MoveCounts]:
    """Plan moves by pairing opposite requests, then allowing others up to the target's capacity."""

    def score_target(contact_count: Column, target: Column) -> Column:
        # Add jitter so that a full shard cannot permanently block an account's second choice.
        score = contact_count + 1.5 * uniform_hash(seed, "id", target)
        return when(
            contact_count > expr("near[shard]"), struct(score, target.alias("target"))
        )

    sampled_accounts = assignment.accounts.df.where(
        uniform_hash(seed, "id") < _MOVE_CANDIDATE_FRACTION
    )
    move_requests = sampled_accounts.withColumn(
        "target", array_max(transform("near", score_target))["target"]
    )
    move_requests = move_requests.where("target IS NOT NULL")
    requested = _count_moves(move_requests)
    sizes = list(assignment.sizes)
    quotas = Counter(
        {(a, b): min(n, requested[b, a]) for (a, b), n in requested.items()}
    )
    for (a, b), n in (requested - quotas).most_common():
        extra_moves = min(n, capacity - sizes[b])
        quotas[a, b] += extra_moves
        sizes[a], sizes[b] = sizes[a] - extra_moves, sizes[b] + extra_moves
    return move_requests, quotas


def _plan_pairwise_swaps(
    assignment: _ShardAssignment, failed_attempts: int
) -> tuple[DataFrame, MoveCounts]:
    """Plan swaps between disjoint shard pairs, halving the quotas on each retry, down to one."""
    partners = list(range(len(assignment.sizes)))
    quotas = Counter()
    for (a, b), n in assignment.swaps().most_common():
        if (partners[a], partners[b]) == (a, b):
            partners[a], partners[b] = b, a
            quotas[a, b] = quotas[b, a] = max(1, n >> (failed_attempts - 1))
    candidates = assignment.accounts.df.withColumn(
        "target", get(lit(partners), "shard")
    )
    return candidates.where(f"near[target] >= near[shard] + {PREFERENCE}"), quotas


def _apply_moves(
    accounts: DataFrame, move_requests: DataFrame, quotas: MoveCounts, seed: int
) -> DataFrame:
    """Return each account's ``shard`` after applying the highest-gain moves within ``quotas``."""
    move_key = ["shard", "target"]
    tie_breaker = xxhash64("id", lit(seed)).alias("luck")
    scored = move_requests.select(
        "id", *move_key, expr("near[target] - near[shard] AS gain"), tie_breaker
    )
    ranked = OrderedRows.of(scored, move_key, [desc("gain"), "luck", "id"]).sum_before(
        ahead=lit(1)
    )
    quota_rows = [(*pair, n) for pair, n in quotas.items()]
    quotas_df = create_small_df(
        accounts.sparkSession, quota_rows, "shard int, target int, quota long"
    )
    accepted_moves = ranked.df.join(broadcast(quotas_df), move_key).where(
        "ahead < quota"
    )
    joined_df = accounts.join(
        accepted_moves.select("id", "target").hint("merge"), "id", "left"
    )
    return joined_df.selectExpr("id", "coalesce(target, shard) AS shard")
