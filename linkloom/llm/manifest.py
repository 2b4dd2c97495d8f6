"""Merkle tree manifest: a root digest for the dataset and a compact inclusion proof for each row.

All digests are lower-case hex SHA-256, and parent nodes hash that hex text. A *leaf* is the hash of
a row's fields. Within each source, leaves are sorted by id, and every ``ARITY`` consecutive nodes
(possibly fewer at the end) are hashed into a parent until only the source's *subroot* remains. The
subroots, sorted bytewise by source with nulls first, are reduced to the *root* in the same way.

Leaf positions come from rank queries on bitmaps (``id_ranks``). A position identifies a *tile* (a
subtree) and a slot in it. Each tile's nodes are collected into one array, where ``TILE_LEVELS``
levels are reduced at once; the tile roots then fill the slots of the next tier. A billion leaves
therefore take four shuffles, each far smaller than the last, and one large source parallelizes as
well as many small ones. Proofs are propagated down the tiers per tile and expanded per row only
after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from linkloom.functions.aggregates import max_or_zero
from linkloom.llm.frames import materialize_and_free_shuffle
from linkloom.llm.id_ranks import with_positions
from linkloom.plans.lineage import Snapshot
from linkloom.plans.ordering import with_row_numbers
from linkloom.plans.rows import create_small_df

ARITY = 3
TILE_LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP = "element_at(levels, -1)[0]"
_NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (``None`` if it is empty) and the data needed to build proofs.

    ``entries`` holds each leaf with its id and position. ``tiles`` holds the lowest tier of the
    trees, with the ``proof`` of each tile's root.
    """

    root: str | None
    fields: tuple[str, ...]
    entries: DataFrame
    tiles: DataFrame

    def proofs(self) -> DataFrame:
        """Return the inclusion proof of each leaf.

        Each row has the id, source, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.
        A proof has one step per level, holding the ``left`` and ``right`` siblings.
        """
        return self._proved(self.entries)

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each of the ``proofs`` against the current row in ``docs`` with the same id.

        ``folded_root`` is the root recomputed from that row, and ``verified`` is true if it matches
        the manifest's root. For duplicate ids, an unchanged row is preferred, then the one with the
        smallest leaf. If the id is missing, ``folded_root`` is null. Added rows are not detected.
        """
        current_leaves = materialize_and_free_shuffle(
            _build_leaves(docs, self.fields).select("id", "leaf").distinct()
        ).df
        unchanged = current_leaves.selectExpr("leaf", "leaf AS unchanged")
        min_leaf_by_id = current_leaves.groupBy(struct("id").alias("key")).agg(
            F.min("leaf").alias("changed")
        )
        matched = (
            self.entries.join(unchanged, "leaf", "left")
            .withColumn("key", struct("id"))
            .join(min_leaf_by_id, "key", "left")
            .select(
                *self.entries.columns,
                coalesce("unchanged", "changed").alias("folded_root"),
            )
        )
        recomputed_root = compute_root_from_proof(col("folded_root"), col("proof"))
        return (
            self._proved(matched, "folded_root")
            .withColumn("folded_root", recomputed_root)
            .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return ids whose distinct rows in ``docs`` were ``added``, ``removed`` or ``changed``."""
        current_leaves = _build_leaves(docs, self.fields).selectExpr(
            "id", "leaf", "false AS listed"
        )
        all_leaves = self.entries.selectExpr("id", "leaf", "true AS listed").union(
            current_leaves
        )
        status = when(~bool_or("was"), "added").when(~bool_or("is"), "removed")
        return (
            all_leaves.groupBy("id", "leaf")
            .agg(bool_or("listed").alias("was"), bool_or(~col("listed")).alias("is"))
            .groupBy(col("id").alias(self.fields[0]))
            .agg(
                status.when(bool_or(col("was") != col("is")), "changed").alias("status")
            )
            .where("status IS NOT NULL")
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new ``folder``. It is not readable until the write completes."""
        self.entries.write.parquet(f"{folder}/entries")
        self.tiles.write.parquet(f"{folder}/tiles")
        summary_rows = [(self.root, list(self.fields))]
        summary = create_small_df(
            self.tiles.sparkSession, summary_rows, "root string, fields array<string>"
        )
        summary.coalesce(1).write.parquet(f"{folder}/root")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        root, fields = spark.read.parquet(f"{folder}/root").first()
        entries, tiles = (
            spark.read.parquet(f"{folder}/{subdir}") for subdir in ("entries", "tiles")
        )
        return cls(root, tuple(fields), entries, tiles)

    def _proved(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        return _with_proof(entries, "position", self.tiles).select(
            col("id").alias(self.fields[0]),
            col("group.source").alias(self.fields[1]),
            *("position", "leaf", "subroot"),
            lit(self.root).cast("string").alias("root"),
            *("proof", *extra_cols),
        )


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> Manifest:
    """Build a manifest over ``fields``: an integer id, a source, then any other columns to hash.

    Every row becomes a leaf, including duplicates. Null is treated as a separate source, null ids
    sort first, and ties on id are broken by leaf digest. Fields may have any length or be null,
    which hashes differently from empty. Other columns are ignored. Empty input has no root.
    """
    leaves = materialize_and_free_shuffle(
        _build_leaves(docs, fields), least=F.min("id"), greatest=F.max("id")
    )
    id_bounds = (leaves.metrics[bound] or 0 for bound in ("least", "greatest"))
    entries = materialize_and_free_shuffle(
        with_positions(leaves.df, *id_bounds), widest=max_or_zero("size")
    )
    leaves.discard()
    source_tiers = _build_tiers(
        entries.df.withColumnRenamed("leaf", "digest"), entries.metrics["widest"]
    )

    subroots = source_tiers[-1].df.selectExpr("group AS owner", f"{_TOP} AS digest")
    sources = with_row_numbers(subroots, ["owner"]).selectExpr(
        "owner",
        "digest",
        "0 AS group",
        "place - 1 AS position",
        f"{source_tiers[-1].rows}L AS size",
    )
    sources = materialize_and_free_shuffle(sources).df
    dataset_tiers = _build_tiers(sources, source_tiers[-1].rows)
    root_tile = dataset_tiers[-1].df.withColumn("proof", expr(_NO_STEPS))
    subroot_proofs = _with_proof(
        sources, "position", _propagate_proofs(root_tile, dataset_tiers[:-1])
    ).selectExpr("owner AS group", "digest AS subroot", "proof")
    tiles = _propagate_proofs(
        source_tiers[-1].df.join(subroot_proofs, "group"), source_tiers[:-1]
    )
    return Manifest(
        dataset_tiers[-1].metrics["top"], tuple(fields), entries.df.drop("size"), tiles
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the fields with SHA-256, encoding each as "<UTF-8 length>:<text>", or "-" if null."""
    values = (col(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a ``leaf`` and its ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in ``proof`` with SHA-256, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    group = struct(col(fields[1]).cast("string").alias("source"))
    leaves = docs.select(group, col(fields[0]).cast("long"), leaf_digest(fields))
    return leaves.toDF("group", "id", "leaf")


def _build_tiers(nodes: DataFrame, widest: int) -> list[Snapshot]:
    """Build tiers of tiles, lowest first, until each group is reduced to a single tile.

    ``nodes`` has the columns ``group``, ``position``, ``size`` and ``digest``. ``widest`` is the
    maximum number of nodes in any group.
    """
    tiers, tile_size = [], ARITY**TILE_LEVELS
    while not tiers or widest > tile_size ** len(tiers):
        tiers.append(
            materialize_and_free_shuffle(_build_tiles(nodes), top=F.max(expr(_TOP)))
        )
        size_expr = f"(size + {tile_size - 1}) DIV {tile_size} AS size"
        nodes = tiers[-1].df.selectExpr(
            "group", "tile AS position", size_expr, f"{_TOP} AS digest"
        )
    return tiers


def _build_tiles(nodes: DataFrame) -> DataFrame:
    """Compute each tile's ``levels``, stopping early if the whole group is reduced to one node."""
    tile = expr(f"position DIV {ARITY**TILE_LEVELS} AS tile")
    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    spans = ", ".join(str(ARITY**level) for level in range(TILE_LEVELS))
    parents_expr = f"""transform(
        sequence(1, size(element_at(levels, -1)), {ARITY}),
        first -> sha2(array_join(slice(element_at(levels, -1), first, {ARITY}), ''), 256))"""
    levels_expr = f"""aggregate(
        filter(array({spans}), span -> span < size),
        CAST(array(slots) AS array<array<string>>),
        (levels, span) -> array_append(levels, {parents_expr})) AS levels"""
    tiles = nodes.groupBy("group", tile, "size").agg(ordered_digests.alias("slots"))
    return tiles.selectExpr("group", "tile", "size", levels_expr)


def _propagate_proofs(tiles: DataFrame, below: Sequence[Snapshot]) -> DataFrame:
    """Propagate proofs down from the top tier's ``tiles`` and return the lowest tier's tiles."""
    for tier in reversed(below):
        tiles = _with_proof(tier.df, "tile", tiles)
    return tiles


def _with_proof(nodes: DataFrame, position: str, tiles: DataFrame) -> DataFrame:
    """Add each node's ``proof``: the steps within its tile, followed by the tile's own proof."""
    tile_size = ARITY**TILE_LEVELS
    parent_tiles = tiles.drop("size").withColumnsRenamed(
        {"tile": "parent", "levels": "around"}
    )

    def build_step_expr(level: int) -> str:
        node_index = f"int({position} % {tile_size} DIV {ARITY**level})"
        num_left = f"({node_index} % {ARITY})"
        digests = f"get(around, {level})"
        left = f"slice({digests}, {node_index} - {num_left} + 1, {num_left})"
        right = f"slice({digests}, {node_index} + 2, {ARITY - 1} - {num_left})"
        return f"named_struct('left', concat_ws('', {left}), 'right', concat_ws('', {right}))"

    steps_expr = f"slice(array({', '.join(map(build_step_expr, range(TILE_LEVELS)))}), 1, size(around) - 1)"
    return (
        nodes.withColumn("parent", expr(f"{position} DIV {tile_size}"))
        .join(parent_tiles, ["group", "parent"])
        .withColumn("proof", expr(f"concat({steps_expr}, proof)"))
        .drop("parent", "around")
    )
