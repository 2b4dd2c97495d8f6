"""Count closed three-step walks by intersecting adjacency lists, without enumerating triangles.

As in ``triples``, each tie is stored only under its lower-degree endpoint, which keeps every list
below sqrt(2m) entries. For a neighbour b in a's list, the cycles through that tie are given by a's
higher-ranked followers that b follows or, in the reverse direction, a's higher-ranked followees
that follow b. Only the size of that intersection is needed.

Edge multiplicities act as weights, and are factored out of the intersections by splitting each list
into *layers*. The base layer holds every tie once. Layer k has weight 2^k and holds only the ties
where bit k of (multiplicity - 1) is set. A list without duplicates has one layer, and duplicates
add small corrections. Walks that use a self-loop are added in closed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    size,
    when,
)

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.edges import ties, drop_self_loops
from linkloom.operators.paths import ClosingJoinType
from linkloom.plans.joins import SkewJoinGrid
from linkloom.plans.lineage import materialize
from linkloom.plans.sizing import (
    Strategy,
    fits_broadcast,
    estimate_table_bytes,
    estimate_task_count,
)

# Low-degree accounts are ordered by id alone, so most accounts need no degree lookup.
_IS_NOTABLE = "degree > 32 OR loops > 0"
_BASE = -1
_PROBES_PER_RUN = 32
# Shuffling or intersecting this many list entries costs about as much as joining one ordinary row.
_ENTRIES_PER_ROW = 4
_BYTES_PER_LAYER = 96
# Above this, probe work far exceeds the lists' file size, so the input splits yield too few tasks.
_DENSE_WORK_PER_ENTRY = 2_000


class ClosedWalkCounter:
    """Materializes a graph's adjacency lists and builds the plan that counts its closed walks."""

    def __init__(
        self,
        edges: DataFrame,
        closing: ClosingJoinType = "inner",
        strategy: Strategy = "auto",
    ) -> None:
        self._spark = edges.sparkSession
        self._strategy = strategy
        self._counts_closing_copies = {"inner": True, "semi": False}[closing]
        endpoints = edges.selectExpr(
            "explode(array(src, dst)) AS id", "src = dst AS loop"
        )
        loops = col("loops")
        self._accounts = materialize(
            endpoints.groupBy("id").agg(
                expr("count(*) degree"), expr("count_if(loop) DIV 2 loops")
            ),
            ends=total("degree"),
            most=max_or_zero("degree"),
            notable=count_if(expr(_IS_NOTABLE)),
            widest=max_or_zero(octet_length(col("id").cast("string"))),
            walks=total(loops * loops * self._as_closing(loops)),
        )
        list_size = size("others").cast("double")
        num_layers = col("top_layer") - _BASE + 1
        cost = num_layers * list_size * greatest("degree", list_size)
        self._lists = materialize(
            self._build_lists(ties(drop_self_loops(edges))),
            layers=total(num_layers),
            entries=total(num_layers * list_size),
            work=total(cost),
            most_work=max_or_zero(cost),
            walks=total("looped_walks"),
        )

    def closed_walks(self) -> DataFrame:
        """Return one row with the ``closed_walks`` count."""
        self_loop_walks = self._accounts.metrics["walks"] + self._lists.metrics["walks"]
        return self.probes().agg(
            (total("walks") + self_loop_walks).alias("closed_walks")
        )

    def probes(self) -> DataFrame:
        """Count the ``walks`` over three distinct accounts, with one row per tie and layer pair."""
        adjacency = self._lists.df
        metrics = self._lists.metrics
        b_layers = _build_layers(adjacency).selectExpr(
            *("id AS b", "layer AS b_layer"),
            *(
                f"array_remove({side}, id) AS b_{side}"
                for side in ("followees", "followers")
            ),
        )
        id_bytes = estimate_table_bytes(
            adjacency.select("id"), 2 * metrics["entries"], self._widest_id
        )
        cost = metrics["entries"] + metrics["work"] / _ENTRIES_PER_ROW
        batches = _runs(adjacency)
        repartitioned = batches.repartition(
            estimate_task_count(self._spark, cost), "id", "layer", "first"
        )
        if fits_broadcast(
            self._spark, id_bytes + _BYTES_PER_LAYER * metrics["layers"], self._strategy
        ):
            joined = _build_probes(repartitioned).join(broadcast(b_layers), "b")
        else:
            is_dense = metrics["work"] > _DENSE_WORK_PER_ENTRY * metrics["entries"]
            probes = _build_probes(repartitioned if is_dense else batches)
            candidates = probes.where("size(a_followers) > 0 OR size(a_followees) > 0")
            joined = self._split_by_work(cost).join(candidates, b_layers, "inner")
        forward = self._rotations("forth") * _intersection_size(
            "a_followers", "b_followees"
        )
        backward = self._rotations("back") * _intersection_size(
            "a_followees", "b_followers"
        )
        return joined.select((forward + backward).alias("walks"))

    @property
    def _widest_id(self) -> int:
        return self._accounts.metrics["widest"]

    def _as_closing(self, copies: Column, indicator: Column | None = None) -> Column:
        """Return a closing edge's weight: ``copies`` for an inner join, else ``indicator`` or 1."""
        return (
            copies
            if self._counts_closing_copies
            else lit(1) if indicator is None else indicator
        )

    def _rotations(self, copies_col: str) -> Column:
        """Return the walk count per common neighbour of two layers, over all three rotations."""
        x = col(copies_col)
        layer_cols = ("a_layer", "b_layer")
        y, z = (expr(f"shiftleft(1L, greatest({layer}, 0))") for layer in layer_cols)
        y_is_base, z_is_base = (expr(f"int({layer} = {_BASE})") for layer in layer_cols)
        weight = self._as_closing
        return (
            x * y * weight(z, z_is_base)
            + y * z * weight(x)
            + z * x * weight(y, y_is_base)
        )

    def _build_lists(self, tied: DataFrame) -> DataFrame:
        forward = col("forth")
        backward = col("back")
        weight = self._as_closing

        def count_loop_walks(loops: Column) -> Column:
            closed_by_tie = loops * (
                forward * weight(backward) + backward * weight(forward)
            )
            walks = closed_by_tie + forward * backward * weight(loops)
            return when(least(loops, forward, backward) > 0, walks).otherwise(0)

        oriented = (
            self._with_ends(tied)
            .withColumn("keep", expr("src_degree <= dst_degree"))
            .withColumn(
                "looped_walks",
                count_loop_walks(col("src_loops")) + count_loop_walks(col("dst_loops")),
            )
            .selectExpr(
                "if(keep, src, dst) AS id",
                "least(src_degree, dst_degree) AS degree",
                """struct(greatest(src_degree, dst_degree), if(keep, dst, src) AS other,
                          if(keep, forth, back) AS forth, if(keep, back, forth) AS back) entry""",
                "looped_walks",
            )
        )
        max_duplicates = "greatest(array_max(list.forth), array_max(list.back)) - 1"
        # Repartition first, because collect_list gains nothing from map-side aggregation.
        return (
            oriented.repartition(
                estimate_task_count(self._spark, self._accounts.metrics["ends"]), "id"
            )
            .groupBy("id", "degree")
            .agg(
                expr("sort_array(collect_list(entry)) list"),
                expr("sum(looped_walks) walks"),
            )
            .selectExpr(
                *("id", "degree", "walks AS looped_walks"),
                *("list.other AS others", "list.forth AS forths", "list.back AS backs"),
                f"if({max_duplicates} = 0, {_BASE}, length(bin({max_duplicates})) - 1) AS top_layer",
            )
        )

    def _with_ends(self, tied: DataFrame) -> DataFrame:
        """Add each endpoint's ``degree`` and ``loops``; both are 0 unless ``_IS_NOTABLE`` holds."""
        metrics = self._accounts.metrics
        notable = self._accounts.df.where(_IS_NOTABLE)
        size_bytes = estimate_table_bytes(notable, metrics["notable"], self._widest_id)
        for endpoint in ("src", "dst"):
            lookup_df = notable.toDF(
                endpoint, f"{endpoint}_degree", f"{endpoint}_loops"
            )
            if fits_broadcast(self._spark, size_bytes, self._strategy):
                tied = tied.join(broadcast(lookup_df), endpoint, "left")
            else:
                key_counts = notable.selectExpr(
                    f"id AS {endpoint}", "degree AS left_rows", "1 AS right_rows"
                )
                grid = SkewJoinGrid(
                    key_counts, [endpoint], metrics["ends"], metrics["most"]
                )
                tied = grid.join(tied, lookup_df, "left")
        return tied.fillna(0, tied.drop("src", "dst").columns)

    def _split_by_work(self, cost: float) -> SkewJoinGrid:
        """Build the skew join grid for the probe join, weighted by the cost per account.

        An account is probed at most once per edge, and each probe scans its whole adjacency list.
        """
        accounts = self._accounts
        scan_cost = f"(top_layer - ({_BASE}) + 1) * degree * size(others) DIV {_ENTRIES_PER_ROW}"
        costs = accounts.df.select("id", "degree").union(
            self._lists.df.selectExpr("id", scan_cost)
        )
        key_costs = costs.groupBy(col("id").alias("b")).agg(
            F.sum("degree").alias("left_rows")
        )
        max_cost = (
            accounts.metrics["most"]
            + self._lists.metrics["most_work"] / _ENTRIES_PER_ROW
        )
        total_cost = accounts.metrics["ends"] + cost
        return SkewJoinGrid(
            key_costs.withColumn("right_rows", lit(1)), ["b"], total_cost, max_cost
        )


def _build_layers(lists: DataFrame) -> DataFrame:
    """Explode each list by ``layer`` and split by direction, padding absent ties with ``id``."""

    def build_neighbors_sql(copies: str) -> str:
        in_layer = f"n > 0 AND (layer = {_BASE} OR bit_get(n - 1, layer) = 1)"
        return f"zip_with(others, {copies}, (other, n) -> if({in_layer}, other, id))"

    return lists.selectExpr(
        "*", f"explode(sequence({_BASE}, top_layer)) AS layer"
    ).selectExpr(
        *("id", "others", "forths", "backs", "layer"),
        *(
            f"{build_neighbors_sql('forths')} AS followees",
            f"{build_neighbors_sql('backs')} AS followers",
        ),
    )


def _runs(lists: DataFrame) -> DataFrame:
    """Replicate each layer per batch of ties starting at ``first``, to limit the work per row."""
    batch_offsets = (
        f"explode(sequence(0, size(others) - 2, {_PROBES_PER_RUN})) AS first"
    )
    return _build_layers(lists.where("size(others) > 1")).selectExpr("*", batch_offsets)


def _build_probes(runs: DataFrame) -> DataFrame:
    """Return one row per tie, with the higher-ranked neighbours that could close a cycle on it."""

    def build_candidates_sql(side: str, copies: str) -> str:
        suffix = f"array_remove(slice({side}, at + 2, size(others)), id)"
        return f"if({copies}[at] > 0, {suffix}, NULL) AS a_{side}"

    last_index = f"least(first + {_PROBES_PER_RUN - 1}, size(others) - 2)"
    return runs.selectExpr(
        "*", f"explode(sequence(first, {last_index})) AS at"
    ).selectExpr(
        *("id AS a", "others[at] AS b", "forths[at] AS forth", "backs[at] AS back"),
        *(
            "layer AS a_layer",
            build_candidates_sql("followers", "forths"),
            build_candidates_sql("followees", "backs"),
        ),
    )


def _intersection_size(left: str, right: str) -> Column:
    """Return the intersection size of two array columns, where ``left`` may be null.

    Spark hashes the second array and every result element, so the shorter array goes second. If a
    sampled element suggests that the arrays mostly overlap, the set difference is counted instead.
    """
    shorter = f"if(size({left}) < size({right}), {left}, {right})"
    longer = f"if(size({left}) < size({right}), {right}, {left})"
    return expr(f"""CASE WHEN {left} IS NULL OR size({shorter}) = 0 THEN 0
                 WHEN array_contains({shorter}, {longer}[0])
                 THEN size({longer}) - size(array_except({longer}, {shorter}))
                 ELSE size(array_intersect({longer}, {shorter})) END""")
