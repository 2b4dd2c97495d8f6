"""A graph that is partitioned once and reused across the joins of an iterative job."""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame

from linkloom.functions.aggregates import max_or_zero, total
from linkloom.operators.degrees import degrees
from linkloom.operators.edge_index import EdgeIndex
from linkloom.operators.edges import with_reversed_edges
from linkloom.plans.joins import SkewJoinGrid
from linkloom.plans.lineage import materialize, scratch_path
from linkloom.plans.rows import count_copies
from linkloom.session import fixed_shuffle_conf


class Graph:
    """Edges partitioned, sorted and cached by follower, so that iterations shuffle only state.

    Duplicate edges are merged, and hub edges are salted across several partitions. The cache is
    only an optimization: lost blocks are recomputed from the input. Use the graph as a context
    manager; ``degrees`` and all operator results remain valid after it exits.

    Within the context, all shuffles use the same partition count as the edges, and adaptive query
    execution is disabled. The partitions are already sized and balanced, and state that was just
    aggregated by vertex can be joined without another shuffle.

    A ``two_way`` graph has forward and reverse layers that are traversed together: state rows with
    ``backward`` set to true follow edges in reverse. Its degrees include both layers.
    ``message_weight`` reduces the partition size for messages larger than a few numbers.
    """

    def __init__(
        self,
        edges: DataFrame,
        extra_vertices: DataFrame | None = None,
        *,
        two_way: bool = False,
        message_weight: float = 1,
    ) -> None:
        edges = with_reversed_edges(edges) if two_way else edges.select("src", "dst")
        degree_snapshot = materialize(
            degrees(edges, extra_vertices),
            total=total("out_degree"),
            peak=max_or_zero("out_degree"),
        )
        self._input = edges
        self._counted = degree_snapshot
        self.degrees = degree_snapshot.df
        self.vertex_count = degree_snapshot.rows
        self.layers = ["backward"] if two_way else []
        key_counts = degree_snapshot.df.selectExpr(
            "id AS src", "out_degree AS left_rows", "1 AS right_rows"
        )
        self._split = SkewJoinGrid(
            key_counts, ["src"], **degree_snapshot.metrics, row_weight=message_weight
        )
        self._keys = ["src", *self.layers, *self._split.salt]
        # Duplicates of an edge all go to the same task, so merge them first when keys are skewed.
        # Otherwise merge them after partitioning, which avoids an extra shuffle.
        if self._split.salt:
            partitioned_edges = self._split.left(count_copies(edges), self.layers)
        else:
            partitioned_edges = count_copies(self._split.left(edges, self.layers))
        self._edges = partitioned_edges.sortWithinPartitions(*self._keys)
        self._undo = ExitStack()

    def __enter__(self) -> Graph:
        with ExitStack() as stack:
            stack.enter_context(
                fixed_shuffle_conf(self._edges.sparkSession, self._split.tasks)
            )
            stack.callback(self._edges.persist().unpersist)
            self._undo = stack.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self._undo.close()

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse across iterations, and unpersist it when the context exits."""
        self._undo.callback(df.persist().unpersist)
        return df

    @cached_property
    def index(self) -> EdgeIndex:
        """The edge index for graph searches. It is written on first use and needs no cache."""
        return self.index_into(scratch_path(self._input.sparkSession))

    def index_into(self, path: str) -> EdgeIndex:
        return EdgeIndex.build(
            self._input, self._counted, self.layers, self._split.tasks, path
        )

    @property
    def vertices(self) -> DataFrame:
        return self.degrees.select("id")

    def vertices_among(self, ids: DataFrame) -> DataFrame:
        """Return the distinct vertices that appear in ``ids``."""
        return self.vertices.join(ids.select("id").distinct(), "id", "left_semi")

    def send(self, state: DataFrame) -> DataFrame:
        """Join each ``state`` row to the distinct outgoing edges of its ``id`` in the same layer.

        The result has ``src``, ``dst``, the edge's ``copies`` and the other columns of ``state``.
        """
        senders = state.withColumnRenamed("id", "src")
        # Without salting, Spark reuses the partitioning of state just aggregated by vertex.
        if self._split.salt:
            senders = self._split.right(senders, self.layers)
        return self._edges.join(senders.hint("merge"), self._keys)
