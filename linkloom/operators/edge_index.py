"""Edges bucketed by source vertex, so that a search reads only the edges leaving its frontier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, expr, xxhash64
from pyspark.sql.types import DataType

from linkloom.plans.buckets import ROWS_PER_PAGE, BucketSpec
from linkloom.plans.joins import TILES_PER_TASK
from linkloom.plans.lineage import Snapshot
from linkloom.plans.pruning import MAX_IN_LIST_KEYS, build_in_list
from linkloom.plans.rows import create_small_df

_SUMMARY_SCHEMA = (
    "columns string, edge_count long, vertex_count long, layers array<string>, buckets int, "
    "has_hubs boolean"
)


@dataclass(frozen=True)
class EdgeIndex:
    """Deduplicated edges in ``buckets`` on shared storage, sorted by a hash of ``src``.

    That hash is the bucket key, called the edge's *slot*. A vertex with more edges than the average
    bucket is salted across multiple slots, and there are fewer such ``hubs`` than buckets. Edges in
    different ``layers`` are keyed separately.
    """

    folder: str
    edges: DataFrame
    edge_count: int
    vertex_count: int
    layers: Sequence[str]
    buckets: int
    hubs: DataFrame | None

    @classmethod
    def build(
        cls,
        edges: DataFrame,
        degrees: Snapshot,
        layers: Sequence[str],
        buckets: int,
        folder: str,
    ) -> EdgeIndex:
        """Build the index and write it to ``folder``.

        ``degrees`` holds each ``id``'s ``out_degree``, with their sum and maximum as the ``total``
        and ``peak`` metrics.
        """
        # Cast ids to one type, since equal integers of different widths hash differently.
        id_type = degrees.df.schema["id"].dataType
        edges = edges.withColumns(
            {endpoint: col(endpoint).cast(id_type) for endpoint in ("src", "dst")}
        )
        hubs = None
        edges_per_bucket = degrees.metrics["total"] / buckets
        if degrees.metrics["peak"] > edges_per_bucket:
            num_slots = ceil(col("out_degree") * TILES_PER_TASK / edges_per_bucket)
            hubs = degrees.df.where(col("out_degree") > edges_per_bucket).select(
                "id", num_slots
            )
            hubs.toDF("src", "_slots").write.parquet(f"{folder}/hubs")
            hubs = edges.sparkSession.read.parquet(f"{folder}/hubs")
            # Duplicate edges share a slot even when salted, so deduplicate before repartitioning.
            edges = edges.distinct()
        bucket_spec = _layout(buckets, layers)
        keyed_edges = _assign_slots(edges, layers, hubs, "pmod(xxhash64(dst), _slots)")
        stored = bucket_spec.write(
            bucket_spec.partitioned(keyed_edges).distinct(), f"{folder}/edges"
        )
        return cls(folder, stored.df, stored.rows, degrees.rows, layers, buckets, hubs)

    def keep(self) -> None:
        """Write the metadata that ``open`` needs, so that other applications can use the index."""
        counts = self.edge_count, self.vertex_count
        metadata = (*counts, list(self.layers), self.buckets, self.hubs is not None)
        summary = create_small_df(
            self._spark, [(self.edges.schema.toDDL(), *metadata)], _SUMMARY_SCHEMA
        )
        summary.coalesce(1).write.parquet(f"{self.folder}/summary")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> EdgeIndex:
        summary = spark.read.parquet(f"{folder}/summary").first()
        schema, *counts, layers, buckets, has_hubs = summary
        edges = _layout(buckets, layers).read(spark, f"{folder}/edges", schema)
        hubs = spark.read.parquet(f"{folder}/hubs") if has_hubs else None
        return cls(folder, edges, *counts, layers, buckets, hubs)

    def send(self, state: DataFrame, row_count: int) -> DataFrame:
        """Join each row of ``state`` to the outgoing edges of its ``id``, renamed to ``src``.

        Only the state is shuffled. If its ``row_count`` is small, its slots are pushed down as an
        IN filter, so the scan skips the files of other buckets and the pages of other slots.
        """
        src_state = state.withColumnRenamed("id", "src")
        edges = self.edges
        src_state = _assign_slots(
            src_state, self.layers, self.hubs, "explode(sequence(0L, _slots - 1))"
        )
        num_pages = max(self.buckets, self.edge_count / ROWS_PER_PAGE)
        if row_count <= min(MAX_IN_LIST_KEYS, num_pages / 2):
            src_state = src_state.coalesce(1)
            if slots := build_in_list(src_state, "_slot"):
                edges = edges.where(f"_slot IN {slots}")
        partitioned_state = src_state.repartition(self.buckets, "_slot")
        return partitioned_state.join(
            edges.hint("merge"), ["_slot", "src", *self.layers]
        ).drop("_slot")

    @property
    def id_type(self) -> DataType:
        """The data type required for the ids in any state DataFrame."""
        return self.edges.schema["src"].dataType

    @property
    def _spark(self) -> SparkSession:
        return self.edges.sparkSession


def _layout(buckets: int, layers: Sequence[str]) -> BucketSpec:
    return BucketSpec(buckets, ["_slot"], ["src", *layers])


def _assign_slots(
    df: DataFrame, layers: Sequence[str], hubs: DataFrame | None, salt_expr: str
) -> DataFrame:
    if hubs is None:
        return df.withColumn("_slot", xxhash64("src", *layers))
    return (
        df.join(broadcast(hubs), "src", "left")
        .fillna(1, ["_slots"])
        .withColumn("_pick", expr(salt_expr))
        .select(*df.columns, xxhash64("src", *layers, "_pick").alias("_slot"))
    )
