"""Snapshots that preserve their partitioning, so later joins on the bucket key avoid a shuffle.

They are bucketed Parquet tables on shared storage, sorted by the key. A filter on a single-column
key is pruned to the matching buckets' files, and reads only the pages that can contain the key.

Spark gets bucketing metadata only from its catalog. Each table is registered there only until its
DataFrame is resolved, so nothing is left behind in a shared metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linkloom.plans.lineage import Snapshot, scratch_path
from linkloom.session import temporary_settings

ROWS_PER_PAGE = 2048

# Always use bucketed scans, rely on the sort order of single-file buckets, and reuse the bucketing
# in joins that have additional keys.
READ_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets on ``key``, sorted by ``key`` followed by ``then``."""

    count: int
    key: Sequence[str]
    then: Sequence[str] = ()

    def partitioned(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, path: str, **metrics: Column) -> Snapshot:
        """Write ``df`` to a new path. Call ``partitioned`` first to avoid many files per bucket."""
        options = {
            "path": path,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        writer = df.observe(observation, expr("count(1) AS _rows"), *metric_cols).write
        writer = writer.bucketBy(self.count, *self.key).sortBy(*self.key, *self.then)
        with _temp_table_name(df.sparkSession) as name:
            writer.options(**options).saveAsTable(name, "parquet")
            observed = observation.get
            return Snapshot(
                df.sparkSession.table(name), observed.pop("_rows"), observed, (path,)
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Recursively read all data written with this spec under ``path`` as one bucketed scan."""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({", ".join(self.key)})
                SORTED BY ({", ".join([*self.key, *self.then])})
                INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(name)


class BucketedLog:
    """An append-only bucketed table, stored as parts in the checkpoint directory."""

    def __init__(self, spark: SparkSession, bucket_spec: BucketSpec) -> None:
        self._spark, self._layout = spark, bucket_spec
        self._folder = scratch_path(spark)
        self._superseded: Snapshot | None = None
        self.parts: list[Snapshot] = []

    def append(self, df: DataFrame, **metrics: Column) -> Snapshot:
        self.parts.append(
            self._layout.write(df, f"{self._folder}/{len(self.parts)}", **metrics)
        )
        return self.parts[-1]

    def whole(self) -> Snapshot:
        """Return a snapshot of all parts appended so far."""
        df = self._layout.read(
            self._spark, self._folder, self.parts[0].df.schema.toDDL()
        )
        return Snapshot(df, sum(part.rows for part in self.parts), {}, (self._folder,))

    def compact(self) -> None:
        """Merge all parts bucket by bucket. Old parts stay readable until the next compaction."""
        if self._superseded:
            self._superseded.discard()
        self._superseded = self.whole()
        self._folder, self.parts = scratch_path(self._spark), []
        with temporary_settings(self._spark, READ_SETTINGS):
            self.append(self._superseded.df)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.linkloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
