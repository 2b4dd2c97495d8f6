"""Truncate lineage with Parquet snapshots in the cluster's shared checkpoint directory.

Snapshots survive executor loss, so a node failure requires recomputing at most the current step.
Unlike ``DataFrame.checkpoint``, they are compressed, support column pruning, and give the optimizer
accurate size statistics instead of estimates whose error compounds across iterations.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linkloom.sources.folders import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STEPS_PER_SNAPSHOT = 5

# Delete a snapshot's upstream shuffle files as soon as the snapshot is written.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scratch_roots: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with its row count and the metrics observed during the write."""

    df: DataFrame
    rows: int
    metrics: Mapping[str, Any]
    _paths: tuple[str, ...]

    def succeeded_by(self, df: DataFrame, **metrics: Column) -> Snapshot:
        """Materialize the next iteration's state, then delete this snapshot."""
        next_snapshot = materialize(df, **metrics)
        self.discard()
        return next_snapshot

    def read_by(self, spark: SparkSession) -> Snapshot:
        """Return a snapshot that reads the same files through another Spark session."""
        return replace(self, df=spark.read.schema(self.df.schema).parquet(*self._paths))

    def discard(self) -> None:
        """Delete the files early. Nothing derived from ``df`` may be evaluated afterwards."""
        for path in self._paths:
            HadoopFolder(self.df.sparkSession, path).remove()


def materialize(df: DataFrame, **metrics: Column) -> Snapshot:
    """Write ``df`` to a Parquet snapshot, computing the ``metrics`` aggregates in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark)
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = df.observe(observation, expr("count(1) AS _rows"), *metric_exprs)
    observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    metric_values = observation.get
    snapshot_df = spark.read.schema(df.schema).parquet(path)
    return Snapshot(snapshot_df, metric_values.pop("_rows"), metric_values, (path,))


def union_snapshots(snapshots: Sequence[Snapshot]) -> Snapshot:
    """Combine snapshots with the same schema into one scan to avoid a growing union plan."""
    first_df = snapshots[0].df
    paths = tuple(path for snapshot in snapshots for path in snapshot._paths)
    combined_df = first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)
    return Snapshot(
        combined_df, sum(snapshot.rows for snapshot in snapshots), {}, paths
    )


def repeat(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame], iterations: int
) -> Snapshot:
    """Apply ``step_fn`` for a fixed number of iterations, materializing the state periodically.

    ``step_fn`` must reference its input only once, or the plan grows exponentially between
    snapshots.
    """
    snapshot = None
    for completed in range(0, iterations, STEPS_PER_SNAPSHOT):
        for _ in range(min(STEPS_PER_SNAPSHOT, iterations - completed)):
            state = step_fn(state)
        snapshot = snapshot.succeeded_by(state) if snapshot else materialize(state)
        state = snapshot.df
    return snapshot or materialize(state)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path on shared storage.

    Its contents are deleted when the application, or an enclosing ``scratch_scope``, exits.
    """
    return f"{_scope.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the snapshots created by this thread within the context when it exits.

    Long-running applications should wrap each unit of work in a scope and write its results before
    leaving the scope.
    """
    scope_dir = HadoopFolder(spark, scratch_path(spark))
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_roots:
        root = HadoopFolder(spark, f"{shared_dir}/linkloom-{uuid.uuid4().hex}")
        root.create_until_exit()
        _scratch_roots[cache_key] = root.path
    return _scratch_roots[cache_key]


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
