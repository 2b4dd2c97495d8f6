"""Test helpers for collecting results, inspecting query plans and comparing against DuckDB."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.warehouse import SCHEMAS

BROADCAST_ROWS = ("BroadcastExchangeExec", "numOutputRows")
SHUFFLED_ROWS = ("ShuffleExchangeExec", "shuffleRecordsWritten")
SHUFFLE_TASKS = ("ShuffleExchangeExec", "numPartitions")
SCANNED_ROWS = ("FileSourceScanExec", "numOutputRows")
SORT_FALLBACK_TASKS = ("ObjectHashAggregateExec", "numTasksFallBacked")
_TRACKED_METRICS = (
    BROADCAST_ROWS,
    SHUFFLED_ROWS,
    SHUFFLE_TASKS,
    SCANNED_ROWS,
    SORT_FALLBACK_TASKS,
)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first. Timestamps are in UTC."""
    table = df.toArrow()
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def collect_by_id(df: DataFrame) -> dict:
    """Return a dict mapping the first column, which must be unique, to the remaining column(s)."""
    records = rows(df)
    by_id = {
        key: values[0] if len(values) == 1 else tuple(values)
        for key, *values in records
    }
    assert len(by_id) == len(records)
    return by_id


def read_output_lines(folder: str | Path) -> list[str]:
    return sorted(
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().split()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_metrics(df: DataFrame) -> Iterator[tuple[str, dict[str, int]]]:
    """Execute ``df`` and yield the type and metrics of each node in its final physical plan."""
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for node_type, node in iter_plan_nodes(df):
        yield node_type, {
            name: metric.value() for name, metric in as_java(node.metrics()).items()
        }


def iter_plan_nodes(df: DataFrame) -> Iterator[tuple[str, JavaObject]]:
    df.collect()
    queue = [df._jdf.queryExecution().executedPlan()]
    for node in queue:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            queue.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            queue.append(node.plan())
        else:
            children = node.children()
            queue.extend(map(children.apply, range(children.size())))
            yield node_type, node


def count_scanned_rows(df: DataFrame) -> int:
    return sum(
        m["numOutputRows"]
        for node_type, m in iter_plan_metrics(df)
        if node_type == "FileSourceScanExec"
    )


def rows_shuffled(df: DataFrame) -> int:
    return sum(
        metrics.get("shuffleRecordsWritten", 0) for _, metrics in iter_plan_metrics(df)
    )


def connect_duckdb(warehouse: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{warehouse}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, warehouse: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query.

    Row order is ignored, and floating-point values are compared to nine significant digits.
    """
    with connect_duckdb(warehouse) as connection:
        actual, expected = connection.from_arrow(result.toArrow()), connection.sql(sql)
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        actual, expected = _to_sorted_arrow(actual), _to_sorted_arrow(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-15
            )
        else:
            assert actual[name].equals(expected[name]), name


def _to_sorted_arrow(relation: duckdb.DuckDBPyRelation) -> pa.Table:
    sort_columns = sorted(
        zip(relation.columns, relation.types), key=lambda c: str(c[1]) == "DOUBLE"
    )
    return relation.order(
        ", ".join(f'"{name}"' for name, _ in sort_columns)
    ).to_arrow_table()


@contextmanager
def stored_steps(
    spark: SparkSession,
) -> Iterator[defaultdict[tuple[str, str], list[int]]]:
    """Capture plan metrics for each snapshot in the block, keyed by node type and metric name."""
    df_class = type(spark.range(0))
    metrics = defaultdict(list)
    original_observe = df_class.observe

    def measure_and_observe(df, *args):
        for node_type, node in iter_plan_nodes(df.select("*")):
            for key in filter(lambda key: key[0] == node_type, _TRACKED_METRICS):
                metrics[key].append(node.metrics().apply(key[1]).value())
        return original_observe(df, *args)

    with patch.object(df_class, "observe", measure_and_observe):
        yield metrics
