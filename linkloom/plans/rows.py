"""Helpers to collapse duplicate rows into counts, expand them, and create small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.sizing import estimate_task_count

COPIES_PER_RUN = 100_000


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_copies(counts_df: DataFrame) -> Snapshot:
    """Explode each row into ``copies`` rows, numbered from 1 in ``copy_no``.

    Rows with very high counts are split into chunks that are expanded across tasks to avoid skew.
    """
    snapshot = materialize(counts_df, total=F.sum("copies"), peak=F.max("copies"))
    total_rows = snapshot.metrics["total"] or 0
    chunk_start = explode(sequence(lit(1), "copies", lit(COPIES_PER_RUN)))
    chunks_df = snapshot.df.withColumn("_first", chunk_start)
    if (snapshot.metrics["peak"] or 0) > COPIES_PER_RUN:
        chunks_df = chunks_df.repartition(
            estimate_task_count(counts_df.sparkSession, total_rows), *chunks_df.columns
        )
    chunk_end = least(col("_first") + (COPIES_PER_RUN - 1), "copies")
    expanded_df = chunks_df.withColumn(
        "copy_no", explode(sequence("_first", chunk_end))
    )
    return replace(snapshot, df=expanded_df.drop("_first", "copies"), rows=total_rows)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. a fitted model) without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
