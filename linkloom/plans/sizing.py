"""Size estimates for choosing task counts and deciding whether to broadcast a table."""

from __future__ import annotations

import math
import re
from contextlib import AbstractContextManager
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BooleanType, DoubleType, IntegralType, TimestampType

from linkloom.session import temporary_settings

Strategy = Literal["auto", "shuffle", "broadcast"]
STRATEGIES: tuple[str, ...] = get_args(Strategy)

ORDINARY_ROW_BYTES = 64
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_TASKS = 100_000
MAX_REQUESTED_BROADCAST_BYTES = 256 * 1024**2

_FIXED_WIDTH_TYPES = (BooleanType, DoubleType, IntegralType, TimestampType)
_BYTE_UNITS = {"": 1, "k": 1024, "m": 1024**2, "g": 1024**3, "t": 1024**4, "p": 1024**5}


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count that limits rows per task and uses all cores given enough data.

    Capped at ``MAX_TASKS``, beyond which tracking shuffle blocks costs more than spilling.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_TASK)
    )
    return min(max(1, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK)), MAX_TASKS)


def task_sizing_conf(spark: SparkSession, rows: float) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions by row count.

    By default, Spark sizes them by compressed bytes. IDs compress so well that a single task can
    end up aggregating or sorting tens of millions of rows.
    """
    num_partitions = str(estimate_task_count(spark, rows))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings)


def estimate_table_bytes(
    df: DataFrame, rows: int, widest_value: int | None = None
) -> float:
    """Return an upper bound on the size in bytes of ``rows`` rows of ``df``.

    Return infinity if ``df`` has variable-width columns and ``widest_value`` is not provided.
    """
    num_variable_cols = sum(
        not isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema
    )
    if num_variable_cols and widest_value is None:
        return math.inf
    return rows * (8 * len(df.schema) + num_variable_cols * (widest_value or 0))


def fits_broadcast(
    spark: SparkSession, size_bytes: float, strategy: Strategy = "auto"
) -> bool:
    """Return whether a table of ``size_bytes`` is small enough to broadcast.

    ``auto`` uses the session's broadcast threshold, ``broadcast`` raises the limit to
    ``MAX_REQUESTED_BROADCAST_BYTES`` and ``shuffle`` never broadcasts.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    if strategy == "shuffle":
        return False
    if strategy == "broadcast":
        return size_bytes <= MAX_REQUESTED_BROADCAST_BYTES
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(number) * _BYTE_UNITS[unit]


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough given ``rows``. For joins without key skew."""
    return (
        broadcast(df)
        if fits_broadcast(df.sparkSession, estimate_table_bytes(df, rows))
        else df
    )
