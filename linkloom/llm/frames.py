"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from linkloom.llm.arrays import blocks, byte_lengths
from linkloom.plans.joins import SkewJoinGrid
from linkloom.plans.lineage import FREE_SHUFFLE_FILES, Snapshot, materialize
from linkloom.plans.sizing import fits_broadcast
from linkloom.session import temporary_settings

TEXT_BLOCK_BYTES = 2 * 1024**2
ROW_KEY_BYTES = 32


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text_col: str,
    result_type: str,
    block_bytes: int = TEXT_BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to whole texts in batches of about ``block_bytes``; nulls become empty."""

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        batches = blocks(byte_lengths(texts), block_bytes)
        return pa.concat_arrays([function(texts[batch]) for batch in batches])

    udf = arrow_udf(apply, result_type)
    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    return udf.asNondeterministic()(make_valid_utf8(col(text_col).cast("string")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact, non-null document key that distinguishes texts with the same id."""
    return F.struct(
        xxhash64(id_col).alias("id_hash"), xxhash64(text_col).alias("text_hash")
    )


def join_lookup(
    docs: DataFrame,
    key: Column,
    lookup: DataFrame,
    lookup_bytes: float,
    how: str = "left",
) -> DataFrame:
    """Join wide rows on ``key`` to ``lookup``, whose first column is its unique join key.

    Broadcast the lookup table if the measured ``lookup_bytes`` allow it, so ``docs`` isn't shuffled.
    Otherwise use a shuffle hash join to avoid sorting, and let AQE split skewed partitions.
    """
    key_col = unique_column_name(docs, "_key")
    value_cols = lookup.columns[1:]
    build_side = lookup.select(
        col(lookup.columns[0]).alias("key"), F.struct(*value_cols).alias("facts")
    )
    build_side = build_side.toDF(key_col, unique_column_name(docs, "_facts"))
    can_broadcast = fits_broadcast(docs.sparkSession, lookup_bytes)
    joined = docs.withColumn(key_col, key).join(
        build_side.hint("broadcast" if can_broadcast else "shuffle_hash"), key_col, how
    )
    return with_struct_fields(joined, col(build_side.columns[1])).drop(
        *build_side.columns
    )


def plan_key_split(
    key_counts: Snapshot, on: Sequence[str], num_rows: int, row_weight: float = 1
) -> SkewJoinGrid:
    """Plan a skew-aware lookup join for ``num_rows`` rows.

    ``key_counts`` holds ``left_rows`` per key and their maximum as the ``peak`` metric. The join
    uses at least ``spark.sql.shuffle.partitions`` tasks.
    """
    min_partitions = int(
        key_counts.df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_key = key_counts.df.withColumn("right_rows", lit(1))
    return SkewJoinGrid(
        rows_per_key,
        on,
        num_rows,
        key_counts.metrics["peak"],
        row_weight,
        min_partitions,
    )


def materialize_and_free_shuffle(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``df`` and immediately free its upstream shuffle files."""
    with temporary_settings(df.sparkSession, FREE_SHUFFLE_FILES):
        return materialize(df, **metrics)
