"""Equi-joins that stay balanced when join keys are skewed.

These joins broadcast a side when its measured size allows. Otherwise they shuffle, first salting
any key that would overload a task across several tasks. Adaptive query execution alone is not
enough: it detects skew by input size, whereas a hub's cost comes from its output size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sqrt,
)

from linkloom.functions import aggregates
from linkloom.plans.lineage import Snapshot, materialize
from linkloom.plans.sizing import (
    MAX_ROWS_PER_TASK,
    MAX_TASKS,
    Strategy,
    fits_broadcast,
    estimate_table_bytes,
    estimate_task_count,
)

# Tiles are smaller than a task's share of the work, so that one task can take several of them.
TILES_PER_TASK = 4

_TYPICAL_FAN_OUT = 10


class SkewJoinGrid:
    """Salts each hot key to split its join work into a grid of tiles.

    A left row is replicated across one grid row and a right row across one grid column, so every
    pair is joined in exactly one tile. A key is hot when it exceeds one task's share of the total
    cost. There are therefore fewer hot keys than ``sizing.MAX_TASKS``, so they can always be
    broadcast.

    ``key_counts`` has one row per key with its ``left_rows`` and ``right_rows``. ``peak`` is their
    largest product, and ``total`` is an upper bound on the sum of the products. ``row_weight`` is
    the cost of a row relative to an ordinary one, and ``min_tasks`` is the minimum task count
    regardless of input size.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        on: Sequence[str],
        total: float,
        peak: float,
        row_weight: float = 1,
        min_tasks: int = 1,
    ) -> None:
        required_tasks = estimate_task_count(
            key_counts.sparkSession, total * row_weight
        )
        self.tasks = max(required_tasks, min(min_tasks, MAX_TASKS))
        self._on = list(on)
        cost_per_task = total / self.tasks
        self.salt = ["_task", "_tile"] if peak > cost_per_task else []
        if not self.salt:
            return
        left_rows = col("left_rows")
        right_rows = col("right_rows")
        num_tiles = ceil(_join_cost() * TILES_PER_TASK / cost_per_task)
        height = least(
            ceil(sqrt(left_rows / right_rows * num_tiles)), num_tiles, left_rows
        )
        width = least(ceil(num_tiles / height), right_rows)
        hot_keys = key_counts.where(_join_cost() > cost_per_task)
        self._grids = materialize(
            hot_keys.select(*on, height.alias("_height"), width.alias("_width"))
        )

    def left(self, df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Partition ``df`` as the left side of a join on the keys, ``extra_keys`` and ``salt``."""
        return self._placed(
            df, extra_keys, _pick(df, "_height"), _explode_salts_sql("_width")
        )

    def right(self, df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Partition ``df`` as the right side of a join on the keys, ``extra_keys`` and ``salt``."""
        return self._placed(
            df, extra_keys, _explode_salts_sql("_height"), _pick(df, "_width")
        )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        keys = [*self._on, *self.salt]
        return (
            self.left(left)
            .join(self.right(right).hint("merge"), keys, how)
            .drop(*self.salt)
        )

    def _placed(
        self, df: DataFrame, extra_keys: Sequence[str], row_salt: str, col_salt: str
    ) -> DataFrame:
        if not self.salt:
            return df.repartition(self.tasks, *self._on, *extra_keys)
        # Assign a key's tiles to consecutive partitions; hash partitioning would cause collisions.
        partition_id = f"int(pmod(hash({_quote_columns(self._on)}) + _tile, {self.tasks})) AS _task"
        return (
            df.join(broadcast(self._grids.df), self._on, "left")
            .selectExpr("*", f"{row_salt} AS _row", f"{col_salt} AS _column")
            .select(*df.columns, expr("_row * coalesce(_width, 1) + _column AS _tile"))
            .selectExpr("*", partition_id)
            .repartitionById(self.tasks, "_task")
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    table_rows: int,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    strategy: Strategy = "auto",
    widest_value: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    For a semi or anti join, the keys of ``table`` must be distinct.

    ``table_rows`` is a measured upper bound on the row count of ``table``, and ``widest_value``
    bounds the byte length of its string values, if any. When few keys are looked up in a large
    table, only the matching rows are shuffled. Identical rows go to the same task, so collapse
    duplicates first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    spark = rows.sparkSession
    if fits_broadcast(
        spark, estimate_table_bytes(table, table_rows, widest_value), strategy
    ):
        return rows.join(broadcast(table), keys, how)
    key_counts = _count_lookups(rows, keys)
    lookup_keys = key_counts.df.select(*keys)
    if fits_broadcast(
        spark, estimate_table_bytes(lookup_keys, key_counts.rows), strategy
    ):
        table = table.join(broadcast(lookup_keys), keys, "left_semi")
    grid = SkewJoinGrid(
        key_counts.df,
        keys,
        key_counts.metrics["total"] + table_rows,
        key_counts.metrics["peak"],
    )
    if how in ("inner", "left"):
        return grid.join(rows, table, how)
    # Spark would push a semi or anti join below the repartition, shuffling ``rows`` twice.
    flagged = grid.join(rows, table.select(*keys, lit(True).alias("_found")), "left")
    return flagged.where(isnull("_found") == (how == "left_anti")).drop("_found")


def lookup_join_endpoints(
    pairs: DataFrame,
    table: DataFrame,
    table_rows: int,
    how: Literal["inner", "left"] = "inner",
    strategy: Strategy = "auto",
) -> DataFrame:
    """Join a table keyed by ``id`` to ``src`` and ``dst``, adding ``src_*`` and ``dst_*`` columns.

    Equivalent to two ``lookup_join`` calls, but detects hot keys once for both joins.
    """
    lookups = {
        endpoint: table.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in table.columns
            )
        )
        for endpoint in ("src", "dst")
    }
    if fits_broadcast(
        pairs.sparkSession, estimate_table_bytes(table, table_rows), strategy
    ):
        for endpoint, lookup_df in lookups.items():
            pairs = pairs.join(broadcast(lookup_df), endpoint, how)
        return pairs
    key_counts = _count_lookups(
        pairs.select(explode(array(*lookups)).alias("id")), ["id"]
    )
    total_cost = key_counts.metrics["total"] + table_rows
    for endpoint, lookup_df in lookups.items():
        grid = SkewJoinGrid(
            key_counts.df.withColumnRenamed("id", endpoint),
            [endpoint],
            total_cost,
            key_counts.metrics["peak"],
        )
        pairs = grid.join(pairs, lookup_df, how)
    return pairs


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    left_rows: int,
    right_rows: int,
    strategy: Strategy = "auto",
    count_output: Callable[[], int] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join.

    A shuffle is sized by the exact output row count. ``left_rows`` and ``right_rows`` are measured
    upper bounds. Identical rows go to the same task, so collapse or number duplicates first. If the
    output may be far larger than both inputs, pass ``count_output`` to size a broadcast join's
    tasks as well.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(
        left.sparkSession, estimate_table_bytes(right, right_rows), strategy
    ):
        return _repartition_for_output(left, left_rows, count_output).join(
            broadcast(right), keys
        )
    if fits_broadcast(
        left.sparkSession, estimate_table_bytes(left, left_rows), strategy
    ):
        return broadcast(left).join(right, keys)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionByName(
        right.select(*keys, lit(False).alias("_left"))
    )
    # Unmatched keys still have to be read by a task, so count at least one row per side.
    key_counts = tagged_keys.groupBy(*keys).agg(
        greatest(count_if("_left"), lit(1)).alias("left_rows"),
        greatest(count_if(~col("_left")), lit(1)).alias("right_rows"),
    )
    stats = _materialize_load_stats(key_counts)
    return SkewJoinGrid(stats.df, keys, **stats.metrics).join(left, right, "inner")


def _repartition_for_output(
    df: DataFrame, rows: int, count_output: Callable[[], int] | None
) -> DataFrame:
    """Repartition an input, which may be a single file, to suit the join's output size."""
    output_rows = count_output() if count_output else rows * _TYPICAL_FAN_OUT
    if rows > MAX_ROWS_PER_TASK and output_rows <= rows * _TYPICAL_FAN_OUT:
        return df
    return df.repartition(
        estimate_task_count(df.sparkSession, max(rows, output_rows)), *df.columns
    )


def _count_lookups(rows: DataFrame, keys: Sequence[str]) -> Snapshot:
    key_counts = rows.groupBy(*keys).agg(count("*").alias("left_rows"))
    return _materialize_load_stats(key_counts.withColumn("right_rows", lit(1)))


def _materialize_load_stats(key_counts: DataFrame) -> Snapshot:
    return materialize(
        key_counts,
        total=aggregates.total(_join_cost()),
        peak=aggregates.max_or_zero(_join_cost()),
    )


def _join_cost() -> Column:
    return col("left_rows").cast("double") * col("right_rows")


def _pick(df: DataFrame, size: str) -> str:
    return f"if({size} > 1, pmod(xxhash64({_quote_columns(df.columns)}), {size}), 0)"


def _explode_salts_sql(size: str) -> str:
    return f"explode(sequence(0, coalesce({size}, 1) - 1))"


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
