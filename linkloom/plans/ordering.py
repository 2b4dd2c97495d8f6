"""Running aggregates and row numbering that avoid processing an entire group in one task.

A window function sorts each window partition in a single task. To avoid that bottleneck, rows are
first split into range partitions of similar size. Windows then run within each partition, and one
summary row per group and partition carries the running aggregate across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from linkloom.functions.aggregates import max_or_zero
from linkloom.plans.lineage import materialize


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows, ordered within each group. The sort order must have no ties."""

    _sliced: DataFrame
    _slices: int
    _group: Sequence[str]
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedRows:
        # Range bounds are sampled, so materialize to give every reader the same partition IDs.
        partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        snapshot = materialize(partitioned_df, last=max_or_zero("_slice"))
        return cls(snapshot.df, snapshot.metrics["last"] + 1, group_by, order_by)

    @property
    def df(self) -> DataFrame:
        return self._sliced.drop("_slice")

    def where(self, condition: Column) -> OrderedRows:
        """Filter by ``condition`` and materialize the result to avoid recomputing earlier steps."""
        return replace(self, _sliced=materialize(self._sliced.where(condition)).df)

    def sum_before(self, **value_exprs: Column) -> OrderedRows:
        """Add each expression's sum over the group's preceding rows (0 for the first row)."""
        running_sums_df = self._over_earlier_rows(F.sum, value_exprs).fillna(
            0, list(value_exprs)
        )
        return replace(self, _sliced=running_sums_df)

    def max_before(self, **value_exprs: Column) -> OrderedRows:
        """Add each expression's max over the group's preceding rows (null for the first row)."""
        return replace(self, _sliced=self._over_earlier_rows(F.max, value_exprs))

    def _over_earlier_rows(
        self, agg_fn: Callable[[str], Column], value_exprs: dict[str, Column]
    ) -> DataFrame:
        def build_running_aggs(
            partition_by: Sequence[str], *order_by: Column | str
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_by).orderBy(*order_by)
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {name: agg_fn(name).over(preceding_window) for name in value_exprs}

        partition_cols = [*self._group, "_slice"]
        values_df = self._sliced.withColumns(value_exprs)
        prefix_aggs_df = (
            values_df.groupBy(*partition_cols)
            .agg(*(agg_fn(name).alias(name) for name in value_exprs))
            .withColumns(build_running_aggs(self._group, "_slice"))
            .dropna(how="all", subset=list(value_exprs))
        )
        return (
            values_df.withColumn("_real", lit(True))
            .unionByName(
                prefix_aggs_df.withColumn("_real", lit(False)), allowMissingColumns=True
            )
            .repartitionById(self._slices, "_slice")
            .withColumns(build_running_aggs(partition_cols, "_real", *self._order))
            .where("_real")
            .drop("_real")
        )


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``place`` column with the global 1-based row number, ordered by ``order_by``."""
    numbered_df = (
        OrderedRows.of(df, [], order_by).sum_before(place=lit(1).cast("long")).df
    )
    return numbered_df.withColumn("place", col("place") + 1)


def ranked_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task keeps only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")
