"""Mix sources to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, using inverse transform sampling on a hash of
the document. Documents are sampled independently, so a source that dominates the corpus needs no
ranking, and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    when,
)

from linkloom.functions.hashing import uniform_hash
from linkloom.llm.frames import (
    join_lookup,
    unique_column_name,
    materialize_and_free_shuffle,
)
from linkloom.plans.lineage import Snapshot

SIZE_PER_TASK = 32 * 1024**2
COPIES_PER_RUN = 1_000

_TAIL_DEVIATIONS = 9


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return target weights by source name. Unlisted sources get weight 0 and are excluded."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def tempered_weights(exponent: float) -> Column:
    """Weight each source by ``size ** exponent``: 1 keeps the proportions, 0 makes them uniform."""
    return F.pow("size", exponent)


def mix_sources(
    docs: DataFrame,
    weights: Column,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample and shuffle documents so that each source gets its target share of the characters.

    ``weights`` is an expression over ``source`` and ``size`` and need not sum to 1. The expected
    output size is ``epochs`` times the input size. Adds the source's ``repetition_rate``, a
    zero-based ``copy_no``, and a ``shuffle_key`` in [0, 1) that is sorted in ascending order within
    and across partitions.

    Null is treated as a separate source. Null or empty text counts as one character, and very long
    text is weighted and copied without truncation. Rows with the same id and text get the same copy
    count. The result is empty if the input is empty or no weight is positive. Negative or infinite
    weights raise ``ValueError``.
    """
    if epochs < 0:
        raise ValueError("epochs must not be negative")
    spark = docs.sparkSession
    doc_size = greatest(length(text_col), lit(1))
    source_sizes = docs.groupBy(col(source_col).alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    rates, target_size = _compute_sampling_rates(
        source_sizes.withColumn("weight", weights), epochs
    )

    poisson_col, copies_col, run_col = (
        unique_column_name(docs, name) for name in ("_poisson", "_copies", "_run")
    )
    join_key = struct(col(source_col).alias("source"))
    rate_lookup = rates.df.select(
        struct("source").alias("key"), "repetition_rate", "poisson"
    )
    rate_lookup = rate_lookup.withColumnRenamed("poisson", poisson_col)
    docs_with_rates = join_lookup(
        docs, join_key, rate_lookup, rates.metrics["bytes"] or 0
    )

    docs_with_draws = docs_with_rates.withColumn(
        copies_col, uniform_hash(seed, id_col, text_col)
    )
    cdf_prefix = F.filter(col(poisson_col)["cdf"], lambda prob: prob <= col(copies_col))
    runs = (
        docs_with_draws.withColumn(
            copies_col, col(poisson_col)["least"] + size(cdf_prefix)
        )
        .drop(poisson_col)
        .withColumn(
            run_col, explode(_exclusive_range(lit(0), col(copies_col), COPIES_PER_RUN))
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(target_size / SIZE_PER_TASK)
    )
    if (rates.metrics["peak"] or 0) > COPIES_PER_RUN:
        runs = runs.repartition(num_partitions, id_col, run_col)
    copy_numbers = _exclusive_range(
        col(run_col), least(col(run_col) + COPIES_PER_RUN, col(copies_col)), 1
    )
    # Uniform keys have known partition bounds, which avoids the sampling pass of a global sort.
    return (
        runs.withColumn("copy_no", explode(copy_numbers))
        .drop(copies_col, run_col)
        .withColumn("shuffle_key", uniform_hash(seed, "copy_no", id_col, text_col))
        .repartitionById(
            num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key", id_col, "copy_no")
    )


def poisson_table(mean: float) -> dict:
    """Return the Poisson CDF starting at the count ``least``, with negligible tails truncated."""
    half_width = _TAIL_DEVIATIONS * (math.sqrt(mean) + 1)
    counts = np.arange(
        max(0, math.floor(mean - half_width)),
        math.ceil(mean + half_width) if mean else 1,
    )
    log_weights = np.concatenate(([0.0], np.cumsum(np.log(mean / counts[1:]))))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return {"least": counts[0], "cdf": cumulative[:-1] / cumulative[-1]}


def _compute_sampling_rates(
    source_weights: DataFrame, epochs: float
) -> tuple[Snapshot, float]:
    """Return each source's rate and ``poisson_table``, along with the target output size."""
    is_invalid = ~col("weight").between(0, np.finfo(float).max.item())
    sources = materialize_and_free_shuffle(
        source_weights,
        size=F.sum("size"),
        weight=F.sum("weight"),
        bad=count_if(is_invalid),
    )
    if sources.metrics["bad"]:
        raise ValueError("weights must be finite and not negative")
    target_size = epochs * (sources.metrics["size"] or 0)
    size_per_weight = target_size / float(sources.metrics["weight"] or 1)
    rate = coalesce("weight", lit(0.0)) * size_per_weight / col("size")

    @arrow_udf("least long, cdf array<double>")
    def build_poisson_tables(means: pa.Array) -> pa.Array:
        arrow_type = pa.struct({"least": pa.int64(), "cdf": pa.list_(pa.float64())})
        return pa.array(map(poisson_table, means.to_pylist()), arrow_type)

    rates = sources.df.select("source", rate.alias("repetition_rate"))
    rates = rates.withColumn("poisson", build_poisson_tables("repetition_rate"))
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    row_bytes = name_bytes + 8 * (size("poisson.cdf") + 8)
    return (
        materialize_and_free_shuffle(
            rates, bytes=F.sum(row_bytes), peak=F.max("repetition_rate")
        ),
        target_size,
    )


def _exclusive_range(start: Column, end: Column, step: int) -> Column:
    return when(start < end, sequence(start.cast("long"), end - 1, lit(step)))
