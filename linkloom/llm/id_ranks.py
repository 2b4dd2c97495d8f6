"""Row numbering within each group, ordered by an integer id, without sorting the rows.

A group's ids are stored as a sparse bitmap that holds only its non-zero 64-bit words. Each task
builds the words for its own rows, and these are merged with bitwise OR. A rank directory stores the
number of set bits before each word, computed as a hierarchical prefix sum over blocks of words
(Jacobson, 1989). A row's position is then a rank query: its word's directory entry plus the
popcount of the bits below its own.

No key in any step has more than ``2 ** BLOCK_BITS`` distinct entries, regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, shiftright

from linkloom.llm.frames import materialize_and_free_shuffle
from linkloom.plans.joins import lookup_join
from linkloom.plans.ordering import OrderedRows
from linkloom.plans.rows import count_copies, expand_copies

BLOCK_BITS = 10

_WORD_INDEX_SQL = "shiftright(id, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(id & 63))"
# A word has more rows than set bits when its ids are null or duplicated.
_HAS_DUPLICATE_IDS_SQL = "n > bit_count(bits)"


def with_positions(df: DataFrame, min_id: int, max_id: int) -> DataFrame:
    """Add each row's zero-based ``position`` in its ``group``, by ``id``, and the group ``size``.

    ``df`` is scanned several times. ``group`` must not be null, and all ids must be between
    ``min_id`` and ``max_id``. Null ids sort first. Ties on id are broken by the remaining columns;
    only rows in a bitmap word with null or duplicate ids are sorted.
    """
    null_word = (min_id >> 6) - 1
    keyed_df = df.withColumn(
        "word", coalesce(expr(_WORD_INDEX_SQL) - null_word, lit(0))
    )
    bitmap_df = keyed_df.groupBy("group", "word").agg(
        expr(f"coalesce(bit_or({_BIT_MASK_SQL}), 0L) AS bits"), count("*").alias("n")
    )
    words = materialize_and_free_shuffle(
        bitmap_df, tied=count_if(expr(_HAS_DUPLICATE_IDS_SQL))
    )
    directory_df = _build_rank_directory(words.df, (max_id >> 6) - null_word)
    rank = expr("before + bit_count(bits & ~shiftleft(-1L, int(id & 63)))")
    if not words.metrics["tied"]:
        ranked_df = keyed_df.join(directory_df, ["group", "word"]).withColumn(
            "position", rank
        )
        return ranked_df.select(*df.columns, "position", "size")

    numbered_df = expand_copies(count_copies(keyed_df)).df
    joined_df = materialize_and_free_shuffle(
        lookup_join(numbered_df, directory_df, ["group", "word"], words.rows)
    ).df
    sort_cols = ["id", *df.drop("group", "id").columns, "copy_no"]
    tied_rows = OrderedRows.of(
        joined_df.where(_HAS_DUPLICATE_IDS_SQL), ["group", "word"], sort_cols
    ).sum_before(skip=lit(1))
    return (
        joined_df.where(f"NOT {_HAS_DUPLICATE_IDS_SQL}")
        .withColumn("position", rank)
        .unionByName(
            tied_rows.df.withColumn("position", expr("before + skip")).drop("skip")
        )
        .select(*df.columns, "position", "size")
    )


def _build_rank_directory(counts_df: DataFrame, max_word_index: int) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``n`` by ``word``, and the group ``size``."""
    blocked_df = counts_df.withColumn("block", shiftright("word", BLOCK_BITS))
    block_window = Window.partitionBy("group", "block").orderBy("word")
    prefix_sum = F.sum("n").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("n")
    if not max_word_index >> BLOCK_BITS:
        full_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return blocked_df.withColumns(
            {"before": prefix_sum, "size": F.sum("n").over(full_window)}
        ).drop("block")
    totals_df = (
        blocked_df.groupBy("group", "block").agg(F.sum("n")).toDF("group", "word", "n")
    )
    parent_directory_df = _build_rank_directory(totals_df, max_word_index >> BLOCK_BITS)
    offsets_df = parent_directory_df.selectExpr(
        "group", "word AS block", "before AS offset", "size"
    )
    joined_df = blocked_df.withColumn("before", prefix_sum).join(
        offsets_df, ["group", "block"]
    )
    return joined_df.withColumn("before", expr("before + offset")).drop(
        "block", "offset"
    )
