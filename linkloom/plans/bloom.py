"""A Bloom filter that drops most rows without a join match before the shuffle.

This is a split block filter (Putze, Sanders and Singler, 2007): a key hashes to one row of a small
table, and to one bit in each of that row's eight words. It is built with a grouped bitwise OR and
probed with one lookup in a broadcast join. It uses two bytes per key regardless of key width, and
has a false positive rate of about 0.1%.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from linkloom.plans import sizing

BITS_PER_KEY = 16
# With fewer bits per key, most absent keys would be false positives.
MIN_BITS_PER_KEY = 4

_WORDS = [f"_word{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)
_BLOCK_BYTES = 8 * (len(_WORDS) + 1)


class BloomFilter:
    """A Bloom filter over ``keys``, where ``rows`` is a measured upper bound on its row count.

    Its size is capped at ``sizing.MAX_REQUESTED_BROADCAST_BYTES``. If that leaves too few bits per
    key, the filter is disabled and every row passes.
    """

    def __init__(self, keys: DataFrame, rows: int) -> None:
        self._keys = keys
        target_blocks = max(1, math.ceil(rows * BITS_PER_KEY / _BLOCK_BITS))
        self._blocks = min(
            target_blocks, sizing.MAX_REQUESTED_BROADCAST_BYTES // _BLOCK_BYTES
        )
        self._is_useful = self._blocks * _BLOCK_BITS > rows * MIN_BITS_PER_KEY

    def sift(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows that match a key on the same-named columns, and false positives."""
        # Spark would push a semi join below the key expressions and re-evaluate them for each word.
        return (
            self._joined(df, "inner").drop("_block", *_WORDS) if self._is_useful else df
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether ``sift`` would keep the row."""
        if not self._is_useful:
            return df.withColumn(flag_col, lit(True))
        return self._joined(df, "left").select(
            *df.columns, isnotnull("_block").alias(flag_col)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(
            *(col(f.name).try_cast(f.dataType) for f in self._keys.schema)
        )
        block = pmod(key_hash, lit(self._blocks))
        masks = {
            word: _bit_mask(xxhash64(key_hash), i) for i, word in enumerate(_WORDS)
        }
        blocks_df = self._keys.groupBy(block.alias("_block")).agg(
            *(bit_or(mask).alias(word) for word, mask in masks.items())
        )
        bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
        join_condition = reduce(
            lambda acc, x: acc & x, bit_checks, block == col("_block")
        )
        return df.join(broadcast(blocks_df), join_condition, how)


def _bit_mask(hash_value: Column, word_index: int) -> Column:
    bit_index = (
        shiftrightunsigned(hash_value, 6 * word_index).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
