"""Deterministic pseudorandom values derived from a seed and a row's values.

Unlike ``rand()``, the results are independent of row order and stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_RANDOM_BITS = 40


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *keys), 64 - _RANDOM_BITS
    )
    return bits / float(2**_RANDOM_BITS)


def hash_id(account: Column | str) -> Column:
    """Hash a 64-bit id to a surrogate key with a pseudorandom sort order.

    XXH64 is one-to-one on 8-byte inputs, so distinct ids never collide.
    """
    return xxhash64(account)
