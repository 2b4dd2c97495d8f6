"""Aggregates that return 0 instead of null for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def total(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def max_or_zero(value: Column | str) -> Column:
    return coalesce(F.max(value), lit(0))
