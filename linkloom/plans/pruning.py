"""Predicate pushdown for selective key lookups in tables sorted by that key.

Parquet stores min/max statistics per row group and page, which readers use to skip data that
cannot match a filter. A join cannot use these statistics, but an IN list can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import IntegralType, TimestampType

MAX_IN_LIST_KEYS = 512

# By default, timestamps have no statistics, and IN lists of over ten keys prune only by range.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
READ_SETTINGS = {"spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_KEYS)}


def build_in_list(keys_df: DataFrame, key_col: str) -> str | None:
    """Build a SQL IN list from the distinct non-null integers or timestamps in ``key_col``.

    Return ``None`` for other data types or if there are more than ``MAX_IN_LIST_KEYS`` keys.
    """
    data_type = keys_df.schema[key_col].dataType
    if isinstance(data_type, TimestampType):
        key_expr, literal_template = unix_micros(key_col), "timestamp_micros({}L)"
    elif isinstance(data_type, IntegralType):
        key_expr, literal_template = col(key_col), "{}"
    else:
        return None
    key_rows = keys_df.select(key_expr).dropna().distinct().take(MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > MAX_IN_LIST_KEYS:
        return None
    return (
        f"({', '.join(literal_template.format(key) for (key,) in key_rows) or 'NULL'})"
    )
