"""Column expressions that serialize rows to the line-based text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, concat_ws, lit, when

# Sentinel distance used in search state files for accounts that have not been reached.
UNREACHABLE_DISTANCE = 9223372036854775807


def format_tuple_line(key: Column | str, value: Column | str) -> Column:
    """Format a row as ``(key,value)``."""
    return concat(lit("("), concat_ws(",", key, value), lit(")"))


def format_adjacency_line(account: Column | str, neighbors: Column | str) -> Column:
    """Format a row as ``id:n1,n2``, treating a null neighbor list as empty."""
    return concat_ws(":", account, coalesce(array_join(neighbors, ","), lit("")))


def format_search_state_line(
    account: Column | str, neighbors: Column | str, dist: Column | str
) -> Column:
    """Format a row as ``id:n1,n2:distance``; a null distance becomes ``UNREACHABLE_DISTANCE``."""
    return concat_ws(
        ":",
        format_adjacency_line(account, neighbors),
        coalesce(dist, lit(UNREACHABLE_DISTANCE)),
    )


def escape_leading_bom(line: Column) -> Column:
    """Prepend a newline if ``line`` starts with U+FEFF, which is stripped at the start of a file."""
    return when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(line)
