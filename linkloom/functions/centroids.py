"""Nearest-centroid lookup as a column expression, which avoids a join during scoring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from linkloom.functions.literals import double_array_sql, double_sql

NO_TIER = -1

# Use a linear scan in generated code for up to this many centroids, and binary search above it.
_SMALL_CENTROID_COUNT = 64


def argmin(expressions: Iterable[str]) -> Column:
    """Return the 0-based index of the smallest SQL expression, choosing the first on ties."""
    candidates = f"CAST(array({', '.join(expressions)}) AS array<double>)"
    return expr(f"int(array_position({candidates}, array_min({candidates})) - 1)")


def nearest_cluster(column: str, centroids: Sequence[float]) -> Column:
    """Return the nearest centroid's index in ascending ``centroids``, choosing the lower on ties."""
    if len(centroids) > _SMALL_CENTROID_COUNT:
        return nearest_cluster_in_array(
            column, double_array_sql(centroids), len(centroids)
        )
    adjacent_pairs = pairwise(map(double_sql, centroids))
    index_terms = "".join(
        f" + int({_is_closer_to_upper(column, *pair)})" for pair in adjacent_pairs
    )
    return when(isnotnull(column) & lit(bool(centroids)), expr(f"0{index_terms}"))


def nearest_cluster_in_array(
    column: str, centroids_sql: str, max_centroids: int
) -> Column:
    """Compute ``nearest_cluster`` by binary search on a SQL array of up to ``max_centroids`` values."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_centroids, 1).bit_length()))
    )
    lower, upper = (
        f"get({centroids_sql}, place + step - {offset})" for offset in (1, 0)
    )
    step_sql = f"(place, step) -> if({_is_closer_to_upper(column, lower, upper)}, place + step, place)"
    return when(isnotnull(column), expr(f"aggregate(array({steps}), 0, {step_sql})"))


def follower_tier(column: str, centroids: Sequence[float]) -> Column:
    """Return the cluster index for a follower count, or ``NO_TIER`` if there are no followers."""
    return when(col(column) > 0, nearest_cluster(column, centroids)).otherwise(NO_TIER)


def _is_closer_to_upper(column: str, lower: str, upper: str) -> str:
    return f"{upper} - `{column}` < `{column}` - {lower}"
