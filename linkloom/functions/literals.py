"""Numeric SQL literals. A SQL string needs one JVM call; a ``Column`` needs several per number."""

from __future__ import annotations

from collections.abc import Iterable


def double_sql(value: float) -> str:
    """Render ``value`` as a SQL double without loss of precision."""
    return f"double('{float(value)!r}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Render ``values`` as a constant SQL array of doubles.

    Spark inlines scalar literals in generated code but passes arrays by reference. Iterative jobs
    can therefore avoid recompilation by keeping their changing values in an array.
    """
    return f"CAST(array({', '.join(map(double_sql, values))}) AS array<double>)"
