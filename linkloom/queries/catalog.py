"""Registry of reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    audiences,
    changes,
    clustering,
    distances,
    groups,
    paths,
    ranking,
    structure,
    triangles,
)

_MODULES = (
    audiences,
    changes,
    clustering,
    distances,
    groups,
    paths,
    ranking,
    structure,
    triangles,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report_fn
    for module in _MODULES
    for name, report_fn in inspect.getmembers(module, inspect.isfunction)
    if report_fn.__module__ == module.__name__ and not name.startswith("_")
}


def run_report(spark: SparkSession, name: str, warehouse_folder: str) -> DataFrame:
    """Run the named built-in report against a directory of warehouse tables."""
    if name not in REPORTS:
        raise ValueError(
            f"unknown report {name!r}; choose from {', '.join(sorted(REPORTS))}"
        )
    return REPORTS[name](spark, warehouse_folder)
