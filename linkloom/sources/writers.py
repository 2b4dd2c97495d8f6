"""Writers for the headerless text formats. None of them overwrites an existing folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.formatting import (
    format_adjacency_line,
    escape_leading_bom,
    format_search_state_line,
    format_tuple_line,
)
from linkloom.sources.folders import SUCCESS_MARKER, HadoopFolder


def write_pairs(pairs: DataFrame, path: str, separator: str = ",") -> None:
    """Write a two-column DataFrame, such as counts or paths, as ``a,b`` lines."""
    pairs.write.csv(path, sep=separator)


def write_tuples(pairs: DataFrame, path: str) -> None:
    """Write a two-column DataFrame as ``(a,b)`` lines."""
    pairs.select(format_tuple_line(*pairs.columns)).write.text(path)


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write ``id`` and ``neighbors`` as ``id:n1,n2`` lines."""
    adjacency.select(
        escape_leading_bom(format_adjacency_line("id", "neighbors"))
    ).write.text(path)


def write_distances(state: DataFrame, path: str) -> None:
    """Write ``id``, ``neighbors`` and ``dist`` as ``id:n1,n2:distance`` lines."""
    state.select(
        escape_leading_bom(format_search_state_line("id", "neighbors", "dist"))
    ).write.text(path)


def write_centroids(
    spark: SparkSession, model: Iterable[tuple[float, float]], path: str
) -> None:
    """A fitted model as one small file of ``centroid,error`` lines."""
    folder = HadoopFolder(spark, path)
    if folder.exists():
        raise FileExistsError(f"{folder.path} already exists")
    folder.write_text(
        "part-00000", "".join(f"{centroid!r},{mse!r}\n" for centroid, mse in model)
    )
    folder.write_text(SUCCESS_MARKER, "")
