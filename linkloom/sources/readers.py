"""Readers for folders of headerless text files.

Malformed lines are skipped, or fail the job when ``strict`` is set. Blank lines never fail it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.sources import lines
from linkloom.sources.folders import HadoopFolder


def read_lines(spark: SparkSession, path: str, subfolders: bool = False) -> DataFrame:
    """Read every line into a ``line_text`` column."""
    text_df = spark.read.text(path, recursiveFileLookup=subfolders)
    return text_df.withColumnRenamed("value", lines.LINE_COLUMN)


def read_csv_pairs(
    spark: SparkSession, path: str, schema: StructType, strict: bool
) -> DataFrame:
    """Read the first two fields of headerless CSV files as the integer columns of ``schema``.

    Spark's CSV source is unsuitable: it accepts non-ASCII digits, does not validate pruned
    columns, and aborts on a line with too many fields.
    """
    return lines.parse_pairs(read_lines(spark, path), schema, strict)


def read_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """``follower,followee`` or ``start,end`` CSV files as ``src`` and ``dst``."""
    return read_csv_pairs(spark, path, lines.EDGE_SCHEMA, strict)


def read_text_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read edge files, keeping ids as strings."""
    return lines.parse_text_edges(read_lines(spark, path), strict)


def read_counts(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read ``id,count`` CSV files as ``id`` and ``followers``."""
    return read_csv_pairs(spark, path, lines.COUNT_SCHEMA, strict)


def read_adjacency(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read ``id:n1,n2`` files as ``id`` and ``neighbors``."""
    return lines.parse_adjacency(read_lines(spark, path), strict)


def read_text_adjacency(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read adjacency files, keeping ids as strings."""
    return lines.parse_text_adjacency(read_lines(spark, path), strict)


def read_distances(
    spark: SparkSession, path: str, id_format: lines.IdFormat = lines.INTEGER_IDS
) -> DataFrame:
    """Read saved search state as ``id``, ``neighbors`` and ``dist``.

    A missing line would silently inflate distances, so the folder must be complete and every line
    must be valid.
    """
    if not HadoopFolder(spark, path).is_complete():
        raise ValueError(f"{path} does not hold a completely written search state")
    return id_format.state(read_lines(spark, path), True)


def read_centroids(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """All ``centroid,error`` files of one saved model as ``centroid`` and ``mse``."""
    return lines.parse_centroids(read_lines(spark, path), strict)
