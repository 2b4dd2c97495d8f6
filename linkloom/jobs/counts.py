"""Jobs that compute follower counts from edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from linkloom.operators.degrees import follower_counts
from linkloom.sources import readers, writers
from linkloom.sources.lines import LINE_COLUMN
from linkloom.sources.publishing import OutputPublisher

_TUPLE_PATTERN = r"^\(([^,]*),([0-9]+)\)\z"


def count_followers(
    spark: SparkSession, edge_folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Count followers per account and write id,count lines."""
    publisher = OutputPublisher(spark, "follower-counts", [edge_folder], strict=strict)
    counts = follower_counts(readers.read_edges(spark, edge_folder, strict))
    publisher.publish(output, lambda folder: writers.write_pairs(counts, folder))
    return readers.read_counts(spark, output)


def count_followers_as_tuples(
    spark: SparkSession, edge_folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Count followers per account, treating ids as strings, and write (id,count) lines."""
    publisher = OutputPublisher(
        spark, "follower-count-tuples", [edge_folder], strict=strict
    )
    counts = follower_counts(readers.read_text_edges(spark, edge_folder, strict))
    publisher.publish(output, lambda folder: writers.write_tuples(counts, folder))
    return readers.read_lines(spark, output).select(
        regexp_extract(LINE_COLUMN, _TUPLE_PATTERN, 1).alias("id"),
        regexp_extract(LINE_COLUMN, _TUPLE_PATTERN, 2).cast("long").alias("followers"),
        LINE_COLUMN,
    )
