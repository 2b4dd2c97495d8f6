"""Assign dense account numbers (surrogate keys) that are stable across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators.edges import vertices
from linkloom.plans.joins import lookup_join_endpoints
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import with_row_numbers
from linkloom.plans.rows import count_copies, expand_copies
from linkloom.sources.publishing import OutputPublisher
from linkloom.sources.readers import read_edges
from linkloom.sources.stored_table import StoredTable

NUMBERED_SCHEMA = "follower long, followee long, follower_no long, followee_no long"


def numbers_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, "id long, no long", ["id"])


def renumber_accounts(
    spark: SparkSession,
    edge_folder: str,
    numbers: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Write a crawl's edges with dense account numbers, maintained in the mapping table NUMBERS.

    New accounts are assigned the next numbers in id order. Numbers start at 1, are contiguous and
    never change, so arrays indexed by them stay valid and 0 is available as a sentinel.
    """
    publisher = OutputPublisher(spark, "renumber", [edge_folder], numbers=numbers)
    table = numbers_table(spark, numbers)

    def write(folder: str) -> None:
        edges = materialize(count_copies(read_edges(spark, edge_folder, strict))).df
        num_existing = table.read().count()
        new_ids = materialize(vertices(edges).join(table.read(), "id", "left_anti"))
        if new_ids.rows:
            new_mappings = with_row_numbers(new_ids.df, ["id"]).withColumn(
                "no", col("place") + num_existing
            )
            table.upsert(f"after-{num_existing}", new_mappings)
        joined = lookup_join_endpoints(edges, table.read(), num_existing + new_ids.rows)
        numbered_edges = expand_copies(joined).df.selectExpr(
            "src AS follower",
            "dst AS followee",
            "src_no AS follower_no",
            "dst_no AS followee_no",
        )
        numbered_edges.write.parquet(folder)

    publisher.publish(output, write)
    return spark.read.schema(NUMBERED_SCHEMA).parquet(output)
