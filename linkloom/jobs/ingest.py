"""Ingest raw edge files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, when

from linkloom.functions.aggregates import max_or_zero
from linkloom.plans.joins import lookup_join
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import with_row_numbers
from linkloom.sources import lines
from linkloom.sources.publishing import OutputPublisher
from linkloom.sources.readers import read_lines
from linkloom.sources.warehouse import STORAGE_COLUMN_NAMES, read_table


def ingest_edge_files(spark: SparkSession, edge_folder: str, output: str) -> DataFrame:
    """Load edge files into OUTPUT/edges and write malformed lines to OUTPUT/quarantine.

    Returns the OUTPUT/lines table, which contains every non-blank line with its status and ids.
    """
    publisher = OutputPublisher(spark, "ingest", [edge_folder])
    classified = lines.classify_edge_lines(read_lines(spark, edge_folder))
    non_blank = classified.where("status != 'blank'").withColumnsRenamed(
        STORAGE_COLUMN_NAMES
    )

    def read_stored_lines(folder: str) -> DataFrame:
        return spark.read.schema(non_blank.schema).parquet(f"{folder}/lines")

    def write(folder: str) -> None:
        non_blank.write.parquet(f"{folder}/lines")
        parsed = read_stored_lines(folder)
        id_cols = STORAGE_COLUMN_NAMES.values()
        parsed.where("status = 'ok'").select(*id_cols).write.parquet(f"{folder}/edges")
        parsed.where("status != 'ok'").drop(*id_cols).write.parquet(
            f"{folder}/quarantine"
        )

    publisher.publish(output, write)
    return read_stored_lines(output)


def number_lines(spark: SparkSession, edge_folder: str, output: str) -> DataFrame:
    """Store input files as a table of numbered raw lines for file validation and crawl merges."""
    publisher = OutputPublisher(spark, "number-lines", [edge_folder])
    # Each file split is read sequentially by one task, so these three columns define line order.
    raw_lines = spark.read.text(edge_folder).selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        f"value AS {lines.LINE_COLUMN}",
    )

    def write(folder: str) -> None:
        numbered = with_row_numbers(raw_lines, ["file_name", "block", "position"])
        numbered.selectExpr(
            "place AS line_id", "file_name", lines.LINE_COLUMN
        ).write.parquet(folder)

    publisher.publish(output, write)
    return read_table(spark, output, "edge_lines")


def gate_edge_files(spark: SparkSession, lines_table: str, output: str) -> DataFrame:
    """Validate input files and publish only those without malformed lines to OUTPUT/edges.

    The per-file validation report is written to OUTPUT/report and returned.
    """
    publisher = OutputPublisher(spark, "gate", [lines_table])
    classified = lines.classify_edge_lines(read_table(spark, lines_table, "edge_lines"))
    status = col("status")
    is_malformed = ~status.isin("ok", "blank")
    file_stats = classified.groupBy("file_name").agg(
        count_if(status == "ok").alias("edges"),
        count_if(status == "blank").alias("blank_lines"),
        count_if(is_malformed).alias("bad_lines"),
        F.min(when(is_malformed, col("line_id"))).alias("first_bad_line_id"),
        (count_if(is_malformed) == 0).alias("accepted"),
    )

    def write(folder: str) -> None:
        report = materialize(
            file_stats, widest_value=max_or_zero(octet_length("file_name"))
        )
        report.df.write.parquet(f"{folder}/report")
        accepted_files = report.df.where("accepted").select("file_name")
        edges = classified.where(status == "ok").select(
            "file_name", "line_id", "src", "dst"
        )
        accepted_edges = lookup_join(
            edges,
            accepted_files,
            "file_name",
            report.rows,
            "left_semi",
            **report.metrics,
        ).select("src", "dst")
        accepted_edges.withColumnsRenamed(STORAGE_COLUMN_NAMES).write.parquet(
            f"{folder}/edges"
        )

    publisher.publish(output, write)
    return spark.read.schema(file_stats.schema).parquet(f"{output}/report")
