"""Parsers that convert DataFrames of raw lines into typed rows.

Each parser replaces the ``line_text`` column with typed columns and keeps all others. Blank lines
are always skipped. Malformed lines are skipped too, or fail the job when ``strict`` is set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, raise_error, when
from pyspark.sql.types import StructType

from linkloom.functions import parsing
from linkloom.functions.formatting import UNREACHABLE_DISTANCE
from linkloom.functions.parsing import extract_field

LINE_COLUMN = "line_text"
EDGE_SCHEMA = StructType().add("src", "long").add("dst", "long")
COUNT_SCHEMA = StructType().add("id", "long").add("followers", "long")


def parse_pairs(
    lines: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse lines that begin with two integers into the two columns of ``schema``."""
    line = col(LINE_COLUMN)
    columns = {
        field.name: raw_value.try_cast(field.dataType)
        for field, raw_value in zip(
            schema, parsing.extract_first_two_fields(line), strict=True
        )
    }
    return _parse_valid_lines(lines, parsing.is_pair_line(line), strict, **columns)


def parse_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``follower,followee`` lines as ``src`` and ``dst``."""
    return parse_pairs(lines, EDGE_SCHEMA, strict)


def parse_counts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``id,count`` lines into ``id`` and ``followers``."""
    return parse_pairs(lines, COUNT_SCHEMA, strict)


def parse_text_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse edges with string ids, so ``07`` and ``7`` differ. Only ``dst`` is required."""
    line = col(LINE_COLUMN)
    return _parse_valid_lines(
        lines,
        extract_field(line, 2) != "",
        strict,
        src=extract_field(line, 1),
        dst=extract_field(line, 2),
    )


def parse_named_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse edges whose string ids are valid in adjacency lines: non-empty and without colons."""
    line = col(LINE_COLUMN)
    is_valid = line.rlike(r"^[^,:]++,[^,:]++(?:,|\z)")
    return _parse_valid_lines(
        lines, is_valid, strict, src=extract_field(line, 1), dst=extract_field(line, 2)
    )


def parse_adjacency(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``id:n1,n2`` lines into ``id`` and ``neighbors``. An id may have multiple lines."""
    return _parse_valid_lines(
        lines,
        parsing.is_adjacency_line(col(LINE_COLUMN)),
        strict,
        **_adjacency_columns(),
    )


def parse_text_adjacency(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse adjacency lines with string ids. A line needs an id and exactly one colon."""
    is_valid = col(LINE_COLUMN).rlike(r"^[^:]++:[^:]*+\z")
    return _parse_valid_lines(lines, is_valid, strict, **_text_adjacency_columns())


def parse_search_state(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``id:n1,n2:distance`` into ``id``, ``neighbors`` and ``dist`` (null if unreached)."""
    is_valid = parsing.is_search_state_line(col(LINE_COLUMN))
    return _parse_valid_lines(
        lines, is_valid, strict, **_adjacency_columns(), dist=_distance_column()
    )


def parse_text_search_state(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse search state lines with string ids."""
    line = col(LINE_COLUMN)
    in_range = extract_field(line, 3, ":").try_cast("long").isNotNull()
    is_valid = line.rlike(r"^[^:]++:[^:]*+:[0-9]++\z") & in_range
    return _parse_valid_lines(
        lines, is_valid, strict, **_text_adjacency_columns(), dist=_distance_column()
    )


@dataclass(frozen=True)
class IdFormat:
    """Parsers for one account id type, covering single values and each graph file format."""

    value: Callable[[int | str], int | str]
    edges: Callable[[DataFrame, bool], DataFrame]
    adjacency: Callable[[DataFrame, bool], DataFrame]
    state: Callable[[DataFrame, bool], DataFrame]

    def adjacency_and_state(self, lines: DataFrame, strict: bool) -> DataFrame:
        """Parse three-field lines as search state and the rest as adjacency with a null ``dist``."""
        is_state = col(LINE_COLUMN).rlike("^[^:]*+:[^:]*+:")
        adjacency_df = self.adjacency(lines.where(~is_state), strict)
        return self.state(lines.where(is_state), strict).unionByName(adjacency_df, True)


INTEGER_IDS = IdFormat(int, parse_edges, parse_adjacency, parse_search_state)
TEXT_IDS = IdFormat(
    str, parse_named_edges, parse_text_adjacency, parse_text_search_state
)


def parse_centroids(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``centroid,error`` lines as ``centroid`` and ``mse``."""
    line = col(LINE_COLUMN)
    centroid, mse = (
        extract_field(line, position).try_cast("double") for position in (1, 2)
    )
    return _parse_valid_lines(
        lines, parsing.is_centroid_line(line), strict, centroid=centroid, mse=mse
    )


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to every line, plus ``src`` and ``dst`` for valid edges.

    The status is ``ok``, ``blank``, ``short`` (no comma) or ``bad_id``.
    """
    line = col(LINE_COLUMN)
    status = (
        when(parsing.is_pair_line(line), "ok")
        .when(line.contains(","), "bad_id")
        .when(parsing.is_blank(line), "blank")
        .otherwise("short")
    )
    src, dst = (
        when(col("status") == "ok", extract_field(line, n).try_cast("long"))
        for n in (1, 2)
    )
    return lines.withColumn("status", status).withColumns({"src": src, "dst": dst})


def get_invalid_edge_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed, non-blank lines, with the rejection reason in ``status``."""
    classified_df = classify_edge_lines(lines)
    return classified_df.where(~col("status").isin("ok", "blank")).drop("src", "dst")


def _parse_valid_lines(
    lines: DataFrame, is_valid: Column, strict: bool, **columns: Column
) -> DataFrame:
    if strict:
        # The check is part of the filter, so column pruning cannot remove it.
        parse_error = raise_error(concat(lit("unreadable line: "), LINE_COLUMN))
        is_valid = (
            when(is_valid, True)
            .when(parsing.is_blank(col(LINE_COLUMN)), False)
            .otherwise(parse_error)
        )
    return lines.where(is_valid).withColumns(columns).drop(LINE_COLUMN)


def _adjacency_columns() -> dict[str, Column]:
    line = col(LINE_COLUMN)
    return {
        "id": extract_field(line, 1, ":").try_cast("long"),
        "neighbors": parsing.parse_id_list(extract_field(line, 2, ":")),
    }


def _text_adjacency_columns() -> dict[str, Column]:
    line = col(LINE_COLUMN)
    return {
        "id": extract_field(line, 1, ":"),
        "neighbors": parsing.tokens(extract_field(line, 2, ":")),
    }


def _distance_column() -> Column:
    return nullif(
        extract_field(col(LINE_COLUMN), 3, ":").try_cast("long"),
        lit(UNREACHABLE_DISTANCE),
    )
