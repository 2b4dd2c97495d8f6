"""Column expressions that validate and parse the line-based text formats.

A valid integer has ASCII digits, an optional sign and no whitespace, and fits in 64 bits. Spark's
cast is more lenient (it trims whitespace), so values are also validated against a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    exists,
    greatest,
    lit,
    octet_length,
    split,
    split_part,
    substring_index,
)

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_ID_LIST_PATTERN = r"[-+0-9,]*+"
_NUMBER_PATTERN = r"\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*"

# In a line of at most this many bytes, neither integer can reach 19 digits and overflow a long.
_OVERFLOW_SAFE_LENGTH = 20


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*+\z")


def extract_field(line: Column, position: int, separator: str = ",") -> Column:
    """Return the field at 1-based ``position``, or an empty string. Quoting is not supported."""
    return split_part(line, lit(separator), lit(position))


def extract_first_two_fields(line: Column) -> tuple[Column, Column]:
    """Return the first two fields without splitting the rest. The line must contain a comma."""
    prefix = substring_index(line, ",", 2)
    return substring_index(line, ",", 1), substring_index(prefix, ",", -1)


def is_pair_line(line: Column) -> Column:
    """Check whether the first two comma-separated fields are integers, ignoring extra fields."""
    first_valid, second_valid = (
        text.try_cast("long").isNotNull() for text in extract_first_two_fields(line)
    )
    in_range = (octet_length(line) <= _OVERFLOW_SAFE_LENGTH) | (
        first_valid & second_valid
    )
    return line.rlike(rf"^{_INTEGER_PATTERN},{_INTEGER_PATTERN}(?:,|\z)") & in_range


def tokens(text: Column) -> Column:
    """Split ``text`` on commas and drop empty tokens."""
    return array_remove(split(text, ","), "")


def parse_id_list(text: Column) -> Column:
    """Parse comma-separated ids into an array; invalid ids become null."""
    return tokens(text).try_cast("array<long>")


def is_adjacency_line(line: Column) -> Column:
    """Check whether a line has the form ``id:id,id,...``; the list may be empty."""
    return line.rlike(
        rf"^{_INTEGER_PATTERN}:{_ID_LIST_PATTERN}\z"
    ) & _starts_with_valid_ids(line)


def is_search_state_line(line: Column) -> Column:
    """Check whether a line has the form ``id:id,id,...:distance``."""
    return (
        line.rlike(rf"^{_INTEGER_PATTERN}:{_ID_LIST_PATTERN}:{_INTEGER_PATTERN}\z")
        & _starts_with_valid_ids(line)
        & extract_field(line, 3, ":").try_cast("long").isNotNull()
    )


def is_centroid_line(line: Column) -> Column:
    """Whether a line is exactly two finite numbers, such as ``9000.0,4.1875E8``."""
    centroid, error = (
        F.abs(extract_field(line, position).try_cast("double")) for position in (1, 2)
    )
    return line.rlike(rf"^{_NUMBER_PATTERN},{_NUMBER_PATTERN}\z") & (
        greatest(centroid, error) < float("inf")
    )


def _starts_with_valid_ids(line: Column) -> Column:
    has_invalid_id = exists(
        parse_id_list(extract_field(line, 2, ":")), lambda token: token.isNull()
    )
    return extract_field(line, 1, ":").try_cast("long").isNotNull() & ~has_invalid_id
