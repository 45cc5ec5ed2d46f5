"""Common representation of a delivery parsed from files or from a table of text lines."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

UNREGISTERED = "unregistered"


class Delivery(NamedTuple):
    """File metadata and parsed records, with records keyed by raw table name or `UNREGISTERED`.

    `files` has one row per file, with `source_file`, `source`, `tbl`, `sha256`, `header` and `rows_in_file`.
    Each record has `source_file`, a 1-based `row_num` and `field_values`. If parsing failed,
    `field_values` is null and `text` holds the raw record.
    """

    files: DataFrame
    records: Mapping[str, DataFrame]


def has_text(line: str) -> str:
    """Return a SQL predicate for a non-empty line, ignoring the line ending. Empty lines are not records."""
    return rf"{line} NOT IN ('', '\r')"


def strip_carriage_return(line: str) -> str:
    """Return a SQL expression that removes a line's trailing carriage return, if present."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
