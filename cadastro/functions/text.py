"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def strip_spaces(column: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Tabs, line breaks and no-break spaces stay; an all-space value becomes the
    empty string, not null.
    """
    column = F.col(column) if isinstance(column, str) else column
    return F.btrim(column, F.lit(" "))


def is_json_blank(column: Column | str) -> Column:
    """True for an empty line or one holding only JSON white space."""
    column = F.col(column) if isinstance(column, str) else column
    return F.btrim(column, F.lit(JSON_WHITESPACE)) == F.lit("")
