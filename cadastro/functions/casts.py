"""Lenient casting of raw columns to working types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_cast(column: Column | str, type_name: str) -> Column:
    """Cast to ``type_name``, giving null where the value does not convert.

    ``try_cast`` behaves the same whether or not the session runs with ANSI
    mode, so a malformed date in a text column becomes null instead of
    failing the job. Integers cast to string as plain decimal digits.
    """
    column = F.col(column) if isinstance(column, str) else column
    return column.try_cast(type_name)
