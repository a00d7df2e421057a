"""Projection of raw extracts onto the working columns and types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cadastro.functions.casts import lenient_cast


def conform(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Select, cast and rename columns by ``(raw, name, type)`` triples.

    Keeps every row and drops every other column. Declaring the projection
    first also fixes what later counts as a duplicate row.
    """
    return df.select(*[lenient_cast(raw, type_name).alias(name) for raw, name, type_name in mapping])
