"""Generic counting operators used by the audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_ROWS = "n_rows"
N_VERSIONS = "n_versions"


def count_versions(df: DataFrame, key: str, value_cols: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per key: ``n_rows`` (rows, repeats included) and ``n_versions``
    (distinct value tuples, nulls equal), plus any ``extra`` aggregates over
    the distinct tuples.

    Two aggregations: the first groups by key and values with map-side
    combining, so a hot key's repeated rows collapse before any shuffle; the
    second sees one row per distinct tuple.
    """
    per_tuple = df.groupBy(key, *value_cols).agg(F.count(F.lit(1)).alias(N_ROWS))
    return per_tuple.groupBy(key).agg(
        F.sum(N_ROWS).cast("bigint").alias(N_ROWS),
        F.count(F.lit(1)).alias(N_VERSIONS),
        *extra,
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = N_ROWS) -> DataFrame:
    """Row count per key tuple (nulls form a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def unpivot_columns(df: DataFrame, names: Sequence[str], field: str, value: str) -> DataFrame:
    """One row per input row and named column: (field name, its value)."""
    return df.unpivot([], list(names), field, value)
