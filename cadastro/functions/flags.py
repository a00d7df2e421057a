"""Coding of consent opt-in texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only opt-in texts that carry a decision; matching is exact and
# case-sensitive: "TRUE", "1", "S" and " true" are not recognised.
OPT_IN_TEXT = "true"
OPT_OUT_TEXT = "false"


def encode_flag(column: Column | str) -> Column:
    """``"true"`` -> 1, ``"false"`` -> 0, anything else (null included) -> null."""
    column = F.col(column) if isinstance(column, str) else column
    return (
        F.when(column == OPT_IN_TEXT, F.lit(1))
        .when(column == OPT_OUT_TEXT, F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def is_recognised_flag(column: Column | str) -> Column:
    """True when the text is exactly one of the two decisive values; never null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.isin(OPT_IN_TEXT, OPT_OUT_TEXT), F.lit(False))
