"""Staging tables: the cleaned form of each raw extract.

Each staging table starts from the conformed rows, removes whole-row
duplicates, drops rows without a customer code and then rewrites values. The
order matters: duplicates are decided on the raw text, so values that differ
only in padding or in unrecognised opt-in text survive as separate rows that
end up identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.operators import cleaning as ops


def clean_customers(conformed: DataFrame) -> DataFrame:
    """Distinct customer rows with a code; null sex and marital status -> "-2"."""
    rows = ops.drop_null_keys(ops.dedupe_rows(conformed))
    return ops.fill_missing_text(rows, c.CUSTOMER_TEXT_COLUMNS)


def clean_consents(conformed: DataFrame, mark_missing_flags: bool = False, row_hash: str | None = None) -> DataFrame:
    """Distinct consent rows with a code; opt-ins coded 1, 0 or null.

    With ``mark_missing_flags`` a null or unrecognised opt-in becomes -2, so
    that it differs from the -1 of a customer without any consent row.
    ``row_hash`` names a column to add with a hash of the opt-ins' raw texts.
    """
    distinct = ops.drop_null_keys(ops.dedupe_rows(conformed))
    if row_hash:
        distinct = distinct.withColumn(row_hash, F.xxhash64(*conformed.columns))
    rows = ops.encode_flags(distinct)
    return ops.fill_missing_flags(rows) if mark_missing_flags else rows


def clean_addresses(conformed: DataFrame) -> DataFrame:
    """Distinct address rows with a code; city and state stripped of U+0020
    spaces; null city and state -> "-2". Codes are never trimmed."""
    rows = ops.strip_text(ops.drop_null_keys(ops.dedupe_rows(conformed)), c.ADDRESS_TEXT_COLUMNS)
    return ops.fill_missing_text(rows, c.ADDRESS_TEXT_COLUMNS)
