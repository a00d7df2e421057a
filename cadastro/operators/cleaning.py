"""Row-level cleaning: deduplication, key filters, rewrites and sentinel fills."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.flags import encode_flag
from cadastro.functions.text import strip_spaces


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal.

    Planned as a partial (map-side) plus final hash aggregate over all
    columns, so repeated rows of one hot key collapse before the shuffle and
    the shuffle spreads on the whole row, not on the key.
    """
    return df.distinct()


def drop_null_keys(df: DataFrame, key: str = c.CODIGO_CLIENTE) -> DataFrame:
    """Drop rows whose key is null; an empty-string key stays."""
    return df.where(F.col(key).isNotNull())


def rewrite_columns(df: DataFrame, rule: Callable[[Column], Column], names: Iterable[str]) -> DataFrame:
    """Rewrite each named column in place with ``rule``, in one projection."""
    return df.withColumns({name: rule(F.col(name)) for name in names})


def encode_flags(df: DataFrame, names: Iterable[str] = c.FLAG_COLUMNS) -> DataFrame:
    """Code opt-in texts as 1, 0 or null."""
    return rewrite_columns(df, encode_flag, names)


def strip_text(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove leading and trailing U+0020 spaces from the named columns."""
    return rewrite_columns(df, strip_spaces, names)


def fill_nulls(df: DataFrame, value: str | int, names: Iterable[str]) -> DataFrame:
    """Replace nulls in the named columns by ``value``."""
    return rewrite_columns(df, lambda col: F.coalesce(col, F.lit(value)), names)


def fill_missing_text(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Before the joins: null text becomes "-2" (the source row held null)."""
    return fill_nulls(df, c.SOURCE_NULL_TEXT, names)


def fill_missing_flags(df: DataFrame, names: Iterable[str] = c.FLAG_COLUMNS) -> DataFrame:
    """Null (missing or unrecognised) coded flags become -2."""
    return fill_nulls(df, c.SOURCE_NULL_NUMBER, names)


def fill_unmatched(
    df: DataFrame,
    text_names: Iterable[str] = c.PROFILE_TEXT_COLUMNS,
    number_names: Iterable[str] = c.PROFILE_NUMBER_COLUMNS,
) -> DataFrame:
    """After the joins: null text becomes "-1" and null numbers -1."""
    fills = {name: F.coalesce(F.col(name), F.lit(c.NO_MATCH_TEXT)) for name in text_names}
    fills.update({name: F.coalesce(F.col(name), F.lit(c.NO_MATCH_NUMBER)) for name in number_names})
    return df.withColumns(fills)


def has_birth_date(df: DataFrame) -> Column:
    """Row filter keeping rows with a birth date, whatever else they hold.

    This is what the source's "drop empty rows" test reduces to: its
    sentinel lists include null, so only a missing birth date can fail it.
    """
    return F.col(c.DATA_NASCIMENTO).isNotNull()


def has_any_attribute(df: DataFrame) -> Column:
    """Row filter dropping a row only when it carries no real attribute.

    A row goes when it has no birth date and every other attribute is a
    sentinel (-1 or -2, as number or text).
    """
    sentinel_text = [F.col(name).isin(c.NO_MATCH_TEXT, c.SOURCE_NULL_TEXT) for name in c.PROFILE_TEXT_COLUMNS]
    sentinel_number = [
        F.col(name).isin(c.NO_MATCH_NUMBER, c.SOURCE_NULL_NUMBER) for name in c.PROFILE_NUMBER_COLUMNS
    ]
    empty = F.col(c.DATA_NASCIMENTO).isNull()
    for test in sentinel_text + sentinel_number:
        empty = empty & F.coalesce(test, F.lit(False))
    return ~empty


ROW_FILTERS: dict[str, Callable[[DataFrame], Column]] = {
    "birth_date": has_birth_date,
    "any_attribute": has_any_attribute,
}


def filter_rows(df: DataFrame, row_filter: str = "birth_date") -> DataFrame:
    """Apply one of the named profile row filters."""
    return df.where(ROW_FILTERS[row_filter](df))
