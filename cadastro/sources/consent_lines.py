"""Consent records from the consent_lines table (one row per physical line).

The consent files arrive as JSON Lines; the table keeps each line's text with
its file name, line number and arrival time. These functions parse that text
with the same strict JSON rules as :func:`cadastro.sources.json_lines.read_consent_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.json_records import (
    LINE_BLANK,
    LINE_MALFORMED,
    LINE_OBJECT,
    line_outcome,
    parse_json_items,
    single_object,
    text_fields_schema,
    variant_fields_schema,
)

#: Spark setting with the number of partitions over which lines are spread before they are parsed. Set it where
#: few Parquet row groups or files hold many lines; without it, lines are parsed where they are read.
PARSE_PARTITIONS = "spark.cadastro.parsePartitions"

OUTCOME = "outcome"
RECORD = "record"
ITEMS = "items"

__all__ = [
    "LINE_BLANK",
    "LINE_MALFORMED",
    "LINE_OBJECT",
    "OUTCOME",
    "RECORD",
    "classify_lines",
    "consent_records",
    "typed_consent_fields",
]


def parse_once(lines: DataFrame, items: Column) -> DataFrame:
    """Add ``record``, the line's single JSON object from ``items`` (see
    :func:`~cadastro.functions.json_records.parse_json_items`), parsing each
    line exactly once.

    The parse is emitted through a generator: later filters on the record
    cannot be pushed beneath it, which would otherwise copy the JSON parse
    into every predicate that mentions a field.
    """
    partitions = lines.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if partitions:
        lines = lines.repartition(int(partitions))
    passthrough = [F.col(name) for name in lines.columns]
    generated = lines.select(F.inline(F.array(F.struct(*passthrough, items.alias(ITEMS)))))
    return generated.withColumn(RECORD, single_object(F.col(ITEMS))).drop(ITEMS)


def classify_lines(
    lines: DataFrame, text_col: str = c.TX_LINHA, fields: tuple[str, ...] = c.CONSENT_FIELDS
) -> DataFrame:
    """Add ``record`` (``fields`` as text) and ``outcome`` (blank, malformed
    or object) to every line, keeping all input columns. The whole line is
    validated whichever fields are kept."""
    items = parse_json_items(F.col(text_col), text_fields_schema(fields))
    parsed = parse_once(lines, items)
    return parsed.withColumn(OUTCOME, line_outcome(F.col(text_col), F.col(RECORD)))


def consent_records(lines: DataFrame, text_col: str = c.TX_LINHA) -> DataFrame:
    """One raw consent record per non-blank line, fields as text.

    Mirrors reading the files as JSON Lines: blank lines give no record, a
    line that is not one JSON object gives a record of nulls, a JSON string
    keeps its decoded (untrimmed) value, true/false become "true"/"false",
    numbers keep their digits, and a null or absent field is null.
    """
    classified = classify_lines(lines.select(text_col), text_col)
    fields = [
        F.when(F.col(OUTCOME) == LINE_OBJECT, F.col(RECORD)[name]).alias(name)
        for name in c.CONSENT_FIELDS
    ]
    return classified.where(F.col(OUTCOME) != LINE_BLANK).select(*fields)


def typed_consent_fields(lines: DataFrame, text_col: str = c.TX_LINHA) -> DataFrame:
    """The object lines, with each consent field parsed as VARIANT so that
    its JSON kind stays visible."""
    items = parse_json_items(F.col(text_col), variant_fields_schema(c.CONSENT_FIELDS))
    parsed = parse_once(lines.select(text_col), items)
    return (
        parsed.where(line_outcome(F.col(text_col), F.col(RECORD)) == LINE_OBJECT)
        .select(*[F.col(RECORD)[name].alias(name) for name in c.CONSENT_FIELDS])
    )
