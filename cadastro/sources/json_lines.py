"""Reading consent files stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastro.sources.consent_lines import consent_records

TEXT_COLUMN = "value"


def read_consent_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines consent files into raw records, fields as text.

    The files are read as lines of text and parsed with the same strict rules
    as the consent_lines table, so both give the same records: blank lines
    are skipped; a line that is not exactly one JSON object (text after the
    object included) becomes a record of nulls, which the null-code filter
    later removes. The schema is declared, so there is no inference pass
    over the input, and codes keep their digits as text. Only a line feed ends
    a line; a carriage return is white space inside an object.
    """
    return consent_records(spark.read.text(path, lineSep="\n"), TEXT_COLUMN)
