"""Parsing of JSON Lines records held as text.

Every consent reader in this package goes through one strict JSON parser
(Spark's ``from_json``) so that the profile, the quarantine of bad lines and
the field-type profile agree on what a malformed line is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastro.functions.text import JSON_WHITESPACE, is_json_blank

# Strict JSON: no single quotes and no NaN/Infinity, which Spark's parser
# otherwise accepts although they are not JSON.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

LINE_BLANK = "blank"
LINE_MALFORMED = "malformed"
LINE_OBJECT = "object"


def text_fields_schema(fields: tuple[str, ...]) -> T.StructType:
    """All fields as text: strings decoded, other JSON values as their text."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def variant_fields_schema(fields: tuple[str, ...]) -> T.StructType:
    """All fields as VARIANT, keeping each value's JSON kind."""
    return T.StructType([T.StructField(f, T.VariantType()) for f in fields])


def parse_json_items(text: Column | str, schema: T.StructType) -> Column:
    """The line parsed as the only element of a JSON array of ``schema``.

    Spark's parser stops after the first complete value and ignores what
    follows, so two records run together (a lost line break) would read as
    the first. Wrapped in brackets, anything after the object makes the array
    invalid (null) and a second object makes it hold two elements.
    """
    text = F.col(text) if isinstance(text, str) else text
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.from_json(wrapped, T.ArrayType(schema), STRICT_JSON_OPTIONS)


def single_object(items: Column) -> Column:
    """The object of a line parsed by :func:`parse_json_items`, or null
    unless the line holds exactly one JSON object. Reference ``items`` as a
    column, not as the parse itself, or the line is parsed twice."""
    return F.when(F.size(items) == 1, F.get(items, 0))


def line_outcome(text: Column | str, parsed: Column) -> Column:
    """Classify a line as blank, malformed or one JSON object.

    ``parsed`` must come from :func:`single_object`. A line must also begin
    with ``{`` and end with ``}`` once JSON white space is removed.
    """
    text = F.col(text) if isinstance(text, str) else text
    core = F.btrim(text, F.lit(JSON_WHITESPACE))
    well_formed = parsed.isNotNull() & core.startswith("{") & core.endswith("}")
    return (
        F.when(text.isNull() | is_json_blank(text), F.lit(LINE_BLANK))
        .when(well_formed, F.lit(LINE_OBJECT))
        .otherwise(F.lit(LINE_MALFORMED))
    )


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT field: string, number, boolean, null, object,
    array, or absent when the field does not occur."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
