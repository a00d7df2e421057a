"""Double registrations whose names were typed differently.

Names at most ``MAX_EDITS`` edits apart are found without comparing all pairs: cut into one
piece more than that, a name has at least one piece that the other holds unchanged. The first
piece up to whose end there are no more edits than pieces before it is such a one: piece ``i``
(from 0) then has ``i`` edits before it and at most ``MAX_EDITS - i`` after it, which limits how far
it can be shifted. So names of one birth date are filed under their pieces, and looked up by
all pieces of their own that could be such a one.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.text import strip_spaces
from cadastro.plans.current import PLACEHOLDER_DATES, UNIDENTIFIED

MAX_EDITS = 2


def _unmarked_letters() -> tuple[str, str]:
    """All letters that Unicode composes from a plain lower-case letter and marks, and the plain letters."""
    pairs = []
    for letter in map(chr, range(0x80, sys.maxunicode + 1)):
        plain = unicodedata.normalize("NFD", letter)
        if len(plain) > 1 and all(unicodedata.combining(mark) for mark in plain[1:]) and letter == letter.lower():
            pairs.append((letter, plain[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_name(name: Column) -> Column:
    """A name in lower case, without marks on letters and with single spaces between its words."""
    bare = F.regexp_replace(F.translate(F.lower(name), *_unmarked_letters()), r"\p{M}+", "")
    return F.btrim(F.regexp_replace(bare, r"[\s\p{Z}]+", " "))


def _pieces(length: Column) -> list[tuple[Column, Column]]:
    """Where each piece of a name of that length starts (from 0), and its length."""
    count = MAX_EDITS + 1
    starts = [F.floor(length * i / count).cast("int") for i in range(count + 1)]
    return [(start, end - start) for start, end in zip(starts, starts[1:], strict=False)]


def _key(length: Column, piece: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(piece), text)


def names_in_reach(filed: DataFrame, sought: DataFrame, group: str, pairs: Column) -> DataFrame:
    """Pairs ``(group, a, b, distance)`` of names of one ``group``, 1 to ``MAX_EDITS`` edits apart.

    ``a`` is a name of ``filed``, ``b`` one of ``sought``; both have distinct rows
    ``(group, name)``. ``pairs`` is a condition on ``a`` and ``b`` that must rule out
    pairs whose ``a`` is longer.
    """
    name, length = F.col("name"), F.length("name")
    keys = [_key(length, i, F.substring(name, at + 1, size)) for i, (at, size) in enumerate(_pieces(length))]
    sought_keys = []
    for shorter in range(MAX_EDITS + 1):
        other = length - shorter
        for i, (at, size) in enumerate(_pieces(other)):
            after = MAX_EDITS - i
            for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                inside = (other >= 0) & (at + shift >= 0) & (at + shift + size <= length)
                sought_keys.append(F.when(inside, _key(other, i, F.substring(name, at + shift + 1, size))))
    left = filed.select(group, name.alias("a"), F.explode(F.array(*keys)).alias("piece"))
    right = sought.select(group, name.alias("b"), F.explode(F.array_distinct(F.array_compact(F.array(*sought_keys)))).alias("piece"))
    # Each name has many pieces, so these tables are far larger than those whose size Spark knows when it picks a join.
    met = left.join(right.hint("merge"), [group, "piece"]).where(pairs)
    close = met.withColumn("distance", F.levenshtein("a", "b", MAX_EDITS)).where("distance > 0")
    return close.select(group, "a", "b", "distance").distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``(born, a, b, distance)`` of distinct ``names(born, name)`` of one date, 1 to ``MAX_EDITS`` edits apart.

    ``a`` is no longer than ``b``.
    """
    ordered = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    return names_in_reach(names, names, "born", ordered)


def similar_people(customers: DataFrame) -> DataFrame:
    """Pairs ``(code_a, code_b, distance)`` of codes with one birth date and names at most ``MAX_EDITS`` edits apart.

    ``distance`` is the least between names of such records. Codes are taken without
    surrounding spaces, names without regard to case, accents and the number of spaces.
    Blank codes and names, the unidentified code and placeholder dates take no part. A pair of
    pairs with a common code doesn't make a third one.
    """
    people = customers.select(
        strip_spaces(F.col(c.V_ID_CLI)).alias("code"), F.col(c.D_DT_NASC).alias("born"), plain_name(F.col(c.NM_CLI)).alias("name")
    ).where(
        ~F.col("code").isin("", UNIDENTIFIED)
        & F.col("born").isNotNull()
        & ~F.col("born").cast("string").isin(*PLACEHOLDER_DATES)
        & (F.col("name") != "")
    )
    people = people.distinct()
    names = people.select("born", "name").distinct()
    # Equal names are at distance 0 from themselves; each pair of different ones counts in both directions.
    near = similar_names(names)
    links = (
        near.unionAll(near.select("born", "b", "a", "distance"))
        .unionAll(names.select("born", "name", "name", F.lit(0)))
        .toDF("born", "name", "other", "distance")
    )
    pairs = (
        people.toDF("code_a", "born", "name")
        .join(links, ["born", "name"])
        .join(people.toDF("code_b", "born", "other"), ["born", "other"])
        .where("code_a < code_b")
    )
    return pairs.groupBy("code_a", "code_b").agg(F.min("distance").alias("distance"))
