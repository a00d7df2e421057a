"""Misspelt cities and the names that they most likely stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.operators.lineage import cut_lineage
from cadastro.plans.similar_names import MAX_EDITS, names_in_reach, plain_name

#: A name stands for another one only if that has at least so many times its rows.
TIMES_AS_COMMON = 20
#: Letters that a name must have for each edit; with fewer, "Porto Rile" would pass for "Porto Rigo".
LETTERS_PER_EDIT = 7


def city_repairs(addresses: DataFrame) -> DataFrame:
    """A suggested spelling for each spelling of a city in one state that isn't the main one.

    ``addresses`` are staging rows. Spellings that differ only in case, accents and white
    space are one name, and its most frequent spelling is the main one. A name stands for a
    similar one of its state that is ``TIMES_AS_COMMON`` times as frequent and doesn't
    itself stand for another: the one with the fewest edits, then the most frequent, then
    the first by alphabet. There may be one edit for every ``LETTERS_PER_EDIT`` letters, up to ``MAX_EDITS``.

    Returns ``(uf, cidade, n_rows, suggested, distance, confidence)``. ``confidence`` is
    the suggested name's share of the rows of all names that the spelling may stand for,
    its own included. Missing and blank cities and states take no part.
    """
    uf = F.upper(F.btrim(F.regexp_replace(c.UF, r"[\s\p{Z}]+", " ")))
    # Small beside the addresses and read several times below.
    spellings = cut_lineage(
        addresses.where(f"{c.CIDADE} <> '{c.SOURCE_NULL_TEXT}' and {c.UF} <> '{c.SOURCE_NULL_TEXT}'")
        .groupBy(uf.alias("uf"), c.CIDADE)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("name", plain_name(F.col(c.CIDADE)))
        .where("uf <> '' and name <> ''")
    )
    names = spellings.groupBy("uf", "name").agg(
        F.sum("n_rows").alias("n"), F.max(F.struct("n_rows", c.CIDADE))[c.CIDADE].alias("main")
    )
    # Only frequent names are looked up, so rare ones are never compared with each other.
    frequent = names.where(F.col("n") >= TIMES_AS_COMMON).select("uf", "name")
    every = names.select("uf", "name")
    shorter = names_in_reach(every, frequent, "uf", F.length("a") <= F.length("b"))
    longer = names_in_reach(frequent, every, "uf", F.length("a") < F.length("b"))
    near = shorter.unionAll(longer.select("uf", "b", "a", "distance")).toDF("uf", "name", "other", "distance")
    stands_for = (
        near.where(F.col("distance") * LETTERS_PER_EDIT <= F.length("name"))
        .join(names.select("uf", "name", "n"), ["uf", "name"])
        .join(names.select("uf", F.col("name").alias("other"), F.col("n").alias("n_other"), "main"), ["uf", "other"])
        .where(F.col("n_other") >= TIMES_AS_COMMON * F.col("n"))
    )
    settled = stands_for.join(stands_for.select("uf", F.col("name").alias("other")).distinct(), ["uf", "other"], "left_anti")
    best = settled.groupBy("uf", "name").agg(
        F.min(F.struct("distance", -F.col("n_other"), "other", "main", "n_other")).alias("best"), F.sum("n_other").alias("n_near")
    )
    confidence = F.coalesce(F.col("best.n_other") / (F.col("n") + F.col("n_near")), F.lit(1.0))
    return (
        spellings.join(names, ["uf", "name"])
        .join(best, ["uf", "name"], "left")
        .select(
            "uf",
            c.CIDADE,
            "n_rows",
            F.coalesce("best.main", "main").alias("suggested"),
            F.coalesce("best.distance", F.lit(0)).alias("distance"),
            F.round(confidence, 4).alias("confidence"),
        )
        .where(f"{c.CIDADE} <> suggested")
    )
