"""Mixing sources to target weights by balanced sampling.

Each source gets a target number of words. Its documents are taken as often as the
target needs on average: a whole number of times, plus once more with some
probability. The cube method settles who gets the extra time. It moves the
probabilities of a few documents at once along directions that leave the expected
numbers of documents and of words unchanged, until each is 0 or 1. What remains
undecided in each group of documents is settled together in the next round, and
the last few documents of a source by the nearest total.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastro.operators.lineage import cut_lineage

#: Documents settled in one group; each leaves at most two undecided.
GROUP_DOCS = 5_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
_SURE = 1e-9


def source_targets(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, source_docs, target)`` from rows of ``(source, size)``.

    Sources in order of their code points, null last, have the ``weights`` in turn
    and divide ``share`` of all words by them. No target exceeds ``most`` times its
    source; what that leaves over goes to the others by weight. A source is full if
    its limit for each unit of weight is below the final level, so one pass over the
    sources sorted by that limit finds the level.
    """
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    before = Window.orderBy("limit_per_weight", "turn").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(column: str) -> F.Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    limit = most * F.col("source_size")
    return (
        by_source.withColumn("turn", turn)
        .withColumn("weight", F.get(F.lit(list(weights)), F.col("turn") % len(weights)))
        .withColumn("limit", limit)
        .withColumn("limit_per_weight", limit / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - earlier("limit"))
        .withColumn("level", F.col("left") / (F.sum("weight").over(everything) - earlier("weight")))
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            "source_docs",
            F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def settle(sizes: np.ndarray, chances: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Chances after the flight: 0 or 1 for all but two documents at most, or for all if ``last``.

    The expected numbers of documents and words stay as they are until then.
    """
    rng = np.random.default_rng(seed)
    chances = chances.astype(float).copy()
    size, chance = sizes.tolist(), chances.tolist()
    held: list[int] = []
    for i, p in enumerate(chance):
        if not _SURE < p < 1 - _SURE:
            chance[i] = float(round(p))
            continue
        held.append(i)
        if len(held) == 3:
            _step(size, chance, held, rng.random())
    if last and held:
        expected = sum(size[i] * chance[i] for i in held)
        best = min(
            product((0.0, 1.0), repeat=len(held)),
            key=lambda pick: abs(sum(size[i] * x for i, x in zip(held, pick, strict=True)) - expected),
        )
        for i, x in zip(held, best, strict=True):
            chance[i] = x
    return np.array(chance)


def _step(size: list[float], chance: list[float], held: list[int], draw: float) -> None:
    """Move three chances along the direction that keeps their sum and their words, up to 0 or 1."""
    a, b, c = (size[i] for i in held)
    move = (c - b, a - c, b - a)
    if not any(move):
        move = (1.0, -1.0, 0.0)
    up = min((1 - chance[i] if m > 0 else chance[i]) / abs(m) for i, m in zip(held, move, strict=True) if m)
    down = min((chance[i] if m > 0 else 1 - chance[i]) / abs(m) for i, m in zip(held, move, strict=True) if m)
    by = up if draw * (up + down) < down else -down
    for i, m in zip(held, move, strict=True):
        chance[i] += by * m
        if not _SURE < chance[i] < 1 - _SURE:
            chance[i] = float(round(chance[i]))
    held[:] = [i for i in held if 0 < chance[i] < 1]


def _settle_groups(units: DataFrame, last: bool) -> DataFrame:
    """One flight for each source and group; rows and columns stay, chances change."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "key", "size"], kind="stable")
        seed = abs(int(group["draw"].iloc[0]))
        return group.assign(chance=settle(group["size"].to_numpy(float), group["chance"].to_numpy(), seed, last))

    return units.groupBy("source", "group").applyInPandas(run, units.schema)


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MAX_REPEATS,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (its source's) and ``taken``.

    ``taken`` is the number of words that the mix takes from the document, repeats
    counted: its size times 0 to ``most``. The same rows give the same mix. Rows
    that agree in key, source and size share one decision; a null key or source is
    a value like others, a null text has no words. Existing columns of these names
    are replaced.
    """
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    sized = docs.drop("source_size", "target", "taken").withColumn("size", words)
    rows = cut_lineage(
        sized.groupBy(F.col(key).alias("key"), F.col(source).alias("source"), F.col("size").alias("each"))
        .agg(F.count("*").alias("n"))
        .withColumn("size", F.col("each") * F.col("n"))
    )
    targets = cut_lineage(source_targets(rows, weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(rate + _SURE))
        .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64(F.col("key"), F.lit("mix")))
        .withColumn("group", F.pmod("draw", F.ceil(F.col("source_docs") / GROUP_DOCS)))
        .select("key", "source", "each", "size", "source_size", "target", "whole", "chance", "draw", "group")
    )
    groups = -(-(targets.agg(F.max("source_docs")).first()[0] or 0) // GROUP_DOCS)
    open_chance = (F.col("chance") > 0) & (F.col("chance") < 1)
    settled = []
    while groups > 1:
        flown = cut_lineage(_settle_groups(units, last=False))
        settled.append(flown.where(~open_chance))
        groups = -(-groups // GROUP_DOCS)
        units = flown.where(open_chance).withColumn("group", F.floor(F.col("group") / GROUP_DOCS))
    decided = _settle_groups(units, last=True)
    for part in settled:
        decided = decided.unionByName(part)
    decided = decided.select(
        F.col("key").alias("__key"),
        F.col("source").alias("__source"),
        F.col("each").alias("__each"),
        "source_size",
        "target",
        (F.col("each") * (F.col("whole") + F.round("chance"))).cast("bigint").alias("taken"),
    )
    same = (
        F.col(key).eqNullSafe(F.col("__key"))
        & F.col(source).eqNullSafe(F.col("__source"))
        & (F.col("size") == F.col("__each"))
    )
    return sized.join(decided, same, "left").drop("__key", "__source", "__each")
