"""Enrichment of a base table by left joins on one key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Joined rows of one key that one task may produce; a key with more is spread over several.
ROWS_PER_TASK = 1 << 18
#: Most keys that are spread. Any other key then has less than this fraction of all joined rows.
SPREAD_KEYS = 10_000
SALT = "_salt"
SALTS = "_salts"


def left_join(base: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Left outer equi-join on ``key`` keeping one key column.

    Every base row is paired with every side row of equal key; a base row
    without a match gets nulls; side rows without a base row vanish.
    """
    return left_enrich(base, [side], key)


def left_enrich(base: DataFrame, sides: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join ``base`` to each of ``sides`` in turn on ``key``.

    Side rows multiply: a key with b base rows and s1, s2, ... side rows
    yields b * max(s1, 1) * max(s2, 1) * ... rows.

    The rows of a key whose product exceeds ``ROWS_PER_TASK`` are dealt over
    several salts by a hash of their values, and its side rows repeated once per
    salt, so that each base row still meets all of them. Every other key has one
    salt. Base rows that agree in all columns share a salt: keep a column that
    tells them apart if many do.
    """
    salts = _salts([base, *sides], key)
    result = base
    for i, side in enumerate(sides, 1):
        number = F.coalesce(F.col(SALTS)[i - 1], F.lit(1))
        dealt = result.join(salts, key, "left").withColumn(SALT, F.pmod(F.xxhash64(*result.columns), number))
        copies = side.join(salts, key, "left").withColumn(
            SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), number - 1))
        )
        joined = dealt.drop(SALTS).join(copies.drop(SALTS), [key, SALT], "left")
        result = joined.drop(SALT)
    return result


def _salts(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """``(key, _salts)`` with a number for each join, for the keys with the most joined rows.

    One array holds them all, so that every join reads the same broadcast table.
    """

    def ones(at: int) -> list[Column]:
        return [F.lit(int(i == at)).cast("bigint").alias(f"n_{i}") for i in range(len(tables))]

    rows = reduce(DataFrame.unionAll, (table.select(key, *ones(i)) for i, table in enumerate(tables)))
    counts = rows.groupBy(key).agg(*(F.sum(f"n_{i}").cast("double").alias(f"n_{i}") for i in range(len(tables))))
    products = [F.col("n_0")]
    for i in range(1, len(tables)):
        products.append(products[-1] * F.greatest(F.col(f"n_{i}"), F.lit(1.0)))
    most = (
        counts.withColumn("joined", products[-1])
        .where(F.col("joined") > ROWS_PER_TASK)
        .orderBy(F.desc("joined"), key)
        .limit(SPREAD_KEYS)
    )
    numbers = F.array(*(F.ceil(p / ROWS_PER_TASK).cast("bigint") for p in products[1:]))
    return F.broadcast(most.select(key, numbers.alias(SALTS)))
