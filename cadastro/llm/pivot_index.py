"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points ("pivots"), in order. Vectors
that point nearly the same way have nearly the same nearest pivots, so each vector is
filed under every ``SHARED`` of its nearest ones; what meets in such a list shares at
least that many, and its cosine is then verified.

Dense groups of near copies would meet in all pairs. They are found by geometry instead:
pivots lie in the middle of the groups seen in a sample, and vectors within half the
limit angle of one pivot (its "ball") are all linked to each other, which needs counting
but no comparing. Of the vectors near a ball, those certain to be linked to all of it
are counted as well, and only the rest is compared with its members, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.vectors import is_finite, matrix, of_common_length
from cadastro.operators.components import connected_components
from cadastro.operators.lineage import cut_lineage

MIN_COSINE = 0.95
#: Vectors from which pivots are chosen, and how many are. Both tables fit into any task.
SAMPLE = 8192
PIVOTS = 1024
#: Of a vector's nearest pivots so many count, and near vectors share at least so many of them.
NEAREST = 8
SHARED = 3
#: Vectors of a ball or beside it that are compared at once.
BLOCK = 1024
_AT_ONCE = 2048
#: Taken off angles that decide without a comparison, for rounding.
_SLACK = 1e-6

DESCRIBED = (
    "row bigint, key bigint, vector array<double>, content binary, ball int, angle double, "
    "beside array<struct<ball: int, angle: double>>, lists array<bigint>"
)


def choose_pivots(sample: np.ndarray, min_cosine: float = MIN_COSINE, most: int = PIVOTS) -> np.ndarray:
    """Reference directions: the middles of the sample's dense groups, largest first, then single vectors."""
    near = np.zeros(len(sample), np.int64)
    for i in range(0, len(sample), _AT_ONCE):
        near[i : i + _AT_ONCE] = (sample[i : i + _AT_ONCE] @ sample.T >= min_cosine).sum(axis=1)
    free, pivots = np.ones(len(sample), bool), []
    for i in np.argsort(-near, kind="stable"):
        if len(pivots) == most:
            break
        if free[i]:
            group = sample @ sample[i] >= min_cosine
            group[i] = True
            middle = sample[group & free].sum(axis=0)
            pivots.append(middle / np.linalg.norm(middle))
            free &= ~group
    return np.array(pivots)


def describe(vectors: DataFrame, pivots: np.ndarray, min_cosine: float) -> DataFrame:
    """``(row, key, vector)`` with each vector scaled to length 1, its ball if it lies in one, the balls that it
    may have links to, and otherwise the lists in which it is filed."""
    limit = math.acos(min_cosine)
    half = limit / 2 - _SLACK
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    taken = min(NEAREST, len(pivots))
    subsets = np.array(list(combinations(range(taken), min(SHARED, taken))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _AT_ONCE):
                piece = batch.slice(at, _AT_ONCE)
                unit = matrix(piece.column(2))
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cosines = unit @ places.T
                nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :taken]
                angles = np.arccos(np.clip(np.take_along_axis(cosines, nearest[:, :1], 1)[:, 0], -1, 1))
                inside = angles <= half
                own = np.where(inside, nearest[:, 0], -1)
                beside = [[] for _ in own]
                # Of two balls, only the vectors of that with the smaller number look at the other.
                for i, ball in zip(*np.nonzero(cosines >= math.cos(min(limit + half, math.pi))), strict=True):
                    if ball > own[i]:
                        beside[i].append({"ball": int(ball), "angle": float(math.acos(min(1.0, cosines[i, ball])))})
                keys = np.zeros((len(unit), len(subsets)), np.int64)
                for column in np.sort(nearest[:, subsets], axis=2).transpose(2, 0, 1):
                    keys = keys * PIVOTS + column
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0),
                        piece.column(1),
                        pa.array(list(unit), pa.list_(pa.float64())),
                        pa.array([blake2b(v.tobytes(), digest_size=16).digest() for v in unit], pa.binary()),
                        pa.array(own, pa.int32(), mask=~inside),
                        pa.array(angles),
                        pa.array(beside, pa.list_(pa.struct([("ball", pa.int32()), ("angle", pa.float64())]))),
                        pa.array([[] if held else k for held, k in zip(inside, keys, strict=True)], pa.list_(pa.int64())),
                    ],
                    names=["row", "key", "vector", "content", "ball", "angle", "beside", "lists"],
                )

    return vectors.mapInArrow(run, DESCRIBED)


def _verified(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """The ``pairs(a, b, va, vb)`` whose vectors have at least that cosine, without the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.einsum("ij,ij->i", matrix(batch.column(2)), matrix(batch.column(3))) >= min_cosine
            yield batch.select([0, 1]).filter(pa.array(near))

    return pairs.select("a", "b", "va", "vb").mapInArrow(run, "a binary, b binary")


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows(ball, row, vector)`` packed into blocks of about ``BLOCK`` vectors of one ball."""
    numbers = rows.groupBy("ball").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = rows.join(numbers, "ball").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    packed = dealt.groupBy("ball", "block").agg(F.collect_list(F.struct("row", "vector")).alias("held"))
    return packed.select("ball", F.col("held.row").alias("rows"), F.col("held.vector").alias("vectors"))


def _count_across(beside: DataFrame, members: DataFrame, min_cosine: float) -> DataFrame:
    """``(row, ball, n)``: links between vectors beside a ball and its members; members have no ``ball``."""
    left = _blocks(beside).toDF("ball", "rows", "vectors")
    right = _blocks(members).toDF("ball", "other_rows", "other_vectors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ball, *held = (batch.column(c).slice(i, 1) for c in range(5))
                rows, vectors, other_rows, other_vectors = (x.flatten() for x in held)
                near = matrix(vectors) @ matrix(other_vectors).T >= min_cosine
                counts = np.concatenate((near.sum(axis=1), near.sum(axis=0)))
                balls = pa.concat_arrays([pa.array([ball[0].as_py()] * len(rows), pa.int32()), pa.nulls(len(other_rows), pa.int32())])
                found = pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([rows, other_rows]), balls, pa.array(counts.astype(np.int64))], names=["row", "ball", "n"]
                )
                yield found.filter(pa.array(counts > 0))

    return left.join(right, "ball").mapInArrow(run, "row bigint, ball int, n bigint")


def link_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for each row of ``vectors``.

    ``n_links`` counts the other vectors found with at least ``min_cosine`` (over 0), a
    double-precision cosine; nothing below it is linked. ``component_id`` is the smallest
    key that can be reached over links, and ``kept`` marks one row of each component, that
    with this key. A vector that is null, zero or holds a null, infinite or undefined
    component links with nothing, nor does one of another length than most vectors have.
    Keys are integers; rows that repeat a key are vectors of their own, and a row without a
    key names no component that has others.
    """
    numbered = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("bigint").alias("key"), F.col(vector).alias("vector")
    )
    numbered = cut_lineage(numbered)
    usable = of_common_length(numbered.where(is_finite("vector") & F.exists("vector", lambda x: x != 0)), "vector")
    chosen = usable.orderBy(F.xxhash64("vector"), "row").limit(SAMPLE).select("vector").toArrow()
    if not len(chosen):
        alone = F.lit(0).cast("bigint").alias("n_links")
        return numbered.select(F.col("key").alias(key), alone, F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    sample = matrix(chosen.column("vector").combine_chunks())
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    pivots = choose_pivots(sample / np.linalg.norm(sample, axis=1, keepdims=True), min_cosine)
    described = cut_lineage(describe(usable, pivots, min_cosine))

    # Nodes sort by their key, those without one last, so that a component's smallest node names it.
    node = F.struct(F.col("key").isNull().alias("nameless"), "key", "row")
    figures = [F.count("*").alias("size"), F.min(node).alias("first")]
    balls = described.where("ball is not null").groupBy("ball").agg(*figures, F.max("angle").alias("radius"))
    balls = cut_lineage(balls)
    loose = described.where("ball is null")
    copies = cut_lineage(
        loose.groupBy("content").agg(*figures, F.first("vector").alias("vector"), F.first("lists").alias("lists"))
    )
    first = F.coalesce("ball_first", "copy_first")
    grouped = (
        described.join(balls.select("ball", F.col("size").alias("ball_size"), F.col("first").alias("ball_first")), "ball", "left")
        .join(copies.select("content", F.col("size").alias("copy_size"), F.col("first").alias("copy_first")), "content", "left")
        .select("row", "content", "ball", "vector", "beside", first.alias("first"), F.coalesce("ball_size", "copy_size").alias("size"))
    )

    limit = math.acos(min_cosine)
    near = (
        grouped.select("row", "vector", F.col("first").alias("a"), F.inline("beside"))
        .join(balls.withColumnRenamed("first", "b"), "ball")
        .where(F.col("angle") <= F.col("radius") + limit + _SLACK)
        .withColumn("whole", F.col("angle") + F.col("radius") <= limit - _SLACK)
    )
    near = cut_lineage(near)
    whole, partly = near.where("whole"), near.where("not whole")
    members = described.join(partly.select("ball").distinct(), "ball", "left_semi")
    across = cut_lineage(
        _count_across(partly.select("ball", "row", "vector"), members.select("ball", "row", "vector"), min_cosine)
    )
    filed = copies.select("content", F.explode("lists").alias("list"))
    met = filed.toDF("a", "list").join(filed.toDF("b", "list"), "list").where("a < b").select("a", "b").distinct()
    sides = copies.select("content", "vector")
    pairs = met.join(sides.toDF("a", "va"), "a").join(sides.toDF("b", "vb"), "b")
    links = cut_lineage(_verified(pairs, min_cosine))
    both = links.unionAll(links.select("b", "a")).toDF("content", "other")
    others = copies.select(F.col("content").alias("other"), "size", F.col("first").alias("b"))
    by_content = both.join(others, "other").groupBy("content").agg(F.sum("size").alias("n_content"))
    by_ball = whole.groupBy("ball").agg(F.count("*").alias("n_ball"))
    by_row = whole.select("row", F.col("size").alias("n")).unionAll(across.select("row", "n")).groupBy("row").agg(F.sum("n").alias("n_row"))

    joined = whole.select("a", "b").unionAll(
        near.join(across.where("ball is not null").select("row", "ball").distinct(), ["row", "ball"], "left_semi").select("a", "b")
    )
    named = copies.select("content", "first")
    joined = joined.unionAll(
        links.join(named.toDF("a", "first_a"), "a").join(named.toDF("b", "first_b"), "b").select("first_a", "first_b")
    )
    components = connected_components(joined).withColumnRenamed("node", "first")
    counted = (
        grouped.select("row", "content", "ball", "first", "size")
        .join(by_content, (grouped["content"] == by_content["content"]) & F.col("ball").isNull(), "left")
        .drop(by_content["content"])
        .join(by_ball, "ball", "left")
        .join(by_row, "row", "left")
        .join(components, "first", "left")
        .select("row", _total("size", "n_content", "n_ball", "n_row").alias("linked"), F.coalesce("component", "first").alias("root"))
    )
    found = numbered.select("row", "key").join(counted, "row", "left")
    alone = F.col("root").isNull()
    return found.select(
        F.col("key").alias(key),
        F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"),
        F.when(alone, F.col("key")).otherwise(F.col("root.key")).alias("component_id"),
        (alone | (F.col("root.row") == F.col("row"))).alias("kept"),
    )


def _total(*names: str) -> Column:
    return reduce(Column.__add__, (F.coalesce(F.col(n), F.lit(0)) for n in names))
