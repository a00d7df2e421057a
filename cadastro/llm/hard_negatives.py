"""Hard negatives for contrastive training, by slot-decomposed selection.

An anchor's positives are the rows of its own label that score highest with it. For each
positive, hard negatives are rows of other labels whose score lies in a window below the
positive's. The windows of one anchor overlap, so they are not searched one by one: the
positives' upper limits cut the scores into disjoint slots, each task keeps the best few
rows of each slot, and a window's answer is the best of its own slot and all lower ones.

Anchors meet the rows in blocks, with one matrix product for each pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastro.llm.vectors import is_finite, matrix, of_common_length
from cadastro.operators.lineage import cut_lineage

POSITIVES = 5
NEGATIVES = 10
#: A hard negative's score as a percentage of the positive's.
WINDOW = (30, 90)
#: Steps into which a component's unit is divided, so that scores are whole numbers.
STEPS = 256
ANCHOR_BLOCK = 512
ROW_BLOCK = 2048
#: Blocks of anchors for which a task holds results before it hands them on.
HELD_BLOCKS = 32

_ROW = "row bigint, key bigint, label bigint, vector array<double>"
_BLOCK = "rows array<bigint>, keys array<bigint>, labels array<bigint>, vectors array<array<double>>, limits array<array<bigint>>"
_BEST = ["anchor", "slot", "row", "key", "score"]


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """The rows of each partition in blocks of up to ``size``, one block a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                piece = batch.slice(at, size)
                lists = [pa.ListArray.from_arrays([0, piece.num_rows], pa.concat_arrays([c])) for c in piece.columns]
                yield pa.RecordBatch.from_arrays(lists, names=["rows", "keys", "labels", "vectors", "limits"])

    return rows.select("row", "key", "label", "vector", "limits").mapInArrow(run, _BLOCK)


class _Best:
    """The best ``most`` rows of each anchor and slot that one task has seen for a block of anchors."""

    def __init__(self, anchors: pa.StructScalar, limits: np.ndarray, most: int):
        self.rows, self.keys, self.labels, self.vectors = anchors
        self.limits, self.most = limits, most
        self.least = np.full((len(self.rows), limits.shape[1]), -np.inf)
        self.found = np.empty((5, 0), np.int64)

    def add(self, rows: np.ndarray, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        scores = self.vectors @ vectors.T
        fits = (self.labels[:, None] == labels) == same_label
        fits &= self.rows[:, None] != rows
        new = [self.found]
        for slot in range(self.limits.shape[1]):
            below = 100 * scores <= self.limits[:, slot, None]
            if slot + 1 < self.limits.shape[1]:
                below &= 100 * scores > self.limits[:, slot + 1, None]
            at, column = np.nonzero(fits & below & (scores >= self.least[:, slot, None]))
            new.append(np.stack((at, np.full(len(at), slot), rows[column], keys[column], scores[at, column].astype(np.int64))))
        found = np.concatenate(new, axis=1)
        found = found[:, np.lexsort((found[2], found[3], -found[4], found[1], found[0]))]
        group = found[0] * self.limits.shape[1] + found[1]
        first = np.searchsorted(group, group)
        place = np.arange(len(group)) - first
        self.found = found[:, place < self.most]
        full = found[:, place == self.most - 1]
        self.least[full[0], full[1]] = full[4]

    def batch(self) -> pa.RecordBatch:
        at, *rest = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.rows[at], *rest)], names=_BEST)


def best_by_slot(anchors: DataFrame, blocks: DataFrame, most: int, same_label: bool) -> DataFrame:
    """``(anchor, slot, row, key, score)``: each anchor's best ``most`` rows in each slot.

    An anchor's ``limits`` fall; slot i takes scores of up to a hundredth of its limit and
    above that of the next slot. Of equal scores the smaller key comes first.
    """
    sides = _packed(anchors, ANCHOR_BLOCK).toDF("a_rows", "a_keys", "a_labels", "a_vectors", "a_limits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _Best] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                rows, keys, labels, vectors, limits, *others = (c.slice(i, 1).flatten() for c in batch.columns)
                name = rows[0].as_py()
                if name not in held:
                    if len(held) == HELD_BLOCKS:
                        yield from (best.batch() for best in held.values())
                        held.clear()
                    numbers = (x.to_numpy() for x in (rows, keys, labels))
                    held[name] = _Best((*numbers, matrix(vectors)), matrix(limits), most)
                held[name].add(*(x.to_numpy() for x in others[:3]), matrix(others[3]), same_label)
        yield from (best.batch() for best in held.values())

    # A given set of anchors against all rows, in blocks: no pair of rows is ever a row of a table.
    met = sides.crossJoin(blocks.drop("limits"))
    found = met.mapInArrow(run, "anchor bigint, slot bigint, row bigint, key bigint, score bigint")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key", "row")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Hard negatives of the ``rows`` for which ``is_anchor`` holds, searched among all rows.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``:
    for each anchor and each of its best ``positives`` rows of the same label, up to
    ``negatives`` rows of other labels whose score is between ``window`` per cent of the
    positive's. Higher scores come first, of equal ones the smaller key.

    Components are rounded down to 1/``STEPS``; a score is the inner product in those units,
    exact up to 2**53. Rows without a key or label take no part, nor do vectors that are null,
    hold a null, infinite or undefined component or have another length than most. Keys and
    labels are integers. Rows that repeat a key count one by one. An anchor without positives,
    or a positive without negatives, gives no row.
    """
    low, high = window
    taken = rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("bigint").alias("key"),
        F.col(label).cast("bigint").alias("label"),
        F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("key").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))
    taken = cut_lineage(of_common_length(taken, "vector").where(F.size("vector") > 0))
    steps = F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    taken = taken.withColumn("vector", steps)
    whole = F.array(F.lit(2**63 - 1))
    anchors = taken.where("is_anchor").withColumn("limits", whole)
    blocks = cut_lineage(_packed(taken.withColumn("limits", whole), ROW_BLOCK))

    near = cut_lineage(best_by_slot(anchors, blocks, positives, same_label=True))
    of_anchor = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "key", "score"))).alias("positives"))
    limits = F.transform("positives", lambda p: p["score"] * high)
    # Blocks need as many limits from every anchor; those added leave their slots empty.
    filled = F.concat(limits, F.array_repeat(F.element_at(limits, -1), F.lit(positives) - F.size("positives")))
    with_limits = anchors.drop("limits").join(of_anchor.select(F.col("anchor").alias("row"), filled.alias("limits")), "row")
    slots = best_by_slot(with_limits, blocks, negatives, same_label=False)
    # Slots are disjoint and fall, so their rows in order of slot and place are in order of score.
    ordered = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "key", "score"))).alias("found"))
    pairs = of_anchor.join(ordered, "anchor").select("anchor", "found", F.posexplode("positives").alias("slot", "positive"))
    suffix = F.slice(F.filter("found", lambda n: n["slot"] >= F.col("slot")), 1, negatives)
    fitting = F.filter(suffix, lambda n: n["score"] * 100 >= F.col("positive")["score"] * low)
    named = taken.where("is_anchor").select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id"))
    return (
        pairs.join(named, "anchor")
        .select("anchor_id", "positive", F.posexplode(fitting).alias("at", "negative"))
        .select(
            "anchor_id",
            F.col("positive.key").alias("positive_id"),
            (F.col("at") + 1).cast("int").alias("rank"),
            F.col("negative.key").alias("negative_id"),
            F.col("positive.score").alias("positive_score"),
            F.col("negative.score").alias("negative_score"),
        )
    )
