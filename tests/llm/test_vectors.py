"""Near vectors and hard negatives, compared with all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastro.llm import pivot_index
from cadastro.llm.hard_negatives import mine_hard_negatives
from cadastro.llm.pivot_index import link_vectors

ROWS = "vec_id bigint, embedding array<float>, label int, n_links string"


def unit(values):
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def crowd(seed=0):
    """Single vectors, small groups, one group with a third of all, exact copies, and chains."""
    draw = np.random.default_rng(seed)
    single = unit(draw.standard_normal((700, 24)))
    parts = [single]
    for size, noise in [(400, 0.1), (60, 0.2), *[(3, 0.15)] * 40]:
        middle = unit(draw.standard_normal(24))
        parts.append(unit(middle + noise * unit(draw.standard_normal((size, 24)))))
    parts.append(np.repeat(single[:1], 30, axis=0))
    turn = np.linspace(0, 1.2, 9)[:, None]
    parts.append(np.cos(turn) * single[1] + np.sin(turn) * unit(single[2] - (single[2] @ single[1]) * single[1]))
    return np.concatenate(parts).astype(np.float32)


def as_rows(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    return spark.createDataFrame([(i, v.tolist(), int(l), "x") for i, (v, l) in enumerate(zip(vectors, labels, strict=True))], ROWS)


@pytest.mark.parametrize("pivots", [1024, 40])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, pivots):
    """With few pivots, most vectors lie in no ball and are found by shared pivots alone."""
    monkeypatch.setattr(pivot_index.choose_pivots, "__defaults__", (0.95, pivots))
    vectors = crowd()
    q = unit(vectors.astype(np.float64))
    near = q @ q.T >= 0.95
    np.fill_diagonal(near, True)
    rows = link_vectors(as_rows(spark, vectors)).toPandas().sort_values("vec_id")
    assert rows.vec_id.tolist() == list(range(len(vectors)))
    found = rows.n_links.to_numpy()
    assert (found <= near.sum(axis=1) - 1).all()
    assert found.sum() >= (0.999 if pivots == 1024 else 0.97) * (near.sum() - len(q))
    reach = near.astype(np.float32)
    for _ in range(5):
        reach = (reach @ reach > 0).astype(np.float32)
    smallest = reach.argmax(axis=1)
    assert (rows.component_id.to_numpy() == smallest).mean() > (0.999 if pivots == 1024 else 0.97)
    assert (rows.kept == (rows.vec_id == rows.component_id)).all()


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 0.0, 0.0]]
    good = [(7, [1.0, 0.0]), (8, [2.0, 0.0]), (8, [2.0, 0.001]), (None, [1e-30, 0.0]), (9, [0.0, 1.0])]
    rows = [(i, v, 0, "x") for i, v in [*enumerate(odd), *good]]
    found = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, ROWS)).collect()), key=str)
    group = [(7, 3, 7, True), (8, 3, 7, False), (8, 3, 7, False), (None, 3, 7, False)]
    assert found == sorted([(i, 0, i, True) for i in range(7)] + group + [(9, 0, 9, True)], key=str)
    assert link_vectors(spark.createDataFrame([], ROWS)).count() == 0
    assert link_vectors(spark.createDataFrame(rows[:3], ROWS)).count() == 3


def all_pairs(ids, labels, vectors, anchors, positives=5, negatives=10):
    q = np.floor(vectors.astype(np.float64) * 256).astype(int)
    for i in np.flatnonzero(anchors):
        scores = q @ q[i]
        order = np.lexsort((ids, -scores))
        near = [j for j in order if j != i and labels[j] == labels[i]][:positives]
        for j in near:
            fit = [n for n in order if labels[n] != labels[i] and 30 * scores[j] <= 100 * scores[n] <= 90 * scores[j]]
            yield from ((ids[i], ids[j], r + 1, ids[n], scores[j], scores[n]) for r, n in enumerate(fit[:negatives]))


def test_hard_negatives_equal_those_of_all_pairs(spark):
    """Coarse components make many equal scores, and the groups put positives on one limit."""
    draw = np.random.default_rng(1)
    vectors = np.concatenate((np.round(draw.standard_normal((900, 6)), 1), np.tile(np.round(draw.standard_normal((3, 6)), 1), (40, 1))))
    vectors = vectors.astype(np.float32)
    labels = draw.choice(5, len(vectors), p=[0.6, 0.2, 0.1, 0.097, 0.003])
    ids = np.arange(len(vectors))
    rows = as_rows(spark, vectors, labels).repartition(7)
    found = mine_hard_negatives(rows, F.col("vec_id") % 9 == 0)
    assert [f.dataType.simpleString() for f in found.schema] == ["bigint", "bigint", "int", "bigint", "bigint", "bigint"]
    expected = [tuple(map(int, r)) for r in all_pairs(ids, labels, vectors, ids % 9 == 0)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rows_that_take_no_part_in_hard_negatives(spark):
    nan = float("nan")
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.5, 0.0], 2), (2, [0.5, 0.0], 2)]
    odd = [(3, None, 2), (4, [nan, 0.0], 2), (5, [0.5, None], 2), (6, [0.5, 0.0], None), (None, [0.5, 0.0], 2), (7, [0.5], 2)]
    rows = spark.createDataFrame([(*r, "x") for r in good + odd], ROWS)
    found = mine_hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.col("vec_id") > 99).count() == 0
