"""Removing long byte strings that occur earlier in the corpus, exactly.

Every window of ``SIZE`` bytes is filed under its anchor, the run of ``ANCHOR`` bytes
in it with the smallest hash. Equal windows have equal anchors, so only texts around
equal anchors need comparing, and neighbouring windows share one anchor and one row:

1. Anchors meet by hash. Where the whole text that an anchor's windows cover is equal
   too, all but the earliest occurrence are repeats.
2. What is left are the earliest occurrences of different surroundings of one anchor,
   which lie at the edges of repeated passages. Their bytes are compared window by
   window. Anchors with very many surroundings are split by window for this.
3. Each text loses the bytes that its repeated windows cover.

Documents are ordered by key, a null key first. Different texts under one key are
documents of their own, told apart and ordered by a hash (``copy``). Rows with equal
keys and texts count as one document and lose the same bytes.

A passage that very many documents hold gives one task few rows: tasks remember the
common ones they have met, pass on only those that may be the earliest, and deal out the
rows of an anchor that has many surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.lineage import cut_lineage
from cadastro.llm.text_batches import RangeHashes, Texts, mix, pieces
from cadastro.sources.sinks import new_folder

SIZE = 100
ANCHOR = 32
#: Surroundings of one anchor that are compared in one place; more are split by window.
MAX_SURROUNDINGS = 1_000
#: Common passages that a task remembers, so that each gives few rows however often it occurs.
REMEMBERED = 1 << 18
_FIRST = -(1 << 63)
_NUMBER_BITS = 23


def _anchors(texts: Texts, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor.

    Their text, first window, number of windows, the anchor's hash and that of all
    they cover together with the anchor's place in it.
    """
    none = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    if len(texts.data) < size:
        return none
    hashes = RangeHashes(texts.data)
    starts = np.arange(len(texts.data) - size + 1)
    owner = texts.owner(starts)
    inside = starts + size <= texts.offsets[owner + 1]
    short = np.arange(len(texts.data) - anchor + 1)
    grams = hashes.of(short, short + anchor)
    smallest = _smallest(grams, size - anchor + 1)
    first = np.concatenate(
        ([True], (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]))
    )
    begins = np.flatnonzero(first)
    counts = np.diff(np.append(begins, len(starts)))
    begins, counts = begins[inside[begins]], counts[inside[begins]]
    at = smallest[begins]
    around = mix(hashes.of(begins, begins + counts - 1 + size) + (at - begins).astype(np.uint64))
    return owner[begins], begins - texts.offsets[owner[begins]], counts, grams[at], around


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbours stands, the first of them in case of ties.

    Positions count within stretches short enough for the bits they get beside the
    value's leading ones.
    """
    found, stretch = [], (1 << _NUMBER_BITS) - width
    for base in range(0, len(values) - width + 1, stretch):
        part = values[base : base + stretch + width - 1]
        bits = np.uint64(_NUMBER_BITS)
        keys = ((part >> bits) << bits) | np.arange(len(part), dtype=np.uint64)
        padded = np.append(keys, np.full(-len(keys) % width, np.uint64(2**64 - 1))).reshape(-1, width)
        ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(padded, axis=1).ravel()
        at = np.arange(len(part) - width + 1)
        least = np.minimum(ahead[at], behind[at + width - 1])
        found.append((least & np.uint64((1 << _NUMBER_BITS) - 1)).astype(np.int64) + base)
    return np.concatenate(found)


def _same_as_first(new: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Which rows agree in all ``columns`` with the first row of their group; ``new`` marks where groups begin."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return np.logical_and.reduce([column == column[first] for column in columns])


class _Common:
    """The earliest occurrences so far of surroundings that one piece of input held twice or more."""

    def __init__(self) -> None:
        # Rows are surroundings, anchor, key, copy and start, sorted by the first.
        self.rows = np.empty((5, 0), np.int64)
        self.anchors = np.empty(0, np.uint64)

    def is_common(self, anchors: np.ndarray, several: np.ndarray) -> np.ndarray:
        """Which ``anchors`` had several surroundings in earlier pieces; remembers those that have them now."""
        known = np.isin(anchors, self.anchors)
        self.anchors = np.union1d(self.anchors, anchors[several & ~known][: REMEMBERED - len(self.anchors)])
        return known

    def seen_earlier(self, rows: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Which of ``rows``, one for each surroundings, occur earlier; remembers the ``common`` ones."""
        found = np.zeros(rows.shape[1], bool)
        place = np.searchsorted(self.rows[0], rows[0])
        if self.rows.shape[1]:
            place = np.minimum(place, self.rows.shape[1] - 1)
            found = (self.rows[:2, place] == rows[:2]).all(axis=0)
        (key, copy, start), held = rows[2:], self.rows[2:, place] if self.rows.shape[1] else rows[2:]
        later = (key > held[0]) | (key == held[0]) & ((copy > held[1]) | (copy == held[1]) & (start > held[2]))
        self.rows[2:, place[found & ~later]] = rows[2:, found & ~later]
        new = np.flatnonzero(common & ~found)[: REMEMBERED - self.rows.shape[1]]
        if len(new):
            rows = np.concatenate((self.rows, rows[:, new]), axis=1)
            self.rows = rows[:, np.argsort(rows[0], kind="stable")]
        return found & later


#: What a task knows of an anchor: nothing, that it is a repeat, or that it has other surroundings elsewhere. Rows
#: of an anchor with many surroundings meet by these too, but for one from each task, which tells the others.
_PLAIN, _REPEAT, _OPEN, _SPREAD = range(4)
_FOUND = "gram bigint, around bigint, key bigint, start bigint, windows bigint, state tinyint, copy bigint"


def _meeting() -> Column:
    """What rows have to share to be compared in one place."""
    return F.when(F.col("state") == _SPREAD, F.xxhash64("gram", "around")).otherwise(F.col("gram"))


def _find_anchors(size: int, anchor: int):
    """One row per run of windows with one anchor, as in ``_FOUND``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Common()
        for batch in batches:
            for piece in pieces(batch, 2):
                text, start, windows, gram, around = _anchors(Texts(piece.column(2)), size, anchor)
                key, copy = (piece.column(i).to_numpy(zero_copy_only=False)[text] for i in (0, 1))
                order = np.lexsort((start, copy, key, around, gram))
                start, windows, gram, around, key, copy = (
                    x[order] for x in (start, windows, gram, around, key, copy)
                )
                new = np.ones(len(gram), bool)
                new[1:] = (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])
                repeat = ~_same_as_first(new, key, copy, start)
                at = np.flatnonzero(new)
                firsts = np.stack([x.view(np.int64)[at] for x in (around, gram, key, copy, start)])
                earlier = known.seen_earlier(firsts, np.diff(np.append(at, len(new))) > 1)
                repeat |= earlier[np.cumsum(new) - 1]
                # Of an anchor's several surroundings, the first that a task meets stands for all.
                own = np.flatnonzero(new & ~repeat)
                anchors, first, group, count = np.unique(gram[own], return_index=True, return_inverse=True, return_counts=True)
                common = known.is_common(anchors, count > 1)
                state = np.full(len(gram), _REPEAT)
                state[own] = np.where(((count > 1) | common)[group], _SPREAD, _PLAIN)
                state[own[first[(count > 1) & ~common]]] = _OPEN
                spread = mix(key.view(np.uint64) + copy.view(np.uint64) + start.astype(np.uint64))
                columns = (np.where(repeat, spread, gram).view(np.int64), around.view(np.int64), key, start, windows)
                found = pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns), pa.array(state.astype(np.int8)), pa.array(copy)],
                    ["gram", "around", "key", "start", "windows", "state", "copy"],
                )
                # Without rows that are there only because the table repeats a row.
                yield found.filter(pa.array(new | repeat))

    return run


def _compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats, with a null ``gram``, and the earliest of each of an anchor's several surroundings.

    Rows come sorted by anchor, surroundings, key, copy and start. An anchor's first row
    waits until the next row tells whether it has other surroundings.
    """
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.concat_batches([waiting[0], batch])
        gram, around, state = (batch.column(i).to_numpy() for i in (0, 1, 5))
        repeat = state == _REPEAT
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new_around = new_gram | np.append(True, around[1:] != around[:-1])
        group = np.cumsum(new_gram) - 1
        several = np.bincount(group, new_around & ~repeat) + 2 * np.bincount(group, state > _REPEAT) > 1
        if waiting is not None:
            several[0] |= waiting[1]
        # A row repeated in the table is no repeat of itself, and once is enough.
        itself = _same_as_first(new_around, *(batch.column(i).to_numpy() for i in (2, 6, 3)))
        again = repeat | ~itself
        chosen = again | (several[group] & new_around)
        if waiting is not None:
            chosen[0] &= not waiting[2]
        at = np.flatnonzero(chosen)
        yield _ranges(batch, at, again[at])
        last = int(np.flatnonzero(new_around)[-1])
        waiting = (batch.slice(last, 1), bool(several[-1]), bool(chosen[last] or (last == 0 and waiting and waiting[2])))


def _ranges(batch: pa.RecordBatch, at: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    rows = batch.take(pa.array(at))
    gram = pa.array(rows.column(0).to_numpy(zero_copy_only=False), pa.int64(), mask=again)
    return pa.RecordBatch.from_arrays([gram, *(rows.column(i) for i in (2, 6, 3, 4))], ["gram", "key", "copy", "start", "windows"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way to their ranges."""
    for batch in batches:
        for piece in pieces(batch, 2):
            texts = Texts(piece.column(2))
            packed = [pa.compress(t, "zstd", asbytes=True) if t else b"" for t in texts.each()]
            sizes = pa.array(np.diff(texts.offsets), pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), sizes, pa.array(packed, pa.binary())], ["key", "copy", "n_bytes", "packed"])


def _unpack(row: dict) -> bytes:
    return pa.decompress(row["packed"], row["n_bytes"], "zstd", asbytes=True) if row["n_bytes"] else b""


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from batch.slice(at, 64).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


_DOC = [("key", pa.int64()), ("copy", pa.int64())]
_PART = pa.schema([("gram", pa.int64()), *_DOC, ("start", pa.int64()), ("part", pa.binary())])
_RANGE = pa.schema([*_DOC, ("start", pa.int64()), ("windows", pa.int64())])
_RESULT = pa.schema(
    [("key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
     ("kept_sha256", pa.string()), ("kept", pa.binary())]
)


def _cut_parts(size: int):
    """The bytes of the ranges that are still to be compared."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _rows(batches):
            text = _unpack(row)
            for r in row["open"]:
                part = text[r["start"] : r["start"] + r["windows"] - 1 + size]
                if len(part) >= size:
                    yield r["gram"], row["key"], row["copy"], r["start"], part

    return lambda batches: _batches(parts(batches), _PART)


def _compare_windows(size: int):
    """Windows that equal an earlier one of the same group; parts come sorted by group, key, copy and start."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        group, seen, last = None, set(), None
        for row in _rows(batches):
            if row["gram"] != group:
                group, seen, last = row["gram"], set(), None
            place = row["key"], row["copy"], row["start"]
            if place == last:  # from a row repeated in the table
                continue
            last, part = place, row["part"]
            for i in range(len(part) - size + 1):
                window = part[i : i + size]
                if window in seen:
                    yield row["key"], row["copy"], row["start"] + i, 1
                else:
                    seen.add(window)

    return lambda batches: _batches(repeats(batches), _RANGE, 50_000)


def _per_row(spans: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts and numbers of windows of each row's ranges; a null list has none."""
    marks = spans.offsets.to_pylist()
    starts, windows = (spans.values.field(n).to_numpy(zero_copy_only=False) for n in ("start", "windows"))
    return [(starts[a:b], windows[a:b]) for a, b in zip(marks, marks[1:], strict=False)]


def _remove(size: int, with_text: bool):
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            found = zip(_per_row(batch.column("repeats")), _per_row(batch.column("windows")), strict=True)
            for i, ranges in enumerate(found):
                text = _unpack({name: batch.column(name)[i].as_py() for name in ("packed", "n_bytes")})
                change = np.zeros(len(text) + 1, np.int64)
                for starts, windows in ranges:
                    np.add.at(change, np.minimum(starts, len(text)), 1)
                    np.subtract.at(change, np.minimum(starts + windows - 1 + size, len(text)), 1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                key = batch.column("key")[i].as_py()
                yield (
                    None if key == _FIRST else key, len(text), len(text) - len(kept), spans,
                    sha256(kept).hexdigest(), kept if with_text else None,
                )

    return lambda batches: _batches(results(batches), _RESULT, 500)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, anchor: int = ANCHOR, with_text: bool = True
) -> DataFrame:
    """Each document without the bytes covered by ``size``-byte strings that start earlier in the corpus.

    Earlier means in a document with a smaller key, or before in the same one;
    strings never cross documents. Returns ``(key, n_bytes, n_removed, n_spans,
    kept_sha256, kept)``: sizes in bytes of UTF-8, the number of removed runs, and what
    is left (``kept``, null unless ``with_text``), which may cut characters apart. Null
    texts count as empty. Results between steps go to new folders under the shared
    checkpoint folder.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(_FIRST)).alias("key"),
        F.xxhash64(text).alias("copy"),
        F.col(text).alias("text"),
    )
    document = ["key", "copy"]
    ranges = (
        texts.mapInArrow(_find_anchors(size, anchor), _FOUND)
        .repartition(_meeting())
        .sortWithinPartitions("gram", "around", *document, "start")
        .mapInArrow(_compare_anchors, "gram bigint, key bigint, copy bigint, start bigint, windows bigint")
    )
    span = F.struct("start", "windows")
    folder = new_folder(spark, "repeats")
    ranges.groupBy(*document).agg(
        F.collect_list(F.when(F.col("gram").isNull(), span)).alias("repeats"),
        F.collect_list(F.when(F.col("gram").isNotNull(), F.struct("gram", "start", "windows"))).alias("open"),
    ).write.parquet(f"{folder}/ranges")
    found = spark.read.parquet(f"{folder}/ranges")

    packed = texts.mapInArrow(_pack, "key bigint, copy bigint, n_bytes bigint, packed binary")
    packed.join(found.where(F.size("open") > 0).select(*document, "open"), document).mapInArrow(
        _cut_parts(size), "gram bigint, key bigint, copy bigint, start bigint, part binary"
    ).write.parquet(f"{folder}/parts")
    windows = (
        _split_common(spark.read.parquet(f"{folder}/parts"), size)
        .repartition("gram")
        .sortWithinPartitions("gram", *document, "start")
        .mapInArrow(_compare_windows(size), "key bigint, copy bigint, start bigint, windows bigint")
        .groupBy(*document)
        .agg(F.collect_list(span).alias("windows"))
    )
    return (
        packed.join(found.select(*document, "repeats"), document, "left")
        .join(windows, document, "left")
        .mapInArrow(
            _remove(size, with_text),
            "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
        )
        .withColumnRenamed("key", key)
    )


def _split_common(parts: DataFrame, size: int) -> DataFrame:
    """Parts around anchors with very many surroundings as single windows, grouped by their own hash."""
    # Kept apart from the join, so that Spark can split the parts of a very common anchor.
    common = cut_lineage(
        parts.groupBy("gram").count().where(F.col("count") > MAX_SURROUNDINGS).select("gram", F.lit(True).alias("common"))
    )
    marked = parts.join(common, "gram", "left")
    at = F.explode(F.sequence(F.lit(0), F.length("part") - size)).alias("at")
    single = marked.where("common").select("key", "copy", "start", "part", at).select(
        "key", "copy", (F.col("start") + F.col("at")).alias("start"), F.substring("part", F.col("at") + 1, F.lit(size)).alias("part")
    )
    return (
        marked.where("common is null")
        .select("gram", "key", "copy", "start", "part")
        .unionByName(single.withColumn("gram", F.xxhash64("part")))
    )
