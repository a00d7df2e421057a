"""Vectorised work on whole texts: Arrow batches in, numpy arrays over their UTF-8 bytes inside."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once; a longer text makes a piece of its own.
PIECE_BYTES = 2 << 20

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
SPACES = b"\t\n\v\f\r "
IS_SPACE = np.isin(np.arange(256), list(SPACES))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def add_text_columns(
    docs: DataFrame,
    text: str,
    compute: Callable[..., list[pa.Array]],
    added: str,
    keep: list[str] | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) and those that ``compute`` derives from the texts.

    ``added`` is the DDL of the new columns; a kept column of the same name gives
    way to the new one. Each row stays one row. ``compute`` also gets the columns ``also``.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    source = docs.select(*kept, *(c for c in (text, *also) if c not in kept))
    at, width = source.columns.index(text), len(kept)
    others = [source.columns.index(c) for c in also]
    schema = StructType([source.schema[c] for c in kept] + list(new))
    labels = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, at):
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:width], *compute(Texts(piece.column(at)), *map(piece.column, others))], names=labels
                )

    return source.mapInArrow(run, schema)


def pieces(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with up to ``PIECE_BYTES`` of text, or one longer text, each."""
    offsets = Texts(batch.column(at)).offsets
    first = 0
    while first < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), batch.num_rows)
        yield batch.slice(first, end - first)
        first = end


@dataclass
class Texts:
    """The UTF-8 bytes of a column of texts, end to end; a null text has none."""

    column: pa.Array

    def __len__(self) -> int:
        return len(self.column)

    @cached_property
    def _buffers(self) -> tuple[np.ndarray, np.ndarray]:
        column = self.column
        if column.null_count:
            column = column.fill_null("")
        wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
        _, offsets, data = column.buffers()
        if offsets is None or not len(column):
            return np.zeros(len(column) + 1, np.int64), np.empty(0, np.uint8)
        marks = np.frombuffer(offsets, wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        return marks - marks[0], every[marks[0] : marks[-1]]

    @property
    def offsets(self) -> np.ndarray:
        """Where each text starts in ``data``, and the end of the last."""
        return self._buffers[0]

    @property
    def data(self) -> np.ndarray:
        return self._buffers[1]

    def each(self, data: np.ndarray | None = None) -> Iterator[bytes]:
        """The bytes of each text, of ``data`` if it is given in the same layout."""
        whole = (self.data if data is None else data).tobytes()
        marks = self.offsets.tolist()
        return (whole[a:b] for a, b in zip(marks, marks[1:], strict=False))

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of marked bytes; runs end where texts end."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words: the runs without ASCII white space."""
        return self.runs(~IS_SPACE[self.data])

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class RangeHashes:
    """64-bit hashes of any byte ranges of one array, equal for equal bytes wherever they stand.

    Polynomial over byte codes drawn once from a fixed seed, from prefix sums
    modulo 2**64, then mixed.
    """

    _codes = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self._down = _powers(_INVERSE, n)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(self._codes[data] * _powers(_BASE, n)[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _BASE)


_cached: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    known = _cached.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= PIECE_BYTES + 1:
            _cached[int(base)] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))
