"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Every run of ``WINDOW`` words of a benchmark item is a pattern. Texts are
normalised and scanned once for all patterns; matches are mapped back to words and
offsets of the original text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.llm.text_batches import LOWER, Texts, add_text_columns
from cadastro.operators.lineage import cut_lineage

WINDOW = 13
#: A document is contaminated if at least one word in this many lies in a benchmark passage.
MAX_CLEAN_SHARE = 20
#: Bytes of benchmark text that go to every task at once; their automaton takes some sixty times as much memory.
AUTOMATON_BYTES = 4 << 20

#: Words are digits, lower-case letters and everything beyond ASCII; other bytes become spaces.
_NORMAL = np.array(
    [b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in LOWER], dtype=np.uint8
)
FOUND = "n_words bigint, n_hit bigint, items array<string>, hit_spans array<struct<start:bigint,end:bigint>>"


def normalise(text: str) -> bytes:
    """A text's words, lower-cased and joined by single spaces."""
    return b" ".join(_NORMAL[np.frombuffer(text.encode(), np.uint8)].tobytes().split())


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ahocorasick.Automaton | None:
    """The items' seeds, each with its number of words and its places: item, all words of the item, offset.

    Every window holds one of the seeds, which are half as long and stand end to end; so the
    automaton grows with the items and not with their windows. An item of fewer words than a
    window is a single seed.
    """
    size = (window + 1) // 2
    seeds: dict[bytes, list[tuple[str, list[bytes], int]]] = {}
    for item, text in items:
        words = normalise(text).split()
        whole = len(words) < window
        for i in range(0, 1 if whole and words else len(words) - size + 1, size):
            seeds.setdefault(b" ".join(words if whole else words[i : i + size]), []).append((item, words, i))
    if not seeds:
        return None
    automaton = ahocorasick.Automaton()
    for seed, places in seeds.items():
        automaton.add_word(f" {seed.decode('latin-1')} ", (seed.count(b" ") + 1, places))
    automaton.make_automaton()
    return automaton


def _scan(
    normal: bytes, automaton: ahocorasick.Automaton | None, window: int
) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, hit ranges of word numbers, and items found.

    ``normal`` has spaces between words, any number of them. From each seed the words
    around it are compared as far as a window reaches.
    """
    words = normal.split()
    if not words or automaton is None:
        return len(words), [], set()
    joined = f" {b' '.join(words).decode('latin-1')} "
    hits, items, starts = [], set(), None
    for end, (length, places) in automaton.iter(joined):
        if starts is None:
            starts = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32).tolist()
        last = bisect_right(starts, end) - 1
        first = last - length
        for item, own, at in places:
            left = right = 0
            while left < min(window - length, at, first) and own[at - left - 1] == words[first - left - 1]:
                left += 1
            most = min(window - length, len(own) - at - length, len(words) - last)
            while right < most and own[at + length + right] == words[last + right]:
                right += 1
            if left + length + right >= min(window, len(own)):
                hits.append((first - left, last + right))
                items.add(item)
    return len(words), hits, items


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _original(text: bytes, normal: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Code-point offsets in the original text of ranges of word numbers."""
    inside = np.frombuffer(normal, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(points[edges[2 * a]]), "end": int(points[edges[2 * b - 1]])} for a, b in ranges]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
#: What is known after some parts of a benchmark: hit ranges of word numbers, and items.
_PARTLY = "_hit_words array<struct<start:bigint,end:bigint>>, _hit_items array<string>"
_PARTLY_COLUMNS = ("_hit_words", "_hit_items")


def _scan_part(items: DataFrame, window: int, last: bool) -> Callable[..., list[pa.Array]]:
    """Work on a piece of texts: finds ``items`` beside what earlier parts found; the ``last`` part gives the result."""
    patterns = items.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, items.collect()))))

    def scan(texts: Texts, words: pa.Array | None = None, held: pa.Array | None = None) -> list[pa.Array]:
        automaton = _automaton(patterns.value, window)
        before = zip(words.to_pylist(), held.to_pylist(), strict=True) if words is not None else repeat(([], []))
        rows = []
        for original, normal, (ranges, items) in zip(texts.each(), texts.each(_NORMAL[texts.data]), before, strict=False):
            count, hits, found = _scan(normal, automaton, window)
            merged = _merge([*((r["start"], r["end"]) for r in ranges), *hits])
            names = sorted(found.union(items))
            if last:
                spans = _original(original, normal, merged) if merged else []
                rows.append((count, sum(b - a for a, b in merged), names, spans))
            else:
                rows.append(([{"start": a, "end": b} for a, b in merged], names))
        types = (pa.int64(), pa.int64(), pa.list_(pa.string()), _SPANS) if last else (_SPANS, pa.list_(pa.string()))
        columns = zip(*rows, strict=True) if rows else ([] for _ in types)
        return [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) with what they share with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of an item's window),
    ``items`` (ids of those items as strings, sorted), ``hit_spans`` (offsets of the
    hit runs) and ``contaminated``. An item of fewer than ``window`` words is one
    window; one without words matches nothing. Null texts have no words; items
    with a null id are known as ``null``. Existing columns of these names are
    replaced.

    Up to ``AUTOMATON_BYTES`` of the benchmark's text make one automaton, and texts are
    scanned once. A larger benchmark is cut into parts of about that size; the texts are
    scanned for one part after the other and, with what was found, written to the shared
    checkpoint folder in between.
    """
    chosen = benchmark.select(
        F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"), F.col(item_text).alias("text")
    ).where(F.col("text").isNotNull())
    size = chosen.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    parts = max(1, -(-size // AUTOMATON_BYTES))
    columns = docs.columns if keep is None else keep
    for part in range(parts):
        own = chosen.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        scan = _scan_part(own, window, last=part == parts - 1)
        earlier = _PARTLY_COLUMNS if part else ()
        if part < parts - 1:
            docs = cut_lineage(add_text_columns(docs, text, scan, _PARTLY, list(dict.fromkeys([*columns, text])), earlier))
    found = add_text_columns(docs, text, scan, FOUND, columns, earlier)
    hit = F.col("n_hit")
    return found.withColumn(
        "contaminated", (hit > 0) & (MAX_CLEAN_SHARE * hit >= F.col("n_words"))
    )


