"""Quality rules on how much a text repeats itself, from a suffix array over its words.

Neighbours in the suffix array share the longest prefixes, so the longest common
prefix intervals hold every maximal repeated passage. A text fails if such
passages cover too much of it or one of them is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro.llm.text_batches import RangeHashes, Texts, add_text_columns, mix

#: Passages of fewer words may repeat freely, as headings and phrases do.
MIN_PASSAGE = 8
MAX_COVERED = 0.4
MAX_LONGEST = 200
MIN_WORDS = 50

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_passage_words bigint, longest_repeat bigint"
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def longest_repeats(tokens: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each token, how many tokens from there on also start elsewhere in its text.

    ``tokens`` are 64-bit codes, ``texts`` the ascending index of each one's text.
    Suffixes are sorted by doubling: ranks by 2**k tokens give those by 2**(k+1).
    Only suffixes that are still tied are sorted again.
    """
    n = len(tokens)
    longest = np.zeros(n + 1, np.int64)
    if n < 2:
        return longest[:n]
    own = mix(tokens ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    _, codes, counts = np.unique(own, return_inverse=True, return_counts=True)
    group_start = np.concatenate(([0], np.cumsum(counts)[:-1]))
    rank = np.append(group_start[codes], -1)
    tied = np.flatnonzero(counts[codes] > 1)
    repeated, levels, step = tied, [rank.copy()], 1
    while len(tied):
        nearer, farther = rank[tied], rank[np.minimum(tied + step, n)]
        order = np.lexsort((farther, nearer))
        tied, nearer, farther = tied[order], nearer[order], farther[order]
        at = np.arange(len(tied))
        new_outer = np.concatenate(([True], nearer[1:] != nearer[:-1]))
        new_inner = new_outer | np.concatenate(([True], farther[1:] != farther[:-1]))
        outer = np.maximum.accumulate(np.where(new_outer, at, 0))
        inner = np.maximum.accumulate(np.where(new_inner, at, 0))
        rank[tied] = nearer + inner - outer
        alone = new_inner & np.append(new_inner[1:], True)
        tied = tied[~alone]
        step *= 2
        if len(tied):
            levels.append(rank.copy())

    suffixes = repeated[np.argsort(rank[repeated])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        same = (levels[k][a] == levels[k][b]) & (a < n) & (b < n)
        common += same.astype(np.int64) << k
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest[:n]


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which tokens lie in any of the ranges that start at each token with the given length."""
    change = np.zeros(len(lengths) + 1, np.int64)
    starts = np.flatnonzero(lengths)
    change[starts] += 1
    np.subtract.at(change, starts + lengths[starts], 1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: Texts) -> list[pa.Array]:
    data, n = texts.data, len(texts)
    starts, ends = texts.words()
    owner = texts.owner(starts)
    hashes = RangeHashes(data)
    repeats = longest_repeats(hashes.of(starts, ends), owner)
    passages = np.where(repeats >= MIN_PASSAGE, repeats, 0)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, owner, passages)

    def by_text(marked: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marked], minlength=n)

    in_words = np.zeros(len(data) + 1, np.int8)
    in_words[starts] += 1
    in_words[ends] -= 1
    in_words = np.cumsum(in_words[:-1], dtype=np.int8) > 0 if len(data) else in_words[:-1] > 0
    return [
        pa.array(column, pa.int64())
        for column in (
            np.bincount(owner, minlength=n),
            texts.count(in_words & ((data & 0xC0) != 0x80)),
            texts.count(_IS_SYMBOL[data]),
            _repeated_lines(texts, hashes, starts),
            by_text(covered(np.where(repeats >= 3, 3, 0))),
            by_text(covered(passages)),
            longest,
        )
    ]


def _repeated_lines(texts: Texts, hashes: RangeHashes, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    starts, ends = texts.runs(texts.data != 10)
    held = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[held], ends[held]
    owner = texts.owner(starts)
    key = mix(hashes.of(starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    return np.bincount(owner[~first], minlength=len(texts))


def rate_repetition(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    max_covered: float = MAX_COVERED,
    max_longest: int = MAX_LONGEST,
) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) with counts of words and repeats and two verdicts.

    ``n_repeat_words`` counts words in runs of three that occur twice,
    ``n_passage_words`` those in repeated passages of ``MIN_PASSAGE`` words or more,
    ``longest_repeat`` is the longest such passage. ``base_failed`` is true below
    ``MIN_WORDS`` words or if over half of them are in repeated runs; ``kept`` is
    false then, and if the passages exceed a limit. A null or empty text has no
    words and fails. Existing columns of these names are replaced.
    """
    measured = add_text_columns(
        docs.drop("base_failed", "kept"), text, _measure, MEASURES,
        None if keep is None else [c for c in keep if c not in ("base_failed", "kept")],
    )
    words = F.col("n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * words)
    repeats = (F.col("n_passage_words") > max_covered * words) | (F.col("longest_repeat") > max_longest)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)
