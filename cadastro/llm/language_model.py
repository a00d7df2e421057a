"""A Katz backoff language model: counted, stored and applied with Spark.

The model predicts each word from up to ``order - 1`` words before it. Counts of word
runs ("grams") are discounted by Good-Turing, and what a context's discounted followers
leave over goes to the next shorter context by a backoff weight that makes the
probabilities add up to one exactly. Every gram counts, those that occur once too: they
are most of a corpus's grams and get the largest discount.

All that a word's probability depends on, except for how often the word occurs at all,
shares the word just before it. So grams are dealt into buckets by that word. A bucket
stores counts only; probabilities and weights follow from them when texts are scored.
Words too frequent for one bucket ("heads") have their longer contexts dealt out by one
more word. Their two-word grams are kept with the counts of the second word.

Rows hold packed arrays, one row for each bucket and piece of text. Grams are counted and
looked up in rounds, each with its own share of the buckets. Only one round's
shuffle takes up disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.text_batches import LOWER, RangeHashes, Texts, mix, pieces
from cadastro.sources.sinks import new_folder

ORDER = 3
#: Occurrences from which grams of two and more words are kept; 1 keeps all.
MIN_COUNT = 1
#: Words with this share of all tokens are looked up in a table that each task holds; there can't be over 100,000.
COMMON_SHARE = 1e-5
#: Rounds in which grams are counted, and in which texts look them up.
COUNT_PARTS, PARTS = 2, 6
#: Tokens to a bucket; a task works on one bucket at a time.
BUCKET_TOKENS = 700_000
#: Packed rows of texts that a task works on at once.
SLICE = 100
#: Counts up to this one are discounted.
SMALL = 5
#: The token that ends each text and stands before its first word.
END = np.uint64(1)

#: Kinds of packed rows: what a model stores, and what texts ask of it.
WORDS, PAIRS, FOLLOWERS, GRAMS, FIGURES, ASK_WORDS, ASK_GRAMS, SUMS = range(8)

_PACKED = "bucket bigint, kind bigint, data array<binary>"
_STORED = f"{_PACKED}, word bigint, figures array<bigint>"
_STORED_ARROW = pa.schema(
    [
        ("bucket", pa.int64()),
        ("kind", pa.int64()),
        ("data", pa.list_(pa.binary())),
        ("word", pa.int64()),
        ("figures", pa.list_(pa.int64())),
    ]
)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove each query's shuffle files when it ends; only for queries that run once."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


@dataclass
class Model:
    """Where the counts of a model lie, and what holds for all words.

    ``factors`` has the discounts for each length of grams. ``head_scales`` and
    ``head_backoffs`` belong to the contexts of one word that are ``heads``.
    """

    folder: str
    order: int
    min_count: int
    buckets: int
    heads: np.ndarray
    tokens: int = 0
    distinct: int = 0
    unseen: float = 0.0
    scale: float = 1.0
    factors: list[np.ndarray] = field(default_factory=list)
    head_scales: np.ndarray | None = None
    head_backoffs: np.ndarray | None = None

    @property
    def parts(self) -> int:
        return min(PARTS, self.buckets)

    @property
    def counts(self) -> str:
        return f"{self.folder}/counts"

    def head(self, history: list[np.ndarray], like: np.ndarray) -> np.ndarray:
        """The word before each token if it is a head, else 0."""
        return np.where(np.isin(history[0], self.heads), history[0], 0) if history else np.zeros_like(like)

    def bucket(self, history: list[np.ndarray], head: np.ndarray) -> np.ndarray:
        """The bucket of each token's grams; -1 if it has none besides those of a head and one word."""
        if not history:
            return np.full(len(head), -1, np.int32)
        further = history[1] if len(history) > 1 else np.zeros_like(head)
        dealt = np.where(head == 0, history[0], _pair(head, further)) % np.uint64(self.buckets)
        return np.where((head != 0) & (further == 0), -1, dealt.astype(np.int32))

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        """The probabilities of words that were seen ``n`` times."""
        return _discounted(n, self.factors[0]) * self.scale

    def pair_probability(self, head: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The probabilities of words that were seen ``n`` times after a head."""
        return _discounted(n, self.factors[1]) * self.head_scales[np.searchsorted(self.heads, head)]


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts 0 to ``SMALL``, from how many grams have each count.

    Where these numbers are too irregular for the Good-Turing estimate to lie
    between 0 and 1, half an occurrence is taken off instead.
    """
    n = [counts_of_counts.get(r, 0) for r in range(SMALL + 2)]
    factors = [1.0] + [(r - 0.5) / r for r in range(1, SMALL + 1)]
    common = (SMALL + 1) * n[SMALL + 1] / n[1] if n[1] else 1.0
    for r in range(1, SMALL + 1):
        if n[r] and common < 1:
            estimate = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            factors[r] = estimate if 0 < estimate < 1 else factors[r]
    return np.array(factors)


def _discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.where(n <= SMALL, factors[np.minimum(n, SMALL).astype(np.int64)], 1.0)


def _share_out(total: np.ndarray, times: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scales and log10 backoff weights of contexts.

    From their followers' discounted counts, how often they occur, and the followers'
    probabilities after the next shorter context.
    """
    left = np.maximum(1 - total / times, 1 / (times + 1))
    return (1 - left) / np.maximum(total, 1e-300), np.log10(left / np.maximum(1 - covered, 1e-12))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text; how many tokens of the text precede each; its text."""
    starts, ends = texts.words()
    sizes = np.bincount(texts.owner(starts), minlength=len(texts)) + 1
    last = np.cumsum(sizes) - 1
    tokens = np.full(sizes.sum(), END)
    is_word = np.ones(len(tokens), bool)
    is_word[last] = False
    tokens[is_word] = RangeHashes(LOWER[texts.data]).of(starts, ends)
    return tokens, np.arange(len(tokens)) - np.repeat(last - sizes + 1, sizes), np.repeat(np.arange(len(texts)), sizes)


def _history(tokens: np.ndarray, before: np.ndarray, order: int) -> list[np.ndarray]:
    """The words before each token, nearest first; the end token before a text's first word, and 0 before that."""
    return [
        np.where(before >= back, np.roll(tokens, back), np.where(before == back - 1, END, np.uint64(0)))
        for back in range(1, order)
    ]


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One id for two."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _grams(history: list[np.ndarray], head: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from two: which tokens end a gram of a bucket, and the ids of its context and itself."""
    context = np.zeros_like(last)
    for back, word in enumerate(history):
        context = _pair(context, word)
        at = np.flatnonzero(word if back else head == 0)
        yield at, context[at], _pair(context[at], last[at])


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in ascending order, a place where each stands, and for every place the number of its id.

    Like ``numpy.unique``, which takes a slower sort to find the first places.
    """
    order = np.argsort(ids)
    ids = ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    each = np.empty(len(ids), np.int64)
    each[order] = np.cumsum(new) - 1
    return ids[new], order[new], each


def _pack(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _pack_small(values: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs; the first byte tells how many."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + _pack(values.astype(kind))


def _unpack_small(data: bytes) -> np.ndarray:
    return _unpack(data[1:], np.dtype(f"u{data[0]}"))


def _pack_sorted(ids: np.ndarray) -> bytes:
    return _pack(np.diff(ids, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _pack_words(columns: list[np.ndarray], *numbers: np.ndarray) -> list[bytes]:
    """Columns of words, each different word stored once, and columns of small numbers."""
    words, _, places = _distinct(np.concatenate(columns))
    return [_pack_sorted(words), *map(_pack_small, [*places.reshape(len(columns), -1), *numbers])]


def _unpack_words(rows: list[list[bytes]], columns: int, numbers: int) -> list[np.ndarray]:
    """The columns of several packed rows, one after the other."""
    found: list[list[np.ndarray]] = [[np.empty(0, np.uint64)] for _ in range(columns)]
    found += [[np.empty(0, np.int64)] for _ in range(numbers)]
    for words, *packed in rows:
        words = _unpack_sorted(words)
        for i, data in enumerate(packed):
            values = _unpack_small(data)
            found[i].append(words[values] if i < columns else values.astype(np.int64))
    return [np.concatenate(values) for values in found]


def _unpack_counts(rows: list[list[bytes]], counts: int = 1) -> list[np.ndarray]:
    """Ids in ascending order and their counts."""
    ids = np.concatenate([np.empty(0, np.uint64), *(_unpack_sorted(row[0]) for row in rows)])
    order = np.argsort(ids, kind="stable")
    numbers = [np.concatenate([np.empty(0, np.int64), *(_unpack(row[i], np.int64) for row in rows)]) for i in range(1, counts + 1)]
    return [ids[order], *(n[order] for n in numbers)]


def _look_up(ids: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float = 0) -> np.ndarray:
    if not len(ids):
        return np.full(len(wanted), missing)
    # Ids are hashes, so hardly any lie between the start of a range, one for each id, and the place wanted.
    bits = len(ids).bit_length()
    shift = np.uint64(64 - bits)
    place = np.searchsorted(ids, np.arange(1 << bits, dtype=np.uint64) << shift)[wanted >> shift]
    place = np.minimum(place, len(ids) - 1)
    behind = np.flatnonzero((ids[place] < wanted) & (place < len(ids) - 1))
    while len(behind):
        place[behind] += 1
        at = place[behind]
        behind = behind[(ids[at] < wanted[behind]) & (at < len(ids) - 1)]
    return np.where(ids[place] == wanted, values[place], missing)


def _deal(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket from 0 that occurs, and where."""
    # Numbers of one or two bytes are sorted fastest.
    order = np.argsort(bucket.astype(np.min_scalar_type(-int(bucket.max(initial=0)) - 1)), kind="stable")
    buckets, first = np.unique(bucket[order], return_index=True)
    for number, own in zip(buckets.tolist(), np.split(order, first[1:]), strict=False):
        if number >= 0:
            yield number, own


def _by_kind(table: pa.Table) -> dict[int, list[list[bytes]]]:
    rows: dict[int, list[list[bytes]]] = {}
    for kind, data in zip(table["kind"].to_pylist(), table["data"].to_pylist(), strict=True):
        rows.setdefault(kind, []).append(data)
    return rows


def _spectrum(n: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2 and so on up to ``SMALL + 1``."""
    return np.bincount(np.minimum(n, SMALL + 2).astype(np.int64), minlength=SMALL + 3)[1 : SMALL + 2].tolist()


def _per_piece(docs: DataFrame, text: str, find: Callable[[np.ndarray, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``find`` gives for the tokens of each piece of the texts."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0):
                tokens, before, _ = _tokens(Texts(piece.column(0)))
                rows = list(find(tokens, before))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=names)

    return docs.select(text).mapInArrow(run, schema)


def _frequent(docs: DataFrame, text: str, bucket_tokens: int) -> tuple[int, np.ndarray]:
    """The number of tokens, and the words that would fill half a bucket."""

    def find(tokens: np.ndarray, before: np.ndarray) -> Iterator[tuple]:
        words, n = np.unique(tokens, return_counts=True)
        often = n * 10_000 >= len(tokens)
        yield 0, len(tokens)
        yield from zip(words[often].view(np.int64).tolist(), n[often].tolist(), strict=True)

    found = _per_piece(docs, text, find, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    rows = {r.word: r.n for r in found.where((F.col("word") == 0) | (F.col("n") * 2 > bucket_tokens)).collect()}
    tokens = rows.pop(0, 0)
    return tokens, np.sort(np.array(list(rows), np.int64).view(np.uint64))


def _count_words(docs: DataFrame, text: str, model: Model) -> DataFrame:
    """Counts of words and of their pairs with heads, and for each bucket of grams those that it needs."""

    def find(tokens: np.ndarray, before: np.ndarray) -> Iterator[tuple]:
        history = _history(tokens, before, model.order)
        head = model.head(history, tokens)
        bucket = model.bucket(history, head)
        ids = _pair(_pair(tokens, head), bucket.astype(np.uint64))
        first, times = _different([ids])
        for number, own in _deal((tokens[first] % np.uint64(model.buckets)).astype(np.int32)):
            at = first[own]
            yield number, WORDS, _pack_words([tokens[at], head[at]], bucket[at] + 1, times[own])

    def count(table: pa.Table) -> pa.Table:
        number = table["bucket"][0].as_py()
        word, head, bucket, n = _unpack_words(table["data"].to_pylist(), 2, 2)
        words, _, place = _distinct(word)
        times = np.bincount(place, n).astype(np.int64)
        ids, first, pair = _distinct(_pair(head, word))
        together = np.bincount(pair, n).astype(np.int64)
        after = np.flatnonzero(head[first])
        rows = [
            {"bucket": number, "kind": WORDS, "data": [_pack_sorted(words), _pack(times)]},
            {"bucket": number, "kind": PAIRS, "data": [_pack_sorted(ids[after]), _pack(together[after])]},
        ]
        figures = [len(words), *_spectrum(times), *_spectrum(together[after])]
        rows.append({"kind": FIGURES, "word": 0, "figures": [int(times.sum()), *figures]})
        rows += _head_figures(head[first[after]], together[after], times[place[first[after]]], model.min_count)
        for to, own in _deal(bucket - 1):
            needed = np.unique(pair[own])
            data = [_pack_sorted(ids[needed]), _pack(times[place[first[needed]]]), _pack(together[needed])]
            rows.append({"bucket": to, "kind": FOLLOWERS, "data": data})
        return pa.Table.from_pylist(rows, schema=_STORED_ARROW)

    return _per_piece(docs, text, find, _PACKED).groupBy("bucket").applyInArrow(count, _STORED)


def _head_figures(head: np.ndarray, together: np.ndarray, times: np.ndarray, min_count: int) -> Iterator[dict]:
    """For each head its occurrences; then its followers by their count after it, and by their count anywhere.

    Both are numbers of followers with counts 1 to ``SMALL``, then the sum of larger counts.
    """
    for word in np.unique(head):
        own = head == word
        kept = own & (together >= min_count)
        figures = [int(together[own].sum())]
        for n in (together[kept], times[kept]):
            figures += [*_spectrum(n)[:SMALL], int(n[n > SMALL].sum())]
        yield {"kind": FIGURES, "word": int(word.view(np.int64)), "figures": figures}


def _count_grams(docs: DataFrame, text: str, model: Model, part: int) -> DataFrame:
    """Counts of the longest grams in one part of the buckets."""

    def find(tokens: np.ndarray, before: np.ndarray) -> Iterator[tuple]:
        columns = [*_history(tokens, before, model.order), tokens]
        bucket = model.bucket(columns[:-1], model.head(columns[:-1], tokens))
        at = np.flatnonzero((bucket >= 0) & (bucket % COUNT_PARTS == part))
        first, times = _different([c[at] for c in columns])
        for number, own in _deal(bucket[at[first]]):
            yield number, GRAMS, _pack_words([c[at[first[own]]] for c in columns], times[own])

    def count(table: pa.Table) -> pa.Table:
        *columns, n = _unpack_words(table["data"].to_pylist(), model.order, 1)
        first, times = _different(columns, n)
        columns = [c[first] for c in columns]
        order = np.argsort(columns[0])
        columns, times = [c[order] for c in columns], times[order]
        figures = [0] * (2 + SMALL + 1)
        found = _grams(columns[:-1], model.head(columns[:-1], columns[-1]), columns[-1])
        for length, (at, _, gram) in enumerate(found, 2):
            # The longest grams are different already.
            figures += _spectrum(times[at] if length == model.order > 2 else _different([gram], times[at])[1])
        rows = [
            {"bucket": table["bucket"][0].as_py(), "kind": GRAMS, "data": _pack_words(columns, times)},
            {"kind": FIGURES, "word": 0, "figures": figures},
        ]
        return pa.Table.from_pylist(rows, schema=_STORED_ARROW)

    return _per_piece(docs, text, find, _PACKED).groupBy("bucket").applyInArrow(count, _STORED)


def _different(columns: list[np.ndarray], n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A place where each different row stands, and how often it occurs."""
    ids = columns[0]
    for column in columns[1:]:
        ids = _pair(ids, column)
    _, first, each = _distinct(ids)
    return first, np.bincount(each, n, len(first)).astype(np.int64)


def train(
    docs: DataFrame,
    folder: str,
    text: str = "text",
    order: int = ORDER,
    min_count: int = MIN_COUNT,
    bucket_tokens: int = BUCKET_TOKENS,
) -> Model:
    """A model of the texts of ``docs``, whose tables are written below ``folder``.

    Null texts count as empty, which is an end token alone. Without any rows the
    model knows no words.
    """
    spark = docs.sparkSession
    with _shuffles_removed(spark):
        tokens, heads = _frequent(docs, text, bucket_tokens)
        model = Model(folder, order, min_count, tokens // bucket_tokens + 1, heads if order > 1 else heads[:0])
        _store(_count_words(docs, text, model), model)
        for part in range(min(COUNT_PARTS, model.buckets) if order > 1 else 0):
            _store(_count_grams(docs, text, model, part), model)
        return _with_figures(spark, model)


def _store(rows: DataFrame, model: Model) -> None:
    placed = rows.withColumn("part", F.coalesce(F.col("bucket") % model.parts, F.lit(-1)))
    placed.write.mode("append").option("compression", "zstd").partitionBy("part").parquet(model.counts)


def _stored(spark: SparkSession, model: Model) -> DataFrame:
    return spark.read.schema(f"{_STORED}, part int").parquet(model.counts)


def _with_figures(spark: SparkSession, model: Model) -> Model:
    """The model with what follows from the counts of all buckets.

    What discounting takes off words is shared by unseen ones, as many as were seen once.
    """
    each = _stored(spark, model).where("part = -1").select("word", F.posexplode("figures").alias("at", "n"))
    sums: dict[int, dict[int, int]] = {}
    for row in each.groupBy("word", "at").agg(F.sum("n").alias("n")).collect():
        sums.setdefault(row.word, {})[row["at"]] = row.n
    total = sums.pop(0, {})
    tokens = model.tokens = total.get(0, 0)
    model.distinct = total.get(1, 0)
    small = [{r: total.get(1 + r + i * (SMALL + 1), 0) for r in range(1, SMALL + 2)} for i in range(max(model.order, 2))]
    model.factors = [discounts(counts) for counts in small]
    taken = sum(small[0][r] * r * (1 - model.factors[0][r]) for r in range(1, SMALL + 1))
    left = max(taken / tokens, 1 / (tokens + 1)) if tokens else 1.0
    model.scale = (1 - left) / (tokens - taken) if tokens else 1.0
    model.unseen = float(np.log10(left / max(small[0][1], 1)))

    # A head that no word follows in the counted texts can't be: each text ends with an end token.
    figures = np.array([[sums[int(h)][i] for i in range(2 * SMALL + 3)] for h in model.heads.view(np.int64)], float)
    figures = figures.reshape(-1, 2 * SMALL + 3)
    times, after, anywhere = figures[:, 0], figures[:, 1 : SMALL + 2], figures[:, SMALL + 2 :]
    weights = [np.append(np.arange(1, SMALL + 1) * factors[1:], 1.0) for factors in model.factors[:2]]
    model.head_scales, model.head_backoffs = _share_out(after @ weights[1], times, anywhere @ weights[0] * model.scale)
    return model


def _gains(model: Model, grams: list[list[bytes]], followers: list[list[bytes]]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length from two: a bucket's grams with what they add to the score, its contexts with their weights.

    A gram adds its log10 probability less that of the gram without its first word.
    """
    *history, last, n = _unpack_words(grams, model.order, 1)
    head = model.head(history, last)
    ids, times, together = _unpack_counts(followers, 2)
    place = _look_up(ids, np.arange(len(ids)), _pair(head, last)).astype(np.int64)
    shorter = model.word_probability(times[place])
    after = np.flatnonzero(head)
    shorter[after] = model.pair_probability(head[after], together[place[after]])
    for factors, (at, context, gram) in zip(model.factors[1:], _grams(history, head, last), strict=False):
        ids, first, each = _distinct(gram)
        times = np.bincount(each, n[at], len(ids))
        contexts, _, of = _distinct(context[first])
        reduced = _discounted(times, factors) * (times >= model.min_count)
        kept, below = reduced > 0, shorter[at[first]]
        total, every, covered = (np.bincount(of, w, len(contexts)) for w in (reduced, times, below * kept))
        scales, backoffs = _share_out(total, every, covered)
        probability = reduced * scales[of]
        shorter[at] = probability[each]
        yield ids[kept], np.log10(probability[kept] / below[kept]), contexts, backoffs


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", common_share: float = COMMON_SHARE) -> DataFrame:
    """``(key, n_tokens, n_known, base_score, score)`` for each key of ``docs``.

    ``score`` is the log10 probability of the text with its end, ``base_score`` that
    under single-word counts with half an occurrence added to each. Rows that
    repeat a key are summed up; a null text is an end token alone. Each round's sums
    are written to the shared folder.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(_common_words(spark, model, max(1.0, common_share * model.tokens)))
    parts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = parts.schema["key"].dataType.simpleString()
    rows = f"{_PACKED}, keys array<{kind}>"
    sums = ["n_tokens", "n_known", "base_score", "score"]
    stored = _stored(spark, model).withColumn("keys", F.lit(None).cast(f"array<{kind}>"))
    folder = new_folder(spark, "text-scores")
    with _shuffles_removed(spark):
        for part in range(model.parts):
            asked = parts.mapInArrow(_ask(model, part, common), rows)
            every = asked.unionAll(stored.where(F.col("part") == part).select(asked.columns))
            found = every.groupBy("bucket").applyInArrow(
                _answer(model), f"key {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
            )
            found.groupBy("key").agg(*(F.sum(c).alias(c) for c in sums)).write.parquet(f"{folder}/part={part}")
    return spark.read.parquet(folder).groupBy("key").agg(*(F.sum(c).alias(c) for c in sums)).withColumnRenamed("key", key)


def _common_words(spark: SparkSession, model: Model, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The words that occur at least so often, in ascending order, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                words, n = _unpack_counts([data])
                often = n >= least
                yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(n[often])], names=["word", "n"])

    found = _stored(spark, model).where(F.col("kind") == WORDS).select("data").mapInArrow(run, "word bigint, n bigint").toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found["n"].to_numpy()[order]


def _word_sums(model: Model, n: np.ndarray) -> list[np.ndarray]:
    """What a word seen ``n`` times counts as token and as known token, its base score and its score."""
    base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
    known = n > 0
    plain = np.where(known, np.log10(model.word_probability(np.maximum(n, 1))), model.unseen)
    return [np.ones(len(n)), known, base, plain]


def _ask(model: Model, part: int, common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the texts need from one part of the buckets; common words are summed up at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                tokens, before, owner = _tokens(Texts(piece.column(1)))
                rows, owners = [], []
                for number, kind, data, own in find(tokens, before, owner, piece.num_rows):
                    rows.append((number, kind, data))
                    owners.append(own)
                if rows:
                    ends = np.cumsum([0, *map(len, owners)]).astype(np.int32)
                    keys = pa.ListArray.from_arrays(pa.array(ends), piece.column(0).take(pa.array(np.concatenate(owners))))
                    columns = [pa.array(column) for column in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays([*columns, keys], names=["bucket", "kind", "data", "keys"])

    def find(tokens: np.ndarray, before: np.ndarray, owner: np.ndarray, n_texts: int) -> Iterator[tuple]:
        history = _history(tokens, before, model.order)
        head = model.head(history, tokens)
        places = (tokens % np.uint64(model.buckets)).astype(np.int32)
        own = np.flatnonzero((places % model.parts == part) & (head == 0))
        n = _look_up(*common.value, tokens[own])
        held = own[n > 0]
        sums = _word_sums(model, n[n > 0])
        yield part, SUMS, [_pack(np.bincount(owner[held], s, n_texts)) for s in sums], np.arange(n_texts)
        places[held] = -1
        yield from ask(ASK_WORDS, places, [head, tokens], owner)
        if history:
            yield from ask(ASK_GRAMS, model.bucket(history, head), [*history, tokens], owner)

    def ask(kind: int, bucket: np.ndarray, columns: list[np.ndarray], owner: np.ndarray) -> Iterator[tuple]:
        at = np.flatnonzero((bucket >= 0) & (bucket % model.parts == part))
        for number, own in _deal(bucket[at]):
            own = at[own]
            texts = owner[own]
            new = np.diff(texts, prepend=-1) > 0
            yield number, kind, _pack_words([c[own] for c in columns], np.cumsum(new) - 1), texts[new]

    return run


def _answer(model: Model) -> Callable[[pa.Table], pa.Table]:
    """The sums of each text over what it asked of one bucket."""

    def answer(table: pa.Table) -> pa.Table:
        rows = _by_kind(table)
        results = []
        for kind, width, prepare in ((ASK_WORDS, 2, words), (ASK_GRAMS, model.order, grams)):
            asked = rows.get(kind, [])
            find = prepare(rows) if asked else None
            every = table.filter(pc.equal(table["kind"], kind))["keys"]
            for first in range(0, len(asked), SLICE):
                part = asked[first : first + SLICE]
                *columns, place = _unpack_words(part, width, 1)
                texts = every.slice(first, SLICE)
                before = np.cumsum([0, *pc.list_value_length(texts).to_pylist()])[:-1]
                place += np.repeat(before, [(len(data[-1]) - 1) // data[-1][0] for data in part])
                keys = pc.list_flatten(texts)
                results.append((keys, [np.bincount(place, s, len(keys)) for s in find(columns)]))
        if SUMS in rows:
            keys = pc.list_flatten(table.filter(pc.equal(table["kind"], SUMS))["keys"])
            results.append((keys, [np.concatenate([_unpack(data[i], np.float64) for data in rows[SUMS]]) for i in range(4)]))
        names = ["key", "n_tokens", "n_known", "base_score", "score"]
        return pa.concat_tables(
            pa.table([keys, *(pa.array(s.astype(np.int64) if i < 2 else s) for i, s in enumerate(sums))], names=names)
            for keys, sums in results or [(pc.list_flatten(table["keys"]), [np.empty(0)] * 4)]
        )

    def words(rows: dict) -> Callable[[list[np.ndarray]], list[np.ndarray]]:
        counts, pairs = _unpack_counts(rows.get(WORDS, [])), _unpack_counts(rows.get(PAIRS, []))

        def find(columns: list[np.ndarray]) -> list[np.ndarray]:
            head, last = columns
            sums = _word_sums(model, _look_up(*counts, last))
            after = np.flatnonzero(head)
            head, last = head[after], last[after]
            n = _look_up(*pairs, _pair(head, last))
            if len(after):
                seen = np.log10(model.pair_probability(head, np.maximum(n, 1)))
                longer = sums[3][after] + model.head_backoffs[np.searchsorted(model.heads, head)]
                sums[3][after] = np.where((n > 0) & (n >= model.min_count), seen, longer)
            return sums

        return find

    def grams(rows: dict) -> Callable[[list[np.ndarray]], list[np.ndarray]]:
        stored = list(_gains(model, rows.get(GRAMS, []), rows.get(FOLLOWERS, [])))

        def find(columns: list[np.ndarray]) -> list[np.ndarray]:
            *history, last = columns
            gained = np.zeros(len(last))
            asked = _grams(history, model.head(history, last), last)
            for (ids, gains, contexts, backoffs), (at, context, gram) in zip(stored, asked, strict=True):
                gain = _look_up(ids, gains, gram, np.nan)
                unseen = np.flatnonzero(np.isnan(gain))
                gain[unseen] = _look_up(contexts, backoffs, context[unseen])
                gained[at] += gain
            none = np.zeros(len(last))
            return [none, none, none, gained]

        return find

    return answer
