"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most two of 64 bits differ in at most one bit
in one half. So each fingerprint is filed under its halves, and looked up under
every value at most one bit away from them; the whole distance of what is found
is then verified.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cadastro.operators.components import connected_components
from cadastro.operators.lineage import cut_lineage
from cadastro.llm.text_batches import LOWER, Texts, add_text_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a lower-cased text: bits that over half of its shingles' hashes have set.

    Shingles are runs of words joined by a space; a shorter text is one shingle
    and a text without words has fingerprint 0.
    """
    words = text.split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)))
    else:
        shingles = [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _AT_ONCE):
        hashes = b"".join(map(xxh64_digest, shingles[i : i + _AT_ONCE], repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), signed=True)


def add_fingerprints(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) with the text's ``fingerprint`` as a long."""

    def compute(texts: Texts) -> list[pa.Array]:
        lower = texts.each(LOWER[texts.data])
        return [pa.array([fingerprint(t, shingle_words) for t in lower], pa.int64())]

    return add_text_columns(docs, text, compute, "fingerprint bigint", keep)


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct ``fingerprint`` values at most ``max_distance`` (0 to 3) bits apart.

    Of two halves that differ in one bit, one has the bit set; clearing each set
    bit in turn finds the other, so only half of the neighbouring values are
    looked up.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("halves within one bit find distances up to 3")
    value = F.col("fingerprint")
    filed = fingerprints.select(value.alias("b"), F.explode(_halves(value)).alias("half"))
    sought = fingerprints.select(value.alias("a"), F.explode(_halves(value)).alias("own")).select(
        "a", F.explode(_cleared(F.col("own"))).alias("half")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    found = sought.join(filed, "half").where((F.col("a") != F.col("b")) & near)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _halves(value: Column) -> Column:
    low = value.bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(value, 32)
    return F.array(F.struct(F.lit(0).alias("part"), high.alias("bits")), F.struct(F.lit(1).alias("part"), low.alias("bits")))


def _cleared(half: Column) -> Column:
    """A half itself, and with each of its set bits cleared."""
    bits = F.array(*(F.lit(1 << i).cast("bigint") for i in range(32)))
    held = F.filter(bits, lambda b: half["bits"].bitwiseAND(b) != 0)
    return F.transform(
        F.concat(F.array(F.lit(0).cast("bigint")), held),
        lambda b: F.struct(half["part"].alias("part"), half["bits"].bitwiseXOR(b).alias("bits")),
    )


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for each row of ``docs``, after its columns ``keep``.

    ``component_id`` is the smallest key that can be reached over links between
    fingerprints at most ``max_distance`` bits apart; equal fingerprints count as
    linked. Texts without words share fingerprint 0 and are linked like others.
    Keys must be integers; a row with a null key gets its fingerprint's component
    but never names one.
    """
    marked = cut_lineage(
        add_fingerprints(docs.select(*keep, F.col(key).alias("key"), F.col(text).alias("text")), "text", [*keep, "key"], shingle_words)
    )
    # Nodes sort by their smallest key, those without any last, so that a component's smallest node names it.
    first = F.min("key")
    node = F.struct(first.isNull().alias("nameless"), first.alias("first"), "fingerprint")
    classes = cut_lineage(marked.groupBy("fingerprint").agg(node.alias("own")))
    links = (
        link_fingerprints(classes.select("fingerprint"), max_distance)
        .join(classes.toDF("a", "node_a"), "a")
        .join(classes.toDF("b", "node_b"), "b")
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    )
    joined = classes.join(connected_components(links), F.col("own") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "own")["first"].alias("component_id")
    )
    found = marked.join(joined, "fingerprint", "left")
    return found.select(*keep, F.col("key").alias(key), "fingerprint", "component_id")


def hex_fingerprint(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
