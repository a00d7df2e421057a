"""Naming the licences that texts carry, with native Spark expressions.

Runs of neighbouring sentences, lines and paragraphs are normalised to lower-case words
and compared with licence templates by the Dice coefficient over their sets of word
pairs. Licences resemble each other, so where matches overlap only the best one counts.

Two bounds spare most comparisons and lose no match: a text that holds none of a
template's signature pairs shares too few pairs with it, and so does a stretch of text
with less than ``d / (2 - d)`` of the template's pairs for a threshold ``d``.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.licence_templates import TEMPLATES
from cadastro.llm.spans import let

MIN_DICE = 0.8
_LINE, _PARAGRAPH = r"\n", r"\n\s*\n"
_SENTENCE = r"(?<=[.!?])\s+|(?<=[。！？])|\n"


def _pairs_of(template: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", template.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def signature(pairs: list[str], min_dice: float) -> list[str]:
    """Pairs of which every passage that reaches ``min_dice`` must hold at least one.

    Such a passage has at least ``d / (2 - d)`` times as many pairs as the
    template and shares ``d / 2`` of both together; missing more than the rest is
    impossible. The longest pairs are taken, as the least likely by chance.
    """
    least = math.ceil(min_dice * len(pairs) / (2 - min_dice) - 1e-9)
    shared = math.ceil(min_dice * (least + len(pairs)) / 2 - 1e-9)
    return sorted(pairs, key=lambda p: (-len(p), p))[: len(pairs) - shared + 1]


def _words(text: Column, but: str = "") -> Column:
    """A text's words, lower-cased, without punctuation; characters in ``but`` stay."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{but}]+", " ")), " ")


def _word_pairs(text: Column) -> Column:
    """Neighbouring words of a text, in order."""
    return let(
        _words(text),
        lambda w: F.zip_with(
            F.slice(w, F.lit(1), F.size(w) - 1),
            F.slice(w, F.lit(2), F.size(w) - 1),
            lambda a, b: F.concat_ws(" ", a, b),
        ),
    )


def _bounds(text: Column, breaks: str) -> Column:
    """How many words precede each passage between ``breaks``, and the number of all words."""
    marked = F.regexp_replace(F.regexp_replace(text, "\x00", " "), breaks, " \x00 ")
    return let(
        _words(marked, r"\x00"),
        lambda tokens: let(
            F.filter(F.transform(tokens, lambda t, i: F.when(t == "\x00", i)), lambda i: i.isNotNull()),
            lambda marks: F.array_distinct(
                F.concat(
                    F.array(F.lit(0)),
                    F.transform(marks, lambda at, before: at - before),
                    F.array(F.size(tokens) - F.size(marks)),
                )
            ),
        ),
    )


def find_licences(
    docs: DataFrame,
    text: str = "text",
    into: str = "licences",
    templates: dict[str, str] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """``docs`` with an array ``into`` of ``(licence, score)``, best first.

    ``licence`` is a template's name up to its colon, ``score`` its best passage's
    coefficient. A passage gets the licence that fits it best, or several that fit
    equally well. Texts that are null, empty or carry no licence get an empty
    array. Every row stays; an existing column named ``into`` is replaced.
    """
    pairs = {name: _pairs_of(body) for name, body in templates.items()}
    signatures = sorted({p for own in pairs.values() for p in signature(own, min_dice)})
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<licence:string,score:double>>")
    return docs.withColumn(
        into,
        F.when(
            F.arrays_overlap(_word_pairs(body), F.lit(signatures)), _compare(body, pairs, min_dice)
        ).otherwise(none),
    )


def _compare(text: Column, templates: dict[str, list[str]], min_dice: float) -> Column:
    """The licences of a text that holds signature pairs."""

    def found(pairs: Column, sentences: Column, passages: Column) -> Column:
        each = (_matches(pairs, sentences, passages, name, own, min_dice) for name, own in templates.items())
        return _best(F.sort_array(F.array_distinct(F.concat(*each)), asc=False))

    passages = F.array_distinct(
        F.concat(*(_between(_bounds(text, breaks)) for breaks in (_LINE, _PARAGRAPH)), _between(_bounds(text, "$^")))
    )
    return let(
        _word_pairs(text),
        lambda pairs: let(_bounds(text, _SENTENCE), lambda ends: let(passages, lambda p: found(pairs, ends, p))),
    )


def _run(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _between(bounds: Column) -> Column:
    """The passages between neighbouring bounds."""
    return let(
        bounds,
        lambda b: F.zip_with(F.slice(b, F.lit(1), F.size(b) - 1), F.slice(b, F.lit(2), F.size(b) - 1), _run),
    )


def _matches(
    pairs: Column, sentences: Column, passages: Column, name: str, own: list[str], min_dice: float
) -> Column:
    """``(score, licence, start, end)`` of the passages that reach the threshold with one template.

    They are the given ones and all runs of sentences with up to twice as many pairs,
    repeated ones included, as a match can have different ones.
    """
    least = math.ceil(len(own) * min_dice / (2 - min_dice) - 1e-9)
    widest = 2 * int(len(own) * (2 - min_dice) / min_dice + 1e-9)
    template = F.lit(own)

    def part(start: Column, n: Column) -> Column:
        return F.slice(pairs, start + 1, n)

    def shared(of: Column) -> Column:
        return F.size(F.array_intersect(of, template))

    def runs_from(start: Column, i: Column) -> Column:
        ends = F.filter(
            F.slice(sentences, i + 2, F.lit(widest + 1)), lambda end: (end - start - 1).between(least, widest)
        )
        near = shared(part(start, F.lit(widest))) >= least
        return F.when(near, F.transform(ends, lambda end: _run(start, end))).otherwise(F.array().cast(_RUNS))

    def scored(run: Column) -> Column:
        return let(
            part(run["start"], run["end"] - run["start"] - 1),
            lambda p: F.struct(
                (2.0 * shared(p) / (F.size(F.array_distinct(p)) + len(own))).alias("score"),
                F.lit(name.split(":")[0]).alias("licence"),
                run["start"].alias("start"),
                run["end"].alias("end"),
            ),
        )

    long_enough = F.filter(passages, lambda p: p["end"] - p["start"] > least)
    runs = F.concat(long_enough, F.flatten(F.transform(sentences, runs_from)))
    matches = F.filter(F.transform(runs, scored), lambda m: m["score"] >= min_dice)
    return F.when(shared(pairs) >= least, matches).otherwise(F.array().cast(_MATCHES))


_RUNS = "array<struct<start:int,end:int>>"
_MATCHES = "array<struct<score:double,licence:string,start:int,end:int>>"


def _best(matches: Column) -> Column:
    """Each licence once, from matches sorted by falling score that overlap no better one."""

    def add(kept: Column, m: Column) -> Column:
        beaten = F.exists(
            kept,
            lambda k: (k["start"] < m["end"])
            & (m["start"] < k["end"])
            & ((k["score"] > m["score"]) | (k["licence"] == m["licence"])),
        )
        return F.when(beaten, kept).otherwise(F.array_append(kept, m))

    return let(
        F.aggregate(matches, F.array().cast(_MATCHES), add),
        lambda kept: F.transform(
            F.filter(
                kept,
                lambda m, i: (i == 0) | ~F.exists(F.slice(kept, F.lit(1), i), lambda k: k["licence"] == m["licence"]),
            ),
            lambda m: F.struct(m["licence"].alias("licence"), m["score"].alias("score")),
        ),
    )
