"""Locating regular-expression matches inside texts with native expressions.

A span is a struct ``(start, end, match, before)``: code-point offsets (end
exclusive), the matched text and up to ``CONTEXT`` code points that stand before
it, back to the preceding match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
#: Matches whose offsets are summed in one go; keeps long texts linear in their matches.
BLOCK = 256
SPAN_TYPE = "array<struct<start:bigint,end:bigint,match:string,before:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a Java ``pattern``, in order.

    The pattern must not match the empty string. A null or empty text has no
    spans.
    """
    text = F.coalesce(text, F.lit(""))
    empty = F.array().cast(SPAN_TYPE)
    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, empty).otherwise(
            let(F.split(text, pattern, -1), lambda gaps: _place(_steps(gaps, found)))
        ),
    )


def _steps(gaps: Column, found: Column) -> Column:
    """Each match with the length of the gap before it."""
    return F.transform(
        found,
        lambda match, i: F.struct(
            F.length(gaps[i]).cast("bigint").alias("gap"),
            F.length(match).cast("bigint").alias("size"),
            match.alias("match"),
            F.right(gaps[i], F.lit(CONTEXT)).alias("before"),
        ),
    )


def _place(steps: Column) -> Column:
    """Offsets from gap and match lengths: running sums inside blocks, then over blocks."""
    zero = F.lit(0).cast("bigint")

    def within(block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(zero.alias("at"), F.array().cast(SPAN_TYPE).alias("spans")),
            lambda acc, x: F.struct(
                (acc["at"] + x["gap"] + x["size"]).alias("at"),
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["at"] + x["gap"]).alias("start"),
                            (acc["at"] + x["gap"] + x["size"]).alias("end"),
                            x["match"].alias("match"),
                            x["before"].alias("before"),
                        )
                    ),
                ).alias("spans"),
            ),
        )

    def shift(block: Column, by: Column) -> Column:
        return F.transform(
            block["spans"],
            lambda s: F.struct(
                (s["start"] + by).alias("start"),
                (s["end"] + by).alias("end"),
                s["match"].alias("match"),
                s["before"].alias("before"),
            ),
        )

    def join(blocks: Column) -> Column:
        offsets = F.aggregate(
            blocks,
            F.array(zero),
            lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])),
        )
        return let(offsets, lambda o: F.flatten(F.transform(blocks, lambda b, i: shift(b, o[i]))))

    return let(
        steps,
        lambda all_steps: let(
            F.transform(
                F.sequence(F.lit(0), F.floor((F.size(all_steps) - 1) / BLOCK).cast("int")),
                lambda b: within(F.slice(all_steps, b * BLOCK + 1, F.lit(BLOCK))),
            ),
            join,
        ),
    )


def labelled(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
