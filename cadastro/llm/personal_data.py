"""Finding and masking personal data with native Spark expressions.

Regular expressions propose spans, checks on the matched digits confirm them
(Luhn for cards, mod-97 for IBANs, value ranges for addresses and phone
numbers), and words just before a span raise its score. E-mail addresses, IP
addresses, cards and phone numbers count by their form alone; IBANs and national
identity numbers count only from ``MIN_SCORE`` on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.llm.spans import find_spans, let

MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    def total(digits: Column) -> Column:
        values = F.transform(
            F.sequence(F.lit(1), F.length(digits)),
            lambda i: F.substr(digits, -i, F.lit(1)).cast("int") * (2 - i % 2),
        )
        return F.aggregate(values, F.lit(0), lambda acc, v: acc + F.when(v > 9, v - 9).otherwise(v))

    return let(_digits(match), total) % 10 == 0


def _mod97(match: Column) -> Column:
    """The IBAN check: first four characters moved to the end, letters as 10 to 35, remainder 1."""

    def remainder(code: Column) -> Column:
        turned = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
        values = F.transform(
            F.sequence(F.lit(1), F.length(turned)),
            lambda i: F.conv(F.substr(turned, i, F.lit(1)), 36, 10).cast("int"),
        )
        return F.aggregate(
            values, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97
        )

    return let(F.regexp_replace(match, " ", ""), remainder) == 1


def _octets(match: Column) -> Column:
    octet = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{octet}(\.{octet}){{3}}$")


def _phone_length(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is proposed, confirmed and scored."""

    name: str
    pattern: str
    confirm: object
    score: float
    context: str
    always: bool = True


#: Possessive repeats keep every pattern linear in the text, however long a run of its characters.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.9,
        r"e-?mail|correo|courriel|contact|write|@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _octets,
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        _luhn,
        0.7,
        r"card|visa|master|amex|credit|debit|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _phone_length,
        0.7,
        r"phone|tel|call|mobile|fax|whatsapp",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _mod97,
        0.8,
        r"iban|account|bank|konto|compte|cuenta",
        always=False,
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        None,
        0.3,
        r"ssn|social security|national id|identity|tax id",
        always=False,
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.always)


def personal_spans(text: Column) -> Column:
    """Array of ``(kind, start, end, score)``, by kind in the order of ``KINDS``, then start.

    Offsets count code points, end exclusive. Matches of one kind never overlap;
    those of different kinds may. A null or empty text gives an empty array.
    """
    return F.concat(*(_spans_of(text, kind) for kind in KINDS))


def _spans_of(text: Column, kind: Kind) -> Column:
    spans = find_spans(text, kind.pattern)
    if kind.confirm is not None:
        spans = F.filter(spans, lambda s: kind.confirm(s["match"]))
    scored = F.transform(
        spans,
        lambda s: F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.when(F.lower(s["before"]).rlike(kind.context), F.least(F.lit(kind.score + 0.3), F.lit(1.0)))
            .otherwise(F.lit(kind.score))
            .alias("score"),
        ),
    )
    return scored if kind.always else F.filter(scored, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with the spans of personal data in column ``into``.

    Every row and column stays; a column already named ``into`` is replaced.
    """
    return docs.withColumn(into, personal_spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as ``<EMAIL>``.

    Overlapping spans become one mark, named for the first. Texts without
    personal data, null ones included, stay as they are, and so do all other
    columns.
    """
    spans = "__personal_spans"
    found = docs.withColumn(spans, F.sort_array(F.transform(
        personal_spans(F.col(text)), lambda s: F.struct(s["start"], s["end"], s["kind"])
    )))
    masked = F.when(F.size(spans) == 0, F.col(text)).otherwise(_mask(F.col(text), F.col(spans)))
    return found.withColumn(text, masked).drop(spans)


def _mask(text: Column, spans: Column) -> Column:
    """Text between merged spans, joined by the marks."""
    piece = "array<struct<start:bigint,end:bigint,kind:string>>"
    merged = F.aggregate(
        spans,
        F.array().cast(piece),
        lambda acc, s: F.when(
            (F.size(acc) > 0) & (F.try_element_at(acc, F.lit(-1))["end"] > s["start"]),
            let(
                F.try_element_at(acc, F.lit(-1)),
                lambda last: F.concat(
                    F.slice(acc, F.lit(1), F.size(acc) - 1),
                    F.array(
                        F.struct(
                            last["start"].alias("start"),
                            F.greatest(last["end"], s["end"]).alias("end"),
                            last["kind"].alias("kind"),
                        )
                    ),
                ),
            ),
        ).otherwise(F.concat(acc, F.array(s))),
    )

    def pieces(m: Column) -> Column:
        before = F.transform(
            m,
            lambda s, i: let(
                F.when(i == 0, F.lit(0).cast("bigint")).otherwise(F.get(m, i - 1)["end"]),
                lambda since: F.concat(
                    F.substr(text, (since + 1).cast("int"), (s["start"] - since).cast("int")),
                    F.lit("<"),
                    F.upper(s["kind"]),
                    F.lit(">"),
                ),
            ),
        )
        rest = F.substr(text, (F.element_at(m, -1)["end"] + 1).cast("int"))
        return F.concat(F.array_join(before, ""), rest)

    return let(merged, pieces)
