"""Finding secrets in every version of every file, scanning each content once.

A ledger addresses each text by its SHA-256 digest and keeps what the rules
found in it. A run scans only the digests that the ledger lacks for the current
rule version, appends its findings and joins them back to all rows that hold the
text. Changing a rule changes the version, so every text is scanned anew.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro.operators.lineage import cut_lineage
from cadastro.llm.spans import find_spans

LEDGER_SCHEMA = (
    "blob string, rule_version string, "
    "spans array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern that proposes it and the one its match must satisfy."""

    name: str
    pattern: str
    confirm: str = ""


_KEYWORD = r"(?i:password|passwd|secret|token|api_?key)"
_ASSIGNED = rf"{_KEYWORD}[\"']?+ *+[:=] *+[\"']?+"

RULES = (
    Rule("assign", rf"{_ASSIGNED}[A-Za-z0-9+/_.=-]++", rf"^{_ASSIGNED}[A-Za-z0-9+/_.=-]{{6,}}$"),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]{2,9} ){0,2}PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    Rule("host_token", r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36,}+"),
)
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def secret_spans(text: Column) -> Column:
    """Array of ``(start, rank, end, kind)`` by start, then rule order; empty for a null text."""
    return F.sort_array(F.concat(*(_spans_of(text, rank, rule) for rank, rule in enumerate(RULES))))


def _spans_of(text: Column, rank: int, rule: Rule) -> Column:
    spans = find_spans(text, rule.pattern)
    if rule.confirm:
        spans = F.filter(spans, lambda s: s["match"].rlike(rule.confirm))
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(rule.name).alias("kind"),
        ),
    )


def scan_history(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """``versions`` with columns ``blob`` (digest of the text) and ``secrets`` (its spans).

    ``ledger`` is a folder on storage that all executors share; it is created at
    the first run and only ever appended to. A run that fails leaves the ledger
    as it was. Null texts count as empty. Existing columns named ``blob`` or
    ``secrets`` are replaced.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(ledger)
    addressed = versions.drop("secrets").withColumn("blob", F.sha2(F.coalesce(text, F.lit("")), 256))

    seen = _findings(spark.read.schema(LEDGER_SCHEMA).parquet(ledger)).select("blob")
    unseen = (
        addressed.select("blob", F.col(text).alias("text"))
        .dropDuplicates(["blob"])
        .join(seen, "blob", "left_anti")
    )
    unseen.select(
        "blob", F.lit(RULE_VERSION).alias("rule_version"), secret_spans(F.col("text")).alias("spans")
    ).write.mode("append").parquet(ledger)

    # Kept apart from the join, so that Spark can split the rows of a text with very many copies.
    found = cut_lineage(
        _findings(spark.read.schema(LEDGER_SCHEMA).parquet(ledger))
        .where(F.size("spans") > 0)
        .select("blob", F.col("spans").alias("secrets"))
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    return addressed.join(found, "blob", "left").withColumn("secrets", F.coalesce("secrets", none))


def _findings(ledger: DataFrame) -> DataFrame:
    """The current rules' entries, one for each text even if two runs scanned it at once."""
    return ledger.where(F.col("rule_version") == RULE_VERSION).dropDuplicates(["blob"])
