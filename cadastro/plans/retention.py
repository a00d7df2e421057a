"""Erasing customers who have not been seen for a given time from all extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.text import strip_spaces
from cadastro.operators.lineage import cut_lineage
from cadastro.sources.consent_lines import LINE_OBJECT, OUTCOME, RECORD, classify_lines
from cadastro.sources.tables import ADDRESS_RECORDS, CONSENT_LINES, CUSTOMER_RECORDS

#: Each extract with the column that tells when a row came, and the log's column for its rows.
EXTRACTS = {
    CUSTOMER_RECORDS: ("dt_carga", "n_customer_rows"),
    CONSENT_LINES: (c.DT_RECEB, "n_consent_lines"),
    ADDRESS_RECORDS: ("dt_carga", "n_address_rows"),
}
_OWNER, _SEEN = "_owner", "_seen"


def with_owner(name: str, rows: DataFrame) -> DataFrame:
    """The rows of extract ``name`` with ``_owner``, the customer they are about, and ``_seen``, when they came.

    Customers are told apart by their code without surrounding spaces. Rows without one, and
    lines that can't be read, have a null owner.
    """
    if name == CONSENT_LINES:
        parsed = classify_lines(rows, fields=(c.V_ID_CLI,))
        rows = parsed.withColumn(_OWNER, F.when(F.col(OUTCOME) == LINE_OBJECT, F.col(RECORD)[c.V_ID_CLI])).drop(RECORD, OUTCOME)
    else:
        rows = rows.withColumn(_OWNER, F.col(c.V_ID_CLI))
    return rows.withColumns({_OWNER: F.nullif(strip_spaces(F.col(_OWNER)), F.lit("")), _SEEN: F.col(EXTRACTS[name][0])})


def erase_unseen(extracts: dict[str, DataFrame], cutoff: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The log of what is erased, and what remains of each of the ``extracts``.

    All rows of a customer go if none of them came at ``cutoff`` or later. Rows that name
    nobody may hold personal data too; each goes if it came before. The log has one row per
    erased customer, and one with a null code for all erased rows that name nobody.
    """
    limit = F.lit(cutoff).cast("timestamp")
    owned = {name: with_owner(name, rows) for name, rows in extracts.items()}
    counts = [number for _, number in EXTRACTS.values()]
    seen = reduce(
        DataFrame.unionAll,
        (
            rows.where(F.col(_OWNER).isNotNull() | (F.col(_SEEN) < limit)).select(
                _OWNER, _SEEN, *(F.lit(int(number == EXTRACTS[name][1])).cast("bigint").alias(number) for number in counts)
            )
            for name, rows in owned.items()
        ),
    )
    customers = seen.groupBy(_OWNER).agg(F.max(_SEEN).alias("last_seen"), *(F.sum(n).alias(n) for n in counts))
    log = cut_lineage(customers.where(F.col("last_seen") < limit).withColumnRenamed(_OWNER, c.CODIGO_CLIENTE))
    # Only the erased codes are held in memory: sorting would take in all rows of a customer at once.
    gone = log.where(f"{c.CODIGO_CLIENTE} is not null").select(F.col(c.CODIGO_CLIENTE).alias(_OWNER)).hint("shuffle_hash")
    kept = {
        name: rows.join(gone, _OWNER, "left_anti")
        .where(F.col(_OWNER).isNotNull() | F.col(_SEEN).isNull() | (F.col(_SEEN) >= limit))
        .select(*extracts[name].columns)
        for name, rows in owned.items()
    }
    return log, kept
