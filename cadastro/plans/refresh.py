"""Bringing a published profile up to date without computing all of it again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cadastro import columns as c
from cadastro.functions.dates import AsOf, age_in_years
from cadastro.operators import cleaning as ops
from cadastro.operators.lineage import cut_lineage
from cadastro.plans.profile import customer_profile


def refreshed_profile(published: DataFrame, arrived: list[DataFrame], extracts: list[DataFrame], as_of: AsOf = None) -> DataFrame:
    """The profile of all ``extracts``, of which only customers with new records are computed.

    ``published`` is the profile without the records that have ``arrived`` since;
    ``extracts`` are all conformed customers, consents and addresses, new ones included.
    A customer's rows depend on that customer's records alone, so the rows of all others
    stay as published, with their age as of ``as_of``. Records without a code change
    nothing.
    """
    codes = reduce(DataFrame.unionAll, (rows.select(c.CODIGO_CLIENTE) for rows in arrived))
    changed = cut_lineage(ops.drop_null_keys(codes).distinct())
    kept = published.join(changed, c.CODIGO_CLIENTE, "left_anti").withColumn(c.IDADE, age_in_years(c.DATA_NASCIMENTO, as_of))
    # Their records are picked out before duplicates are removed and tables joined.
    anew = customer_profile(*(rows.join(changed, c.CODIGO_CLIENTE, "left_semi") for rows in extracts), as_of=as_of)
    return kept.select(*c.PROFILE_COLUMNS).unionAll(anew)
