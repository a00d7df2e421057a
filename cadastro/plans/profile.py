"""The customer profile: one row per matching customer, consent and address
combination, with age, location and channel consents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadastro import columns as c
from cadastro.functions.dates import AsOf, age_in_years
from cadastro.operators import cleaning as ops
from cadastro.operators.enrichment import left_enrich
from cadastro.plans.staging import clean_addresses, clean_consents, clean_customers

#: Tells consents of one code apart whose coded opt-ins agree, so that the joins can spread them.
ROW_HASH = "_row_hash"


def profile_from_staging(
    customers: DataFrame,
    consents: DataFrame,
    addresses: DataFrame,
    as_of: AsOf = None,
    row_filter: str = "birth_date",
) -> DataFrame:
    """Join the three staging tables into the eleven profile columns.

    Customers are left-joined to consents and then to addresses on the exact
    code; age is derived as of ``as_of`` (today by default); nulls left by the
    joins become -1 / "-1"; ``row_filter`` ("birth_date" or "any_attribute")
    chooses which rows to keep. Rows are not deduplicated: a code with c
    customer, o consent and a address rows yields c * max(o,1) * max(a,1).
    """
    joined = left_enrich(customers, [consents, addresses], c.CODIGO_CLIENTE)
    aged = joined.withColumn(c.IDADE, age_in_years(c.DATA_NASCIMENTO, as_of))
    filled = ops.fill_unmatched(aged)
    return ops.filter_rows(filled, row_filter).select(*c.PROFILE_COLUMNS)


def customer_profile(
    customers: DataFrame,
    consents: DataFrame,
    addresses: DataFrame,
    as_of: AsOf = None,
    row_filter: str = "birth_date",
    mark_missing_flags: bool = False,
) -> DataFrame:
    """The profile from conformed customers, consents and addresses.

    Defaults reproduce the established profile: keep only rows with a birth
    date, and let a missing or unrecognised opt-in read -1 like a missing
    consent row. ``row_filter="any_attribute"`` keeps customers without a
    birth date that still carry some attribute; ``mark_missing_flags`` codes
    a present but missing or unrecognised opt-in as -2. Which raw field feeds
    which flag is decided when consents are conformed.
    """
    return profile_from_staging(
        clean_customers(customers),
        clean_consents(consents, mark_missing_flags=mark_missing_flags, row_hash=ROW_HASH),
        clean_addresses(addresses),
        as_of=as_of,
        row_filter=row_filter,
    )


def unencoded_profile(customers: DataFrame, consents: DataFrame, addresses: DataFrame) -> DataFrame:
    """The earlier draft of the profile: per input distinct rows with a code
    and every text null marked "-2", then the two left joins. Opt-ins stay
    raw text; no trimming, age, -1 fill or row filter; unmatched sides stay
    null."""

    def prepare(df: DataFrame) -> DataFrame:
        rows = ops.drop_null_keys(ops.dedupe_rows(df))
        text = [name for name, type_name in rows.dtypes if type_name == "string" and name != c.CODIGO_CLIENTE]
        return ops.fill_missing_text(rows, text)

    return left_enrich(prepare(customers), [prepare(consents), prepare(addresses)], c.CODIGO_CLIENTE)
