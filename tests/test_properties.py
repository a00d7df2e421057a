"""Properties of the profile over generated inputs.

Inputs are drawn from small value pools so that codes collide, rows repeat
and padding, empty strings and nulls all occur.
"""

from __future__ import annotations

import collections
import datetime as dt
from unittest import mock

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadastro import columns as c
from cadastro.operators import enrichment
from cadastro.plans import audits
from cadastro.plans.profile import customer_profile
from cadastro.plans.staging import clean_addresses, clean_consents, clean_customers

CODES = st.sampled_from(["a", "b", "b ", "", "c", None])
DATES = st.sampled_from([dt.date(1990, 1, 1), dt.date(2024, 6, 1), dt.date(1000, 1, 1), None])
TEXT = st.sampled_from(["F", "M", " F", "", None])
FLAGS = st.sampled_from(["true", "false", "TRUE", "1", None])
CITY = st.sampled_from([" X ", "X", "Y", "   ", "\tZ", None])

customers_st = st.lists(st.tuples(CODES, DATES, TEXT, st.sampled_from(["1", "2", None])), max_size=8)
consents_st = st.lists(st.tuples(CODES, FLAGS, FLAGS, FLAGS, FLAGS), max_size=8)
addresses_st = st.lists(st.tuples(CODES, CITY, CITY), max_size=8)

CUSTOMER_SCHEMA = "codigo_cliente string, data_nascimento date, sexo string, estado_civil string"
CONSENT_SCHEMA = (
    "codigo_cliente string, flag_lgpd_call string, flag_lgpd_sms string, flag_lgpd_email string, flag_lgpd_push string"
)
ADDRESS_SCHEMA = "codigo_cliente string, cidade string, uf string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, customers, consents, addresses):
    return (
        spark.createDataFrame(customers, CUSTOMER_SCHEMA),
        spark.createDataFrame(consents, CONSENT_SCHEMA),
        spark.createDataFrame(addresses, ADDRESS_SCHEMA),
    )


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(customers_st, consents_st, addresses_st)
def test_spreading_keys_changes_no_row(spark, customers, consents, addresses):
    tables = frames(spark, customers, consents, addresses)
    plain = bag(customer_profile(*tables, as_of="2025-01-01"))
    with mock.patch.object(enrichment, "ROWS_PER_TASK", 1):
        assert bag(customer_profile(*tables, as_of="2025-01-01")) == plain


@SETTINGS
@given(customers_st, consents_st, addresses_st)
def test_row_count_law_and_no_nulls(spark, customers, consents, addresses):
    cu, co, ad = frames(spark, customers, consents, addresses)
    profile = [tuple(r) for r in customer_profile(cu, co, ad, as_of="2025-01-01").collect()]
    assert all(v is not None for row in profile for v in row)
    dated = collections.Counter(r[0] for r in clean_customers(cu).collect() if r[1] is not None)
    o = collections.Counter(r[0] for r in clean_consents(co).collect())
    a = collections.Counter(r[0] for r in clean_addresses(ad).collect())
    per_code = collections.Counter(r[0] for r in profile)
    assert per_code == collections.Counter(
        {k: n * max(o[k], 1) * max(a[k], 1) for k, n in dated.items()}
    )


@SETTINGS
@given(customers_st, consents_st, addresses_st, st.randoms())
def test_repeating_and_reordering_rows_changes_nothing(spark, customers, consents, addresses, rnd):
    base = bag(customer_profile(*frames(spark, customers, consents, addresses), as_of="2025-01-01"))
    shuffled = [list(rows) * 2 for rows in (customers, consents, addresses)]
    for rows in shuffled:
        rnd.shuffle(rows)
    assert bag(customer_profile(*frames(spark, *shuffled), as_of="2025-01-01")) == base


@SETTINGS
@given(customers_st, consents_st, addresses_st)
def test_fanout_counts_match_the_profile_rows(spark, customers, consents, addresses):
    cu, co, ad = frames(spark, customers, consents, addresses)
    profile = [tuple(r) for r in customer_profile(cu, co, ad, as_of="2025-01-01").collect()]
    rows = collections.Counter(r[0] for r in profile)
    distinct = collections.Counter(r[0] for r in set(profile))
    got = {r[c.CODIGO_CLIENTE]: (r["n_rows"], r["n_distinct_rows"])
           for r in audits.profile_fanout_keys(clean_customers(cu), clean_consents(co), clean_addresses(ad)).collect()}
    assert got == {k: (n, distinct[k]) for k, n in rows.items() if n > 1}
