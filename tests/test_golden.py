"""A small hand-checked case through every stage of the profile.

All rows are invented for the test: codes, dates, cities and consents.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cadastro import columns as c
from cadastro.operators.conform import conform
from cadastro.plans.profile import customer_profile, unencoded_profile
from cadastro.sources.consent_lines import consent_records

D = dt.date

CUSTOMERS = [
    ("c01", "1990-06-15", "F", 1, 0),
    ("c01", "1990-06-15", "F", 1, 1),
    ("c02", "1985-03-10", None, None, 0),
    ("c03", "2000-01-05", "M", 2, 0),
    ("c04", None, "F", 1, 0),
    ("c05", None, None, None, 0),
    ("c06", "not-a-date", "M", 3, 0),
    ("c07", "2025-06-01", "", 1, 0),
    ("c08", "1970-01-01", "M", 2, 0),
    (None, "1980-01-01", "F", 1, 0),
]
CONSENT_LINES = [
    '{"v_id_cli": "c01", "b_push": true, "b_sms": false, "b_email": true, "b_call": false}',
    '{"v_id_cli": "c01", "b_push": true, "b_sms": false, "b_email": true, "b_call": false}',
    '{"v_id_cli": "c02", "b_push": null, "b_sms": "TRUE", "b_email": 1, "b_call": true}',
    '{"v_id_cli": "c04", "b_push": true, "b_sms": true, "b_email": true, "b_call": true}',
    '{"v_id_cli": "c08", "b_push": true, "b_sms": true, "b_email": true, "b_call": true}',
    '{"v_id_cli": "c08", "b_push": false, "b_sms": false, "b_email": false, "b_call": false}',
    '{"v_id_cli": "c99", "b_push": true}',
    '{"v_id_cli": null, "b_push": true}',
    "{broken",
    "   ",
]
ADDRESSES = [
    ("c01", " Porto Alegre ", "RS "),
    ("c02", None, None),
    ("c03 ", "Curitiba", "PR"),
    ("c04", "Canoas", "RS"),
    ("c07", "   ", "\tSC"),
    ("c08", "Pelotas", "RS"),
    ("c08", "Pelotas ", "RS"),
    ("c99", "Santos", "SP"),
    (None, "Londrina", "PR"),
]
EXPECTED = [
    ("c01", D(1990, 6, 15), 34, "F", "RS", "Porto Alegre", "1", 1, 0, 1, 0),
    ("c02", D(1985, 3, 10), 39, "-2", "-2", "-2", "-2", -1, -1, -1, 1),
    ("c03", D(2000, 1, 5), 25, "M", "-1", "-1", "2", -1, -1, -1, -1),
    ("c07", D(2025, 6, 1), -1, "", "\tSC", "", "1", -1, -1, -1, -1),
    ("c08", D(1970, 1, 1), 55, "M", "RS", "Pelotas", "2", 1, 1, 1, 1),
    ("c08", D(1970, 1, 1), 55, "M", "RS", "Pelotas", "2", 1, 1, 1, 1),
    ("c08", D(1970, 1, 1), 55, "M", "RS", "Pelotas", "2", 0, 0, 0, 0),
    ("c08", D(1970, 1, 1), 55, "M", "RS", "Pelotas", "2", 0, 0, 0, 0),
]


@pytest.fixture()
def inputs(spark):
    customers = spark.createDataFrame(CUSTOMERS, "v_id_cli string, d_dt_nasc string, v_sx_cli string, n_est_cvl int, load_id int")
    lines = spark.createDataFrame([(line,) for line in CONSENT_LINES], "tx_linha string")
    addresses = spark.createDataFrame(ADDRESSES, "v_id_cli string, v_lcl string, v_uf string")
    return (
        conform(customers, c.CUSTOMER_MAPPING),
        conform(consent_records(lines), c.CROSSED_CONSENT_MAPPING),
        conform(addresses, c.ADDRESS_MAPPING),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_profile(spark, inputs, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        result = customer_profile(*inputs, as_of="2025-01-01")
        assert result.columns == list(c.PROFILE_COLUMNS)
        assert sorted(tuple(r) for r in result.collect()) == sorted(EXPECTED)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_golden_profile_any_attribute_adds_customer_without_birth_date(inputs):
    rows = [tuple(r) for r in customer_profile(*inputs, as_of="2025-01-01", row_filter="any_attribute").collect()]
    extra = sorted(set(rows) - set(EXPECTED))
    # c04 has sex, status, address and consents; c06's malformed date is null too.
    assert [r[0] for r in extra] == ["c04", "c06"]
    assert all(r[1] is None and r[2] == -1 for r in extra)
    assert "c05" not in {r[0] for r in rows}  # only sentinels: dropped by either filter


def test_golden_marked_flags(inputs):
    rows = sorted(tuple(r) for r in customer_profile(*inputs, as_of="2025-01-01", mark_missing_flags=True).collect())
    c02 = [r for r in rows if r[0] == "c02"]
    assert c02 == [("c02", D(1985, 3, 10), 39, "-2", "-2", "-2", "-2", -2, -2, -2, 1)]
    c03 = [r for r in rows if r[0] == "c03"]
    assert c03[0][7:] == (-1, -1, -1, -1)


def test_golden_unencoded(inputs):
    rows = {tuple(r) for r in unencoded_profile(*inputs).collect()}
    assert ("c04", None, "F", "1", "true", "true", "true", "true", "Canoas", "RS") in rows
    assert ("c03", D(2000, 1, 5), "M", "2", None, None, None, None, None, None) in rows
    assert ("c01", D(1990, 6, 15), "F", "1", "true", "false", "true", "false", " Porto Alegre ", "RS ") in rows
