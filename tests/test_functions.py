"""Column expressions and row operators on small literal frames.

Codes, names and cities here are invented for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadastro.functions import age_in_years, encode_flag, is_json_blank, lenient_cast, strip_spaces
from cadastro.operators import cleaning as ops


def values(df, col="v"):
    return [r[col] for r in df.collect()]


def test_encode_flag_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([(v,) for v in ["true", "false", "TRUE", "1", "S", " true", "", None]], "x string")
    assert values(df.select(encode_flag("x").alias("v"))) == [1, 0, None, None, None, None, None, None]


def test_strip_spaces_only_removes_u0020(spark):
    df = spark.createDataFrame([(" a ",), ("\tb ",), (" c",), ("   ",), (None,), ("d\n",)], "x string")
    assert values(df.select(strip_spaces("x").alias("v"))) == ["a", "\tb", " c", "", None, "d\n"]


def test_json_blank(spark):
    df = spark.createDataFrame([("",), (" \t\r\n",), (" ",), ("{}",)], "x string")
    assert values(df.select(is_json_blank("x").alias("v"))) == [True, True, False, False]


def test_age_uses_365_day_years(spark):
    rows = [(dt.date(2000, 1, 5),), (dt.date(2025, 6, 1),), (dt.date(2024, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    # 2000-01-05 is 24 by the calendar on 2025-01-01 but 25 in 365-day years.
    assert values(df.select(age_in_years("d", "2025-01-01").alias("v"))) == [25, -1, 1, None]


def test_age_defaults_to_today(spark):
    today = spark.range(1).select(F.current_date().alias("d")).first()["d"]
    born = today.replace(year=today.year - 10) if not (today.month == 2 and today.day == 29) else today.replace(year=today.year - 10, day=28)
    df = spark.createDataFrame([(born,)], "d date")
    assert values(df.select(age_in_years("d").alias("v")))[0] in (9, 10)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_cast_gives_null_for_bad_dates(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("1990-05-07",), ("not-a-date",), (None,)], "x string")
        assert values(df.select(lenient_cast("x", "date").alias("v"))) == [dt.date(1990, 5, 7), None, None]
        ints = spark.createDataFrame([(0,), (2,), (None,)], "n int")
        assert values(ints.select(lenient_cast("n", "string").alias("v"))) == ["0", "2", None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_dedupe_treats_nulls_as_equal_and_keeps_padding_apart(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a ", None), ("a", "x")], "k string, v string")
    assert sorted(map(tuple, ops.dedupe_rows(df).collect()), key=str) == sorted(
        [("a", None), ("a ", None), ("a", "x")], key=str
    )


def test_drop_null_keys_keeps_empty_code(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "codigo_cliente string")
    assert sorted(values(ops.drop_null_keys(df), "codigo_cliente")) == ["", "x"]


def test_fill_only_touches_nulls(spark):
    df = spark.createDataFrame([(None, "-2"), ("", None)], "sexo string, estado_civil string")
    out = ops.fill_missing_text(df, ["sexo", "estado_civil"]).collect()
    assert [tuple(r) for r in out] == [("-2", "-2"), ("", "-2")]


def test_any_attribute_filter(spark):
    schema = (
        "codigo_cliente string, data_nascimento date, idade int, sexo string, uf string, cidade string, "
        "estado_civil string, flag_lgpd_call int, flag_lgpd_sms int, flag_lgpd_email int, flag_lgpd_push int"
    )
    rows = [
        ("empty", None, -1, "-2", "-1", "-1", "-2", -1, -1, -1, -2),
        ("sex", None, -1, "F", "-1", "-1", "-2", -1, -1, -1, -1),
        ("flag", None, -1, "-2", "-1", "-1", "-2", -1, 0, -1, -1),
        ("spaced", None, -1, "-2", " -1", "-1", "-2", -1, -1, -1, -1),
        ("born", dt.date(2000, 1, 1), -1, "-2", "-1", "-1", "-2", -1, -1, -1, -1),
    ]
    df = spark.createDataFrame(rows, schema)
    kept = values(ops.filter_rows(df, "any_attribute"), "codigo_cliente")
    assert sorted(kept) == ["born", "flag", "sex", "spaced"]
    assert values(ops.filter_rows(df, "birth_date"), "codigo_cliente") == ["born"]


def test_city_spelling_variants_group_case_accents_and_composition(spark):
    import unicodedata

    from cadastro.plans.audits import city_spelling_variants

    decomposed = unicodedata.normalize("NFD", "Pelotás")
    rows = [("Pelotas",), ("Pelotas",), ("PELOTAS",), ("Pelotás",), (decomposed,), ("\tPelotas",),
            ("Canoas",), ("Canoas",), ("-2",), ("",), ("\t",)]
    df = spark.createDataFrame([("c",) + r for r in rows], "codigo_cliente string, cidade string")
    got = sorted(tuple(r) for r in city_spelling_variants(df).collect())
    # Blank texts are no city; Canoas has one spelling.
    assert got == [("Pelotas", 5, 6, 2)]
