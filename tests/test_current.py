"""Consent history, golden records, changes and campaign coverage, on invented rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cadastro import reports
from cadastro.sources.tables import read_table
from tests.oracle import compare


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def tables(spark, scratch):
    """Customer 1 said yes to push, no to calls, and has addresses in two states; 2 changed their mind; 3 said nothing."""
    def line(code, time, **flags):
        return json.dumps({"v_id_cli": code, **flags, "dt_atualizacao": time})

    lines = [
        line("1", "2024-01-05T10:00:00", b_push=True, b_call=False),
        line("1", "2024-01-05T10:00:00", b_push=True, b_call=False),
        line("2", "2024-03-01T08:00:00", b_sms=False),
        line("2", "2024-01-01T08:00:00", b_sms=True),
        line("2", "2024-01-01T09:00:00", b_sms="true", b_email="yes"),
        line("2", "2024-03-01T08:00:00", b_sms=True),
        line("2", "2024-02-30T08:00:00", b_sms=False),
        line("2", "2024-08-01T00:00:00", b_sms=True),
        line(None, "2024-01-01T08:00:00", b_sms=True),
        '{"v_id_cli": "2", "b_sms": false',
    ]
    received = [at("2024-01-10"), at("2024-08-02")]
    spark.createDataFrame(
        [("f", i, received[i == 7], text) for i, text in enumerate(lines)],
        "nm_arquivo string, nr_linha bigint, dt_receb timestamp, tx_linha string",
    ).write.parquet(f"{scratch}/consent_lines.parquet")
    early, late = at("2024-01-01"), at("2024-08-01")
    spark.createDataFrame(
        [("1", dt.date(1990, 1, 1), "F", 1, early), ("1", None, None, 2, late), ("1", dt.date(1990, 1, 1), "F", 1, late),
         ("2", dt.date(2000, 1, 5), None, None, early), ("3", None, "M", 3, early), (None, None, "M", 3, early)],
        "v_id_cli string, d_dt_nasc date, v_sx_cli string, n_est_cvl int, dt_carga timestamp",
    ).write.parquet(f"{scratch}/customer_records.parquet")
    spark.createDataFrame(
        [("1", " Canoas ", "RS", early), ("1", "Lages", "SC", early), ("2", "Old", "PR", early), ("2", None, "PR ", late)],
        "v_id_cli string, v_lcl string, v_uf string, dt_carga timestamp",
    ).write.parquet(f"{scratch}/address_records.parquet")
    return scratch


def test_coverage_counts_customers_by_their_own_channel(spark, tables):
    rows = {(r.uf, r.channel): tuple(r)[2:] for r in reports.profile_consent_rates_by_state(spark, tables).collect()}
    assert rows["RS", "push"] == rows["SC", "push"] == (1, 1, 0, 0, 0)
    assert rows["RS", "call"] == (1, 0, 1, 0, 0)
    assert rows["PR", "sms"] == (1, 0, 0, 1, 0)
    assert rows["PR", "email"] == (1, 0, 0, 0, 1)
    assert len(rows) == 12


def test_near_misses_and_conflicts(spark, scratch):
    from cadastro.plans import audits

    customers = spark.createDataFrame([("1", None, "F", "1"), ("1", None, "M", "1"), ("7", None, "F", "1")],
                                      "codigo_cliente string, data_nascimento date, sexo string, estado_civil string")
    places = spark.createDataFrame([("1 ", "A", "RS"), ("8", "A", "RS"), ("7", "A", "RS")], "codigo_cliente string, cidade string, uf string")
    orphans = audits.orphan_records(customers, {"addresses": places}).collect()
    assert sorted(map(tuple, orphans)) == [("addresses", "1 ", 1, True), ("addresses", "8", 1, False)]
    assert [r.codigo_cliente for r in audits.customer_conflicts(customers).collect()] == ["1"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_the_whole_profile(spark, data_dir, folder):
    tables_dir, since = f"{data_dir}/{folder}", "2024-07-01T00:00:00Z"
    published = reports.profile_before(spark, tables_dir, since, as_of="2024-07-01")
    refreshed = reports.profile_incremental_refresh(spark, tables_dir, published, since, as_of="2025-01-01")
    assert compare(refreshed, tables_dir, reports.duckdb_statement("customer_profile")) is None


def test_refresh_computes_only_changed_customers(spark, tables):
    """A mark on the published rows stays with customer 1 and goes with customer 2, who sent a line since."""
    since = "2024-08-02T00:00:00Z"
    published = reports.profile_before(spark, tables, since, as_of="2024-08-02").withColumn("cidade", F.lit("mark"))
    rows = reports.profile_incremental_refresh(spark, tables, published, since, as_of="2025-01-01").collect()
    assert {(r.codigo_cliente, r.idade, r.cidade == "mark") for r in rows} == {("1", 35, True), ("2", 25, False)}
