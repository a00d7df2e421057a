"""Expiring consents, uncovered contacts, late files, drift, erasure, similar names and records over time.

All people, codes and lines are made up for the tests; results are worked out by hand or from a law
that must hold.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from cadastro import reports
from cadastro.plans import city_names, load_drift, record_history, retention, segments, similar_names
from cadastro.sources.tables import read_table

LINES = "nm_arquivo string, nr_linha bigint, dt_receb timestamp, tx_linha string"


def at(text):
    return dt.datetime.fromisoformat(text)


def line(code, time, received="2024-12-31", file="f", **flags):
    return file, 1, at(received), json.dumps({"v_id_cli": code, **flags, "dt_atualizacao": time})


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_loads_are_compared_without_earlier_extracts(spark, data_dir, scratch):
    """Two deliveries, the second one sent twice, give what one delivery of all loads gives."""
    tables_dir = f"{data_dir}/odd"
    whole = reports.extract_drift(spark, tables_dir, f"{scratch}/whole")
    middle = read_table(spark, tables_dir, "customer_records").approxQuantile("id_carga", [0.5], 0.01)[0]
    for part, chosen in (("first", F.col("id_carga") < middle), ("second", F.col("id_carga") >= middle)):
        for name in ("customer_records", "address_records"):
            read_table(spark, tables_dir, name).where(chosen).write.parquet(f"{scratch}/{part}/{name}.parquet")
    for part in ("first", "second", "second"):
        found = reports.extract_drift(spark, f"{scratch}/{part}", f"{scratch}/kept", delivery=part)
    assert rows_of(found) == rows_of(whole)


def test_shift_of_shares(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, None), (3, "c"), (3, "c")], "id_carga bigint, x string")
    found = load_drift.load_drift(load_drift.count_values(rows, "t", ["x"]))
    assert rows_of(found) == [("t", 1, "x", 2, 0, 2, None), ("t", 2, "x", 2, 1, 0, 0.5), ("t", 3, "x", 2, 0, 1, 1.0)]


def test_small_groups_are_merged_or_left_out(spark):
    people = [("RS", 25, "F")] * 3 + [("RS", 29, "M")] * 2 + [("RS", 41, "F")] * 2 + [("RS", -5, "F")] + [("SC", 30, "F")] * 2
    flags = "flag_lgpd_call int, flag_lgpd_sms int, flag_lgpd_email int, flag_lgpd_push int"
    records = spark.createDataFrame([(*p, 1, 0, -1, 1) for p in people], f"uf string, idade int, sexo string, {flags}")
    found = rows_of(segments.reachable_segments(records, 3))
    # Two men in their twenties, two women in their forties and one of unknown age meet in the state; two of SC stay out.
    assert found == sorted([("RS", 20, "F", 3, 3, 0, 0, 3), ("RS", None, None, 5, 5, 0, 0, 5)], key=str)
    assert rows_of(segments.reachable_segments(records, 100)) == []


def test_what_remains_after_erasure(spark, data_dir, scratch):
    """Erased and remaining rows together are the input, and a second run erases nothing."""
    source, cutoff = f"{data_dir}/odd", "2024-01-01T00:00:00Z"
    log = reports.customer_retention_erasure(spark, source, f"{scratch}/kept", cutoff)
    sums = log.agg(F.sum("n_customer_rows"), F.sum("n_consent_lines"), F.sum("n_address_rows")).first()
    for name, erased in zip(("customer_records", "consent_lines", "address_records"), sums, strict=True):
        before, after = read_table(spark, source, name), read_table(spark, f"{scratch}/kept", name)
        assert after.columns == before.columns and erased > 0
        assert after.count() + erased == before.count() and after.exceptAll(before).isEmpty()
    assert reports.customer_retention_erasure(spark, f"{scratch}/kept", f"{scratch}/again", cutoff).isEmpty()


def test_erasure_sorts_no_extract(spark, data_dir):
    """A customer can have more rows than a task can sort in memory, so only the erased codes are held there."""
    extracts = {name: read_table(spark, f"{data_dir}/sf0.001", name) for name in retention.EXTRACTS}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, kept = retention.erase_unseen(extracts, "2024-01-01T00:00:00Z")
        plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in kept.values()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert all("ShuffledHashJoin" in plan and "Sort " not in plan for plan in plans)


def edits(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def test_similar_names_equal_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("ab", k=draw.randint(1, 9))) for _ in range(90)} | {"a" * 3000, "a" * 2999 + "b", "b" + "a" * 3001}
    born = dt.date(2000, 1, 1)
    found = similar_names.similar_names(spark.createDataFrame([(born, w) for w in words], "born date, name string"))
    expected = {(a, b): edits(a, b) for a in words for b in words if (len(a), a) < (len(b), b) and len(b) - len(a) < 3 and len(a) < 10}
    expected |= {("a" * 3000, "a" * 2999 + "b"): 1, ("a" * 3000, "b" + "a" * 3001): 2, ("a" * 2999 + "b", "b" + "a" * 3001): 3}
    assert {(r.a, r.b): r.distance for r in found.collect()} == {k: d for k, d in expected.items() if d <= 2}


def test_people_with_nearly_the_same_name(spark):
    day, other, none = dt.date(1980, 5, 5), dt.date(1981, 5, 5), dt.date(1900, 1, 1)
    people = [("1", day, "José  da Conceição"), (" 2", day, "JOSE DA CONCEICA"), ("3", day, "José de Conceisão"), ("4", other, "José da Conceição"),
              ("5", none, "Rui"), ("6", none, "Rui"), ("7", day, None), ("8", day, " "), ("00000000000", day, "Jose da Conceicao"), (None, day, "Jose da Conceicao"),
              ("1 ", day, "José da Conceição")]
    found = similar_names.similar_people(spark.createDataFrame(people, "v_id_cli string, d_dt_nasc date, nm_cli string"))
    assert rows_of(found) == [("1", "2", 1), ("1", "3", 2)]


def test_a_record_that_returns_starts_a_new_period(spark):
    times = [at(f"2024-0{m}-01") for m in range(1, 6)]
    customers = spark.createDataFrame(
        [("1", None, "F", 1, times[1]), ("1", None, "F", 1, times[2]), ("1", None, "M", None, times[3]), ("1", None, "F", 1, times[4])],
        "v_id_cli string, d_dt_nasc date, v_sx_cli string, n_est_cvl int, dt_carga timestamp",
    )
    addresses = spark.createDataFrame([("1", " A ", None, times[0])], "v_id_cli string, v_lcl string, v_uf string, dt_carga timestamp")
    statements = spark.createDataFrame([], "codigo_cliente string, valid_from timestamp, channel string, opt_in int")
    found = record_history.record_periods(customers, addresses, statements).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_until, r.is_current, r.sexo, r.estado_civil) for r in found] == [
        (times[1], times[3], False, "F", "1"), (times[3], times[4], False, "M", "1"), (times[4], None, True, "F", "1")
    ]
    assert {(r.uf, r.cidade, r.flag_lgpd_sms) for r in found} == {("-2", "A", -1)}


def test_names_in_reach_are_not_sent_to_every_task(spark):
    """A name's many pieces are joined by a shuffle even if the names themselves look small."""
    names = spark.createDataFrame([(dt.date(1990, 1, 1), "ana"), (dt.date(1990, 1, 1), "anna")], "born date, name string")
    assert "Broadcast" not in similar_names.similar_names(names)._jdf.queryExecution().executedPlan().toString()


def test_misspelt_cities(spark):
    """Rare names go to a frequent one in reach; short names, other states and chains of repairs don't."""
    counts = {
        ("SP", "São Carlos"): 500, ("sp ", "SAO  CARLOS"): 3, ("SP", "Sao Carlo"): 2, ("SP", "São Crlaos"): 1, ("RJ", "São Carlo"): 2,
        ("SP", "São Marlos"): 25, ("SP", "São Marlis"): 1,
        ("SP", "Itu"): 100, ("SP", "Ito"): 1, ("SP", "-2"): 90, ("-2", "Itu"): 1, ("SP", "\t"): 5,
        ("MG", "Belo Horizonte"): 60, ("MG", "Bleo Horizonte"): 1,
    }
    rows = [(str(i), city, uf) for (uf, city), n in counts.items() for i in range(n)]
    found = city_names.city_repairs(spark.createDataFrame(rows, "codigo_cliente string, cidade string, uf string"))
    assert rows_of(found) == [
        ("MG", "Bleo Horizonte", 1, "Belo Horizonte", 2, round(60 / 61, 4)),
        ("SP", "SAO  CARLOS", 3, "São Carlos", 0, 1.0),
        ("SP", "Sao Carlo", 2, "São Carlos", 1, round(503 / 505, 4)),
        ("SP", "São Marlos", 25, "São Carlos", 1, round(503 / 528, 4)),
    ]
