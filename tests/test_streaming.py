"""Streaming jobs over consent files released one after another.

Codes, dates and consents are invented for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.operators.conform import conform
from cadastro.plans.profile import customer_profile
from cadastro.plans.staging import clean_addresses, clean_consents, clean_customers
from cadastro.sources.consent_lines import consent_records
from cadastro.streaming import profile_stream
from cadastro.streaming.consent_ingest import read_consent_table, start_consent_ingest
from cadastro.streaming.profile_stream import (
    apply_consent_sets,
    compact_profile,
    consent_sets,
    initialise_profile_store,
    current_profile,
    start_profile_stream,
)
from tests.test_golden import ADDRESSES, CUSTOMERS

RELEASES = [
    [
        '{"v_id_cli": "c01", "b_push": true, "b_sms": false, "b_email": true, "b_call": false}',
        '{"v_id_cli": "c02", "b_push": null, "b_sms": "TRUE", "b_email": 1, "b_call": true}',
        "{broken",
        "",
    ],
    [
        '{"v_id_cli": "c01", "b_push": true, "b_sms": false, "b_email": true, "b_call": false}',
        '{"v_id_cli": "c08", "b_push": true, "b_sms": true, "b_email": true, "b_call": true}',
        '{"v_id_cli": null, "b_push": true}',
    ],
    [
        '{"v_id_cli": "c08", "b_push": false, "b_sms": false, "b_email": false, "b_call": false}',
        '{"v_id_cli": "c03", "b_push": "S"}',
        '{"v_id_cli": "c99", "b_push": true}',
    ],
]


def release(folder, number, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"optin_{number}.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def lines_frame(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "tx_linha string")


def batch_profile(spark, lines, customers, addresses):
    consents = conform(consent_records(lines_frame(spark, lines)), c.CROSSED_CONSENT_MAPPING)
    return customer_profile(customers, consents, addresses, as_of="2025-01-01")


def rows_of(df, codes=None):
    rows = [tuple(r) for r in df.collect()]
    return sorted((r for r in rows if codes is None or r[0] in codes), key=str)


@pytest.fixture()
def conformed(spark):
    customers = spark.createDataFrame(
        CUSTOMERS, "v_id_cli string, d_dt_nasc string, v_sx_cli string, n_est_cvl int, load_id int"
    )
    addresses = spark.createDataFrame(ADDRESSES, "v_id_cli string, v_lcl string, v_uf string")
    return conform(customers, c.CUSTOMER_MAPPING), conform(addresses, c.ADDRESS_MAPPING)


def test_ingest_survives_restarts_and_deduplicates_across_files(spark, scratch):
    incoming, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    received = []
    for number, lines in enumerate(RELEASES):
        release(incoming, number, lines)
        received += lines
        start_consent_ingest(spark, incoming, out, checkpoint, available_now=True).awaitTermination()
        expected = clean_consents(conform(consent_records(lines_frame(spark, received)), c.CROSSED_CONSENT_MAPPING))
        assert rows_of(read_consent_table(spark, out)) == rows_of(expected)
    # A restart with nothing new adds nothing.
    before = read_consent_table(spark, out).count()
    start_consent_ingest(spark, incoming, out, checkpoint, available_now=True).awaitTermination()
    assert read_consent_table(spark, out).count() == before == 6


def test_profile_stream_replaces_rows_of_named_codes(spark, scratch, conformed):
    customers, addresses = conformed
    incoming, root = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    initialise_profile_store(spark, root, customers, addresses, as_of="2025-01-01", buckets=4)
    initial = rows_of(current_profile(spark, root))
    received = []
    for number, lines in enumerate(RELEASES):
        release(incoming, number, lines)
        received += lines
        query = start_profile_stream(spark, root, customers, addresses, incoming, as_of="2025-01-01",
                                     available_now=True, buckets=4)
        query.awaitTermination()
        expected = batch_profile(spark, received, customers, addresses)
        assert rows_of(current_profile(spark, root)) == rows_of(expected)
        if number == 1:
            # Compacting mid-stream changes nothing that readers see.
            assert compact_profile(spark, root) == 1
            assert rows_of(current_profile(spark, root)) == rows_of(expected)
    assert all(row[7:] == (-1, -1, -1, -1) for row in initial)
    assert compact_profile(spark, root) == 2
    assert rows_of(current_profile(spark, root)) == rows_of(batch_profile(spark, received, customers, addresses))
    assert len([r for r in initial if r[0] == "c08"]) == 2


def test_replayed_batch_leaves_one_copy(spark, scratch, conformed):
    customers, addresses = conformed
    incoming, root = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    release(incoming, 0, RELEASES[0])
    start_profile_stream(spark, root, customers, addresses, incoming, as_of="2025-01-01",
                         available_now=True, buckets=4).awaitTermination()
    before = rows_of(current_profile(spark, root))
    sets = consent_sets(lines_frame(spark, RELEASES[0]).withColumnRenamed("tx_linha", "value"))
    settings = {"as_of": __import__("datetime").date(2025, 1, 1), "buckets": 4,
                "customer_buckets": [0, 1, 2, 3], "address_buckets": [0, 1, 2, 3]}
    schemas = {"customers": spark.read.parquet(os.path.join(root, "customers")).drop("bucket").schema,
               "addresses": spark.read.parquet(os.path.join(root, "addresses")).drop("bucket").schema}
    apply_consent_sets(spark, root, sets, 0, settings, schemas)
    assert rows_of(current_profile(spark, root)) == before


def test_small_batch_reads_only_the_buckets_of_its_codes(spark, scratch, conformed, monkeypatch):
    customers, addresses = conformed
    settings = initialise_profile_store(spark, scratch, customers, addresses, as_of="2025-01-01", buckets=64)
    schemas = {"customers": clean_customers(customers).schema, "addresses": clean_addresses(addresses).schema}
    read, read_buckets = {}, profile_stream._read_buckets

    def recorded(session, path, schema, buckets):
        read[os.path.basename(path)] = buckets
        return read_buckets(session, path, schema, buckets)

    monkeypatch.setattr(profile_stream, "_read_buckets", recorded)
    sets = consent_sets(lines_frame(spark, RELEASES[0][:1]).withColumnRenamed("tx_linha", "value"))
    apply_consent_sets(spark, scratch, sets, 0, settings, schemas)
    own = spark.range(1).select(profile_stream.code_bucket(F.lit("c01"), 64)).first()[0]
    assert read == {"customers": [own], "addresses": [own]}
    assert len(settings["customer_buckets"]) > 1
    expected = batch_profile(spark, RELEASES[0][:1], customers, addresses)
    assert rows_of(current_profile(spark, scratch)) == rows_of(expected)


def test_batches_send_no_table_through_the_driver(spark, scratch, conformed, monkeypatch):
    """Only the salts of hot codes, which are few, go to every task: to both sides of both joins."""
    plans, write_batch = {}, profile_stream._write_batch

    def recorded(df, path, batch_id):
        plans[batch_id] = df._jdf.queryExecution().executedPlan().toString()
        write_batch(df, path, batch_id)

    monkeypatch.setattr(profile_stream, "_write_batch", recorded)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    incoming, root = os.path.join(scratch, "in"), os.path.join(scratch, "store")
    release(incoming, 0, RELEASES[0])
    start_profile_stream(spark, root, *conformed, incoming, as_of="2025-01-01", available_now=True, buckets=4).awaitTermination()
    assert plans[0].count("BroadcastHashJoin") == 4
    assert plans[-1].count("BroadcastHashJoin") <= 4
    assert "Broadcast" not in current_profile(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
