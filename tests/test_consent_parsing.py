"""Strict JSON parsing of consent lines, from the table and from files.

Every line here is invented for the test, including the broken ones.
"""

from __future__ import annotations

import os


from cadastro import columns as c
from cadastro.plans import audits
from cadastro.sources.consent_lines import classify_lines, consent_records, typed_consent_fields
from cadastro.sources.json_lines import read_consent_files

LINES = [
    ('{"v_id_cli": "1", "b_push": true, "b_sms": 1, "b_email": "TRUE", "b_call": null}', "object"),
    ('{"v_id_cli": 10082539911, "b_push": false}', "object"),
    ('{"b_sms": "S", "dt_atualizacao": "2024-01-01T00:00:00"}', "object"),
    (' {"v_id_cli": " pad ", "b_push": "true "} ', "object"),
    ('{"v_id_cli": "a\\u00e9"}', "object"),
    ('{"v_id_cli": {"x": 1}, "b_push": [1, 2]}', "object"),
    ('{"v_id_cli": "x"', "malformed"),
    ('{"a": 1} trailing', "malformed"),
    ('{"v_id_cli": "r1"}{"v_id_cli": "r2"}', "malformed"),
    ('{"v_id_cli": "r1"}, {"v_id_cli": "r2"}', "malformed"),
    ("{'v_id_cli': 'single'}", "malformed"),
    ('{"v_id_cli": NaN}', "malformed"),
    ('"text"', "malformed"),
    ("123", "malformed"),
    ("{}", "object"),
    ("null", "malformed"),
    ("\xa0{}", "malformed"),  # a no-break space is not JSON white space
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "blank"),
]


def lines_frame(spark):
    rows = [("f1.jsonl", i + 1, text) for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "nm_arquivo string, nr_linha bigint, tx_linha string").selectExpr(
        "nm_arquivo", "nr_linha", "timestamp'2024-01-02 03:00:00' AS dt_receb", "tx_linha"
    )


def test_line_outcomes(spark):
    got = [r["outcome"] for r in classify_lines(lines_frame(spark)).orderBy("nr_linha").collect()]
    assert got == [expected for _, expected in LINES]


def test_records_keep_text_of_every_json_kind(spark):
    records = [tuple(r) for r in consent_records(lines_frame(spark)).collect()]
    assert len(records) == 17  # blank lines give no record
    assert ("1", "true", "1", "TRUE", None) in records
    assert ("10082539911", "false", None, None, None) in records
    assert (" pad ", "true ", None, None, None) in records
    assert ("aé", None, None, None, None) in records
    assert ('{"x":1}', "[1,2]", None, None, None) in records
    assert records.count((None, None, None, None, None)) == 11  # ten malformed lines and "{}"


def test_files_and_table_agree(spark, scratch):
    folder = os.path.join(scratch, "consents")
    os.makedirs(folder)
    with open(os.path.join(folder, "f1.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(text for text, _ in LINES) + "\n")
    from_files = sorted((tuple(r) for r in read_consent_files(spark, folder).select(*c.CONSENT_FIELDS).collect()), key=str)
    from_table = sorted((tuple(r) for r in consent_records(lines_frame(spark)).collect()), key=str)
    assert len(from_table) == len(LINES) - 3
    assert from_files == from_table


def test_bad_lines_and_file_audit(spark):
    lines = lines_frame(spark)
    bad = {r["nr_linha"]: r["reason"] for r in audits.consent_bad_lines(lines).collect()}
    assert bad == {3: "no_code", 15: "no_code", **{n: "malformed" for n in (*range(7, 15), 16, 17)}}
    audit = audits.consent_file_audit(lines).first()
    assert (audit["n_lines"], audit["n_blank"], audit["n_malformed"], audit["n_no_code"], audit["n_ok"]) == (20, 3, 10, 2, 5)


def test_field_kinds(spark):
    kinds = {(r["field"], r["kind"]): r["n_lines"] for r in audits.consent_field_types(lines_frame(spark)).collect()}
    assert kinds[("v_id_cli", "string")] == 3
    assert kinds[("v_id_cli", "number")] == 1
    assert kinds[("v_id_cli", "absent")] == 2
    assert kinds[("v_id_cli", "object")] == 1
    assert kinds[("b_push", "array")] == 1
    assert kinds[("b_call", "null")] == 1
    assert kinds[("b_sms", "number")] == 1
    for field in c.CONSENT_FIELDS:
        assert sum(n for (f, _), n in kinds.items() if f == field) == 7


def test_typed_fields_only_object_lines(spark):
    assert typed_consent_fields(lines_frame(spark)).count() == 7


def test_unrecognised_values_use_raw_names(spark):
    records = consent_records(lines_frame(spark))
    got = {(r["field"], r["value"]): r["n_rows"] for r in audits.unrecognised_flag_values(records).collect()}
    assert got[("b_email", "TRUE")] == 1
    assert got[("b_sms", "1")] == 1
    assert got[("b_push", "true ")] == 1
    assert ("b_push", "true") not in got
    assert got[("b_call", None)] == 5  # the five object lines that carry a code
