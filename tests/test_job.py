"""The file-to-file job on the hand-checked case."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cadastro.plans.job import run_profile_job
from tests.test_golden import ADDRESSES, CONSENT_LINES, CUSTOMERS, EXPECTED


def write_inputs(spark, root):
    customers = spark.createDataFrame(
        CUSTOMERS, "v_id_cli string, d_dt_nasc string, v_sx_cli string, n_est_cvl int, load_id int"
    ).withColumn("d_dt_nasc", F.expr("try_cast(d_dt_nasc AS date)"))
    customers.write.parquet(os.path.join(root, "customers"))
    spark.createDataFrame(ADDRESSES, "v_id_cli string, v_lcl string, v_uf string").write.parquet(os.path.join(root, "addresses"))
    os.makedirs(os.path.join(root, "consents"))
    for part, lines in enumerate([CONSENT_LINES[:5], CONSENT_LINES[5:]]):
        with open(os.path.join(root, "consents", f"optin_{part}.jsonl"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_job_writes_profile_and_reruns_to_same_result(spark, scratch):
    write_inputs(spark, scratch)
    out = os.path.join(scratch, "out")
    spark.createDataFrame([(1,)], "stale int").write.parquet(out)
    args = [os.path.join(scratch, n) for n in ("customers", "consents", "addresses")]
    for _ in range(2):
        run_profile_job(spark, *args, out, as_of="2025-01-01")
        result = spark.read.parquet(out)
        assert result.columns[:3] == ["codigo_cliente", "data_nascimento", "idade"]
        assert sorted(tuple(r) for r in result.collect()) == sorted(EXPECTED)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
