"""Physical plans: native expressions only, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from cadastro import reports
from cadastro.operators.enrichment import left_enrich

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_profile_plan_is_native_and_pruned(spark, data_dir):
    text = plan_text(reports.customer_profile(spark, f"{data_dir}/sf0.001", as_of="2025-01-01"))
    assert not any(node in text for node in PYTHON_NODES)
    # Key and birth-date filters reach the customer scan; unused columns are never read.
    assert "PushedFilters: [IsNotNull(v_id_cli), IsNotNull(d_dt_nasc)]" in text
    assert "ReadSchema: struct<v_id_cli:string,d_dt_nasc:date,v_sx_cli:string,n_est_cvl:int>" in text
    assert "ReadSchema: struct<tx_linha:string>" in text
    assert "ReadSchema: struct<v_id_cli:string,v_lcl:string,v_uf:string>" in text
    assert "PushedFilters: [IsNotNull(v_id_cli)]" in text


def test_consent_parse_happens_once_per_line(spark, data_dir):
    text = plan_text(reports.clean_consents(spark, f"{data_dir}/sf0.001"))
    assert text.count("from_json(") == 1


def test_audits_are_native(spark, data_dir):
    for name in ("consent_file_audit", "consent_field_types", "orphan_records", "profile_fanout_keys",
                 "customer_conflicts", "unrecognised_flag_values"):
        text = plan_text(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
        assert not any(node in text for node in PYTHON_NODES), name


def test_a_hot_code_is_spread_over_tasks(spark):
    """Invented rows: one code has 20 customer, 500 consent and 300 address rows, 3 million joined."""
    hot = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string")))

    def rows(n, name):
        return spark.range(2 * n).select(hot.alias("code"), F.col("id").alias(name))

    joined = left_enrich(rows(20, "a"), [rows(500, "b"), rows(300, "c")], "code")
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3_000_020
    assert max(sizes) < 0.5 * sum(sizes)
