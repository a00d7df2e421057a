"""Every query against its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import inspect
from importlib import resources

import pytest

from cadastro import reports
from tests.oracle import compare

AS_OF = "2025-01-01"
NAMES = sorted(
    entry.name[:-4]
    for entry in resources.files(reports).iterdir()
    if entry.name.endswith(".sql") and hasattr(reports, entry.name[:-4])
)


def run(spark, name, tables_dir, scratch):
    fn = getattr(reports, name)
    given = {"as_of": AS_OF, "cutoff": "2024-01-01T00:00:00Z", "target": f"{scratch}/{name}"}
    return fn(spark, tables_dir, **{k: v for k, v in given.items() if k in inspect.signature(fn).parameters})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb_statement(spark, data_dir, scratch, name, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert compare(run(spark, name, tables_dir, scratch), tables_dir, reports.duckdb_statement(name)) is None
