"""Access to the raw extracts stored as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_RECORDS = "customer_records"
CONSENT_LINES = "consent_lines"
ADDRESS_RECORDS = "address_records"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; its schema comes from the file footer."""
    return spark.read.parquet(table_path(tables_dir, name))

