"""The customer-profile job: raw extract files in, one Parquet folder out.

Customer and address extracts are Parquet folders written by a legacy system
(dates in the hybrid Julian/Gregorian calendar); consents are JSON Lines
files. The job builds the customer profile and overwrites the output folder
with unpartitioned Parquet in the same hybrid calendar, so legacy readers see
the dates they expect. Every run is a full refresh: rerunning it, or rerunning
after a failed attempt, leaves one complete result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cadastro import columns as c
from cadastro.functions.dates import AsOf
from cadastro.operators.conform import conform
from cadastro.plans.profile import customer_profile
from cadastro.sources.json_lines import read_consent_files
from cadastro.sources.legacy_dates import read_parquet_legacy_dates, write_parquet_legacy_dates


def build_profile_from_files(
    spark: SparkSession,
    customers_path: str,
    consents_path: str,
    addresses_path: str,
    as_of: AsOf = None,
) -> DataFrame:
    """The profile over the three extract locations, as a lazy DataFrame."""
    customers = conform(read_parquet_legacy_dates(spark, customers_path), c.CUSTOMER_MAPPING)
    consents = conform(read_consent_files(spark, consents_path), c.CROSSED_CONSENT_MAPPING)
    addresses = conform(read_parquet_legacy_dates(spark, addresses_path), c.ADDRESS_MAPPING)
    return customer_profile(customers, consents, addresses, as_of=as_of)


def run_profile_job(
    spark: SparkSession,
    customers_path: str,
    consents_path: str,
    addresses_path: str,
    output_path: str,
    as_of: AsOf = None,
) -> None:
    """Build the profile and overwrite ``output_path`` with it."""
    profile = build_profile_from_files(spark, customers_path, consents_path, addresses_path, as_of)
    write_parquet_legacy_dates(profile, output_path)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m cadastro.plans.job CUSTOMERS CONSENTS ADDRESSES OUTPUT [--as-of DATE]``."""
    parser = argparse.ArgumentParser(description="Build the customer profile from raw extract files.")
    parser.add_argument("customers", help="customer master, Parquet")
    parser.add_argument("consents", help="consent files, JSON Lines")
    parser.add_argument("addresses", help="customer addresses, Parquet")
    parser.add_argument("output", help="output folder, replaced by the run")
    parser.add_argument("--as-of", default=None, help="reference date for ages (default: today)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("customer-profile").config("spark.ui.enabled", "false").getOrCreate()
    run_profile_job(spark, args.customers, args.consents, args.addresses, args.output, args.as_of)


if __name__ == "__main__":
    main()
