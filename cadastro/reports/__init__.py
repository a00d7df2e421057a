"""Ready-to-run queries over a folder of raw extracts.

Each function takes a session and the folder holding ``customer_records``,
``consent_lines`` and ``address_records`` as Parquet, and returns a DataFrame.
Functions that take a ``target`` write their result to that folder, replacing
its contents, and return it read back; the others are lazy. Functions that depend
on a reference date take ``as_of`` (today when omitted).

Beside each query lies ``<name>.sql``: the same result stated in DuckDB SQL
over the three tables (registered as views under their names), used to check
the Spark plans. Date-dependent ones are stated as of 2025-01-01.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.dates import AsOf, age_in_years
from cadastro.operators import cleaning as ops
from cadastro.operators.conform import conform
from cadastro.operators.enrichment import left_enrich, left_join
from cadastro.plans import audits, city_names, load_drift, record_history, refresh, retention, segments, similar_names
from cadastro.plans import profile as profiles
from cadastro.plans import staging
from cadastro.operators.cleaning import fill_missing_flags as mark_missing
from cadastro.sources.consent_lines import consent_records
from cadastro.sources.legacy_dates import read_parquet_legacy_dates, write_parquet_legacy_dates
from cadastro.sources.sinks import overwrite_parquet
from cadastro.sources.tables import (
    ADDRESS_RECORDS,
    CONSENT_LINES,
    CUSTOMER_RECORDS,
    read_table,
    table_path,
)


def duckdb_statement(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


# Conformed working tables -------------------------------------------------


def conform_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer master projected onto code, birth date, sex and marital
    status (as plain decimal text); every row kept."""
    return conform(read_table(spark, tables_dir, CUSTOMER_RECORDS), c.CUSTOMER_MAPPING)


def conform_consents(spark: SparkSession, tables_dir: str, straight: bool = False) -> DataFrame:
    """Consent lines parsed into a code and four opt-ins kept as text.

    By default call and push are crossed as the source delivers them;
    ``straight`` takes each flag from its own channel.
    """
    mapping = c.STRAIGHT_CONSENT_MAPPING if straight else c.CROSSED_CONSENT_MAPPING
    return conform(consent_records(read_table(spark, tables_dir, CONSENT_LINES)), mapping)


def conform_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address records projected onto code, city and state; every row kept."""
    return conform(read_table(spark, tables_dir, ADDRESS_RECORDS), c.ADDRESS_MAPPING)


# Staging tables ------------------------------------------------------------


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customer rows with a code, null sex/marital status as "-2"."""
    return staging.clean_customers(conform_customers(spark, tables_dir))


def clean_consents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct consent rows with a code, opt-ins coded 1, 0 or null."""
    return staging.clean_consents(conform_consents(spark, tables_dir))


def clean_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct address rows with a code, stripped city/state, nulls "-2"."""
    return staging.clean_addresses(conform_addresses(spark, tables_dir))


def fill_missing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consent staging table with missing or unrecognised opt-ins as -2."""
    return mark_missing(clean_consents(spark, tables_dir))


# Profiles ------------------------------------------------------------------


def _profile(
    spark: SparkSession,
    tables_dir: str,
    as_of: AsOf,
    straight: bool = False,
    mark_missing_flags: bool = False,
    row_filter: str = "birth_date",
) -> DataFrame:
    return profiles.customer_profile(
        conform_customers(spark, tables_dir),
        conform_consents(spark, tables_dir, straight=straight),
        conform_addresses(spark, tables_dir),
        as_of=as_of,
        row_filter=row_filter,
        mark_missing_flags=mark_missing_flags,
    )


def customer_profile(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The customer profile: age, location and channel consents per matching
    customer, consent and address combination."""
    return _profile(spark, tables_dir, as_of)


def customer_profile_straight_consents(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The profile with call and push each taken from their own channel."""
    return _profile(spark, tables_dir, as_of, straight=True)


def customer_profile_any_attribute(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The profile keeping customers without birth date that carry any real
    attribute."""
    return _profile(spark, tables_dir, as_of, row_filter="any_attribute")


def customer_profile_marked_flags(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The profile telling a missing or unrecognised opt-in (-2) apart from
    having no consent record (-1)."""
    return _profile(spark, tables_dir, as_of, mark_missing_flags=True)


def customer_profile_corrected(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The profile with straight channels, marked flags and the any-attribute
    row filter together."""
    return _profile(spark, tables_dir, as_of, straight=True, mark_missing_flags=True, row_filter="any_attribute")


def customer_profile_unencoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier draft profile: inputs deduplicated, nulls "-2", joined,
    opt-ins left as raw text, no age or row filter."""
    return profiles.unencoded_profile(
        conform_customers(spark, tables_dir),
        conform_consents(spark, tables_dir),
        conform_addresses(spark, tables_dir),
    )


# Audits --------------------------------------------------------------------


def consent_bad_lines(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Quarantine malformed and code-less consent lines in their own table."""
    bad = audits.consent_bad_lines(read_table(spark, tables_dir, CONSENT_LINES))
    overwrite_parquet(bad, target)
    return spark.read.parquet(target)


def consent_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consent file: lines counted as blank, malformed, code-less or ok."""
    return audits.consent_file_audit(read_table(spark, tables_dir, CONSENT_LINES))


def unrecognised_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw opt-in values that the exact true/false coding treats as unknown."""
    return audits.unrecognised_flag_values(consent_records(read_table(spark, tables_dir, CONSENT_LINES)))


def consent_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose consent records disagree."""
    return audits.consent_conflicts(clean_consents(spark, tables_dir))


def customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer codes whose master records disagree."""
    return audits.customer_conflicts(clean_customers(spark, tables_dir))


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consent and address codes that match no customer, with near misses
    from padding flagged."""
    return audits.orphan_records(
        clean_customers(spark, tables_dir),
        {"consents": clean_consents(spark, tables_dir), "addresses": clean_addresses(spark, tables_dir)},
    )


def profile_fanout_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers occupying several profile rows, with the counts that explain
    it."""
    return audits.profile_fanout_keys(
        clean_customers(spark, tables_dir), clean_consents(spark, tables_dir), clean_addresses(spark, tables_dir)
    )


def profile_sentinel_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per profile column, rows holding the -1 and -2 codes."""
    return audits.profile_sentinel_summary(
        clean_customers(spark, tables_dir), clean_consents(spark, tables_dir), clean_addresses(spark, tables_dir), as_of
    )


def consent_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON kinds of the consent fields across object lines."""
    return audits.consent_field_types(read_table(spark, tables_dir, CONSENT_LINES))


# Calendar-aware Parquet I/O -------------------------------------------------


def scan_parquet_legacy_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer master read as a legacy system's file: stored dates
    interpreted in the hybrid Julian/Gregorian calendar."""
    return read_parquet_legacy_dates(spark, table_path(tables_dir, CUSTOMER_RECORDS))


def sink_parquet_legacy_dates(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """The customer master written in the hybrid calendar for legacy readers."""
    write_parquet_legacy_dates(read_table(spark, tables_dir, CUSTOMER_RECORDS), target)
    return spark.read.parquet(target)


# Single operators over the raw extracts ----------------------------------------


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer master as stored, schema from the Parquet footer."""
    return read_table(spark, tables_dir, CUSTOMER_RECORDS)


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct conformed customer rows, nulls equal, before any filter."""
    return ops.dedupe_rows(conform_customers(spark, tables_dir))


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed consent rows that carry a customer code (empty codes stay)."""
    return ops.drop_null_keys(conform_consents(spark, tables_dir))


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed addresses with city and state stripped of U+0020 padding."""
    return ops.strip_text(conform_addresses(spark, tables_dir), c.ADDRESS_TEXT_COLUMNS)


def encode_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed consents with each opt-in coded 1, 0 or null."""
    return ops.encode_flags(conform_consents(spark, tables_dir))


def derive_age(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Conformed customers with their age in 365-day years as of ``as_of``."""
    return conform_customers(spark, tables_dir).withColumn(c.IDADE, age_in_years(c.DATA_NASCIMENTO, as_of))


def fill_missing_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed addresses with null city and state marked "-2"."""
    return ops.fill_missing_text(conform_addresses(spark, tables_dir), c.ADDRESS_TEXT_COLUMNS)


def left_join_consents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer staging rows left-joined to consent staging rows by code."""
    return left_join(clean_customers(spark, tables_dir), clean_consents(spark, tables_dir), c.CODIGO_CLIENTE)


def left_join_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer-consent join left-joined to address staging rows."""
    sides = [clean_consents(spark, tables_dir), clean_addresses(spark, tables_dir)]
    return left_enrich(clean_customers(spark, tables_dir), sides, c.CODIGO_CLIENTE)


def fill_unmatched(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The joined profile before its row filter: ages derived, and nulls left
    by the joins as -1 / "-1"."""
    aged = left_join_addresses(spark, tables_dir).withColumn(c.IDADE, age_in_years(c.DATA_NASCIMENTO, as_of))
    return ops.fill_unmatched(aged).select(*c.PROFILE_COLUMNS)


def sink_parquet_overwrite(spark: SparkSession, tables_dir: str, target: str, as_of: AsOf = None) -> DataFrame:
    """The profile written twice, the second write replacing the first."""
    profile = customer_profile(spark, tables_dir, as_of)
    overwrite_parquet(profile, target)
    overwrite_parquet(profile, target)
    return spark.read.parquet(target)


def address_city_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities the address staging table still spells in several ways (case,
    accents, accent composition, tabs or line breaks), with row counts."""
    return audits.city_spelling_variants(clean_addresses(spark, tables_dir))


def address_city_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt cities with the spelling that each most likely stands for and how
    sure that is, to be reviewed before addresses are corrected."""
    return city_names.city_repairs(clean_addresses(spark, tables_dir))


def profile_consent_rates_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and channel, how many customers a campaign can count on: opted
    in, opted out, conflicting or unknown, each channel from its own field."""
    return audits.consent_rates_by_state(
        clean_customers(spark, tables_dir),
        staging.clean_consents(conform_consents(spark, tables_dir, straight=True)),
        clean_addresses(spark, tables_dir),
    )


# What holds now ------------------------------------------------------------------


def _conformed(spark: SparkSession, tables_dir: str, received: Callable[[Column], Column]) -> list[DataFrame]:
    """Conformed customers, consents and addresses of the records whose time of receipt fulfils a condition."""

    def rows(name: str, time: str) -> DataFrame:
        return read_table(spark, tables_dir, name).where(received(F.col(time)))

    return [
        conform(rows(CUSTOMER_RECORDS, "dt_carga"), c.CUSTOMER_MAPPING),
        conform(consent_records(rows(CONSENT_LINES, c.DT_RECEB)), c.CROSSED_CONSENT_MAPPING),
        conform(rows(ADDRESS_RECORDS, "dt_carga"), c.ADDRESS_MAPPING),
    ]


def profile_before(spark: SparkSession, tables_dir: str, until: str, as_of: AsOf = None) -> DataFrame:
    """The profile of the records received before ``until`` (a time with its zone)."""
    return profiles.customer_profile(*_conformed(spark, tables_dir, lambda t: t < F.lit(until).cast("timestamp")), as_of=as_of)


def profile_incremental_refresh(
    spark: SparkSession, tables_dir: str, published: DataFrame, since: str, as_of: AsOf = None
) -> DataFrame:
    """The profile of all records, from the one ``published`` of those received before
    ``since`` (a time with its zone); only customers with later records are computed anew."""
    arrived = _conformed(spark, tables_dir, lambda t: t >= F.lit(since).cast("timestamp"))
    extracts = [table(spark, tables_dir) for table in (conform_customers, conform_consents, conform_addresses)]
    return refresh.refreshed_profile(published, arrived, extracts, as_of)


def customer_fuzzy_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customer codes with one birth date and nearly the same name, so
    that double registrations can be reviewed."""
    return similar_names.similar_people(read_table(spark, tables_dir, CUSTOMER_RECORDS))


# Watching consents and deliveries ---------------------------------------------------


def extract_drift(spark: SparkSession, tables_dir: str, target: str, delivery: str = "first") -> DataFrame:
    """Each customer and address load compared with the one before.

    ``tables_dir`` need only hold the loads of this ``delivery``. Their value counts are
    added to those of earlier deliveries in the folder ``target``, replacing those of
    a delivery of the same name, and all loads are compared from these counts alone.
    """
    counts = load_drift.count_values(
        read_table(spark, tables_dir, CUSTOMER_RECORDS), CUSTOMER_RECORDS, [raw for raw, _, _ in c.CUSTOMER_MAPPING]
    ).unionAll(
        load_drift.count_values(
            read_table(spark, tables_dir, ADDRESS_RECORDS), ADDRESS_RECORDS, [raw for raw, _, _ in c.ADDRESS_MAPPING]
        )
    )
    overwrite_parquet(counts, f"{target}/delivery={delivery}")
    return load_drift.load_drift(spark.read.parquet(target))


def customer_retention_erasure(spark: SparkSession, tables_dir: str, target: str, cutoff: str) -> DataFrame:
    """Customers not seen since ``cutoff`` (a time), erased from all three extracts.

    Writes the remaining extracts and the log ``erased_customers`` to the folder
    ``target``, which can then take the place of ``tables_dir``, and returns the log.
    """
    extracts = {name: read_table(spark, tables_dir, name) for name in retention.EXTRACTS}
    log, kept = retention.erase_unseen(extracts, cutoff)
    for name, rows in kept.items():
        overwrite_parquet(rows, table_path(target, name))
    overwrite_parquet(log, table_path(target, "erased_customers"))
    return read_table(spark, target, "erased_customers")
