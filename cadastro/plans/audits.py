"""Audits that explain what the profile drops, repeats or codes as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.dates import AsOf, age_in_years
from cadastro.functions.flags import is_recognised_flag
from cadastro.functions.json_records import json_kind
from cadastro.functions.text import strip_spaces
from cadastro.operators.profiling import N_ROWS, N_VERSIONS, count_by, count_versions, unpivot_columns
from cadastro.plans.current import CHANNELS
from cadastro.sources.consent_lines import (
    LINE_BLANK,
    LINE_MALFORMED,
    LINE_OBJECT,
    OUTCOME,
    RECORD,
    classify_lines,
    typed_consent_fields,
)

REASON_MALFORMED = "malformed"
REASON_NO_CODE = "no_code"
REASON = "reason"
LINE_COLUMNS = (c.NM_ARQUIVO, c.NR_LINHA, c.DT_RECEB, c.TX_LINHA)


def _line_reasons(lines: DataFrame, keep: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Each line (columns ``keep``) with its reason to be quarantined, or null
    when it is fine (or blank)."""
    classified = classify_lines(lines.select(*keep), fields=(c.V_ID_CLI,))
    reason = (
        F.when(F.col(OUTCOME) == LINE_MALFORMED, F.lit(REASON_MALFORMED))
        .when((F.col(OUTCOME) == LINE_OBJECT) & F.col(RECORD)[c.V_ID_CLI].isNull(), F.lit(REASON_NO_CODE))
    )
    return classified.withColumn(REASON, reason)


def consent_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines the profile loses silently: not one JSON object ("malformed") or
    an object without a customer code ("no_code"). Blank lines are skipped;
    a padded, empty or unknown code is not bad here."""
    return _line_reasons(lines).where(F.col(REASON).isNotNull()).select(*LINE_COLUMNS, REASON)


def consent_file_audit(lines: DataFrame) -> DataFrame:
    """Per received file: its lines counted by outcome, for accepting or
    rejecting the file. n_ok are the lines that give a consent record with a
    code."""
    reasons = _line_reasons(lines, (c.NM_ARQUIVO, c.DT_RECEB, c.TX_LINHA))

    def count_if(test):
        return F.count(F.when(test, F.lit(1))).cast("bigint")

    counts = reasons.groupBy(c.NM_ARQUIVO).agg(
        F.min(c.DT_RECEB).alias(c.DT_RECEB),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        count_if(F.col(OUTCOME) == LINE_BLANK).alias("n_blank"),
        count_if(F.col(REASON) == REASON_MALFORMED).alias("n_malformed"),
        count_if(F.col(REASON) == REASON_NO_CODE).alias("n_no_code"),
    )
    n_ok = F.col("n_lines") - F.col("n_blank") - F.col("n_malformed") - F.col("n_no_code")
    return counts.withColumn("n_ok", n_ok)


def unrecognised_flag_values(raw_records: DataFrame) -> DataFrame:
    """Per raw opt-in field and value that the exact true/false coding turns
    into unknown: how many records with a code hold it. Counted before any
    deduplication; absent and null form one null value."""
    opt_ins = (c.B_PUSH, c.B_SMS, c.B_EMAIL, c.B_CALL)
    with_code = raw_records.where(F.col(c.V_ID_CLI).isNotNull()).select(*opt_ins)
    values = unpivot_columns(with_code, opt_ins, "field", "value")
    unknown = values.where(~is_recognised_flag(F.col("value")))
    return count_by(unknown, ["field", "value"]).withColumn(N_ROWS, F.col(N_ROWS).cast("bigint"))


def consent_conflicts(consents: DataFrame) -> DataFrame:
    """Codes whose cleaned consent rows hold at least two different flag
    tuples; these customers occupy several profile rows."""
    versions = count_versions(consents, c.CODIGO_CLIENTE, c.FLAG_COLUMNS)
    return versions.where(F.col(N_VERSIONS) >= 2)


def customer_conflicts(customers: DataFrame) -> DataFrame:
    """Codes whose cleaned customer rows disagree on birth date, sex or
    marital status, with the number of distinct known birth dates."""
    versions = count_versions(
        customers,
        c.CODIGO_CLIENTE,
        (c.DATA_NASCIMENTO, c.SEXO, c.ESTADO_CIVIL),
        extra=[F.count_distinct(c.DATA_NASCIMENTO).cast("bigint").alias("n_birth_dates")],
    )
    return versions.where(F.col(N_VERSIONS) >= 2)


def orphan_records(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and code: cleaned rows whose code matches no customer, with
    ``trimmed_match`` when stripping U+0020 padding on both sides would have
    matched (a near miss).

    Sources are counted per code and stacked first, so the customer codes
    are looked up once for all sources: one anti join against the exact
    codes, one left join against the stripped codes, both derived from one
    aggregate over the customers.
    """
    counts = None
    for name, frame in sources.items():
        part = count_by(frame, [c.CODIGO_CLIENTE]).select(
            F.lit(name).alias("source"), c.CODIGO_CLIENTE, F.col(N_ROWS).cast("bigint").alias(N_ROWS)
        )
        counts = part if counts is None else counts.unionByName(part)
    customer_codes = customers.select(c.CODIGO_CLIENTE).distinct()
    trimmed_codes = (
        customer_codes.select(strip_spaces(c.CODIGO_CLIENTE).alias("trimmed_code"))
        .distinct()
        .withColumn("trimmed_match", F.lit(True))
    )
    orphans = counts.join(customer_codes, c.CODIGO_CLIENTE, "left_anti")
    flagged = orphans.withColumn("trimmed_code", strip_spaces(c.CODIGO_CLIENTE)).join(
        trimmed_codes, "trimmed_code", "left"
    )
    return flagged.select(
        "source",
        c.CODIGO_CLIENTE,
        N_ROWS,
        F.coalesce(F.col("trimmed_match"), F.lit(False)).alias("trimmed_match"),
    )


def profile_fanout_keys(customers: DataFrame, consents: DataFrame, addresses: DataFrame) -> DataFrame:
    """Codes that occupy several profile rows, explained by their row counts.

    Computed from per-code counts of the staging tables instead of the
    profile rows themselves: a profile row concatenates one customer, one
    consent and one address part, so a code's rows number
    c * max(o,1) * max(a,1) and its distinct rows are the product of the
    distinct parts. No code's rows are ever multiplied out.
    """
    dated = customers.where(F.col(c.DATA_NASCIMENTO).isNotNull())
    cust = count_versions(dated, c.CODIGO_CLIENTE, (c.DATA_NASCIMENTO, c.SEXO, c.ESTADO_CIVIL)).select(
        c.CODIGO_CLIENTE, F.col(N_ROWS).alias("n_customer_rows"), F.col(N_VERSIONS).alias("d_customer")
    )
    cons = count_versions(consents, c.CODIGO_CLIENTE, c.FLAG_COLUMNS).select(
        c.CODIGO_CLIENTE, F.col(N_ROWS).alias("n_consent_rows"), F.col(N_VERSIONS).alias("d_consent")
    )
    addr = count_versions(addresses, c.CODIGO_CLIENTE, (c.CIDADE, c.UF)).select(
        c.CODIGO_CLIENTE, F.col(N_ROWS).alias("n_address_rows"), F.col(N_VERSIONS).alias("d_address")
    )
    joined = cust.join(cons, c.CODIGO_CLIENTE, "left").join(addr, c.CODIGO_CLIENTE, "left")
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    o = F.coalesce(F.col("n_consent_rows"), zero)
    a = F.coalesce(F.col("n_address_rows"), zero)
    d_o = F.coalesce(F.col("d_consent"), one)
    d_a = F.coalesce(F.col("d_address"), one)
    result = joined.select(
        c.CODIGO_CLIENTE,
        (F.col("n_customer_rows") * F.greatest(o, one) * F.greatest(a, one)).alias(N_ROWS),
        (F.col("d_customer") * d_o * d_a).alias("n_distinct_rows"),
        "n_customer_rows",
        o.alias("n_consent_rows"),
        a.alias("n_address_rows"),
    )
    return result.where(F.col(N_ROWS) > 1)


SUMMARY_COLUMNS = (
    c.IDADE,
    c.SEXO,
    c.UF,
    c.CIDADE,
    c.ESTADO_CIVIL,
    c.FLAG_LGPD_CALL,
    c.FLAG_LGPD_SMS,
    c.FLAG_LGPD_EMAIL,
    c.FLAG_LGPD_PUSH,
)


def profile_sentinel_summary(
    customers: DataFrame, consents: DataFrame, addresses: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """Per profile column: rows holding -1 ("no source row") and -2 ("source
    value null").

    Counted from the staging tables: a value of one customer, consent or address
    row stands in as many profile rows as the code's other tables have pairs. No
    code's rows are ever multiplied out.
    """
    dated = customers.where(F.col(c.DATA_NASCIMENTO).isNotNull())
    tables = (
        (dated.withColumn(c.IDADE, age_in_years(c.DATA_NASCIMENTO, as_of)), (c.IDADE, c.SEXO, c.ESTADO_CIVIL)),
        (consents, c.FLAG_COLUMNS),
        (addresses, (c.CIDADE, c.UF)),
    )
    text = set(c.PROFILE_TEXT_COLUMNS)
    counts = []
    for i, (rows, names) in enumerate(tables):
        sums = [F.count(F.lit(1)).alias(f"rows_{i}")]
        for name in names:
            value = F.coalesce(F.col(name), F.lit(c.NO_MATCH_TEXT if name in text else c.NO_MATCH_NUMBER))
            for k, code in ((1, (c.NO_MATCH_TEXT, c.NO_MATCH_NUMBER)), (2, (c.SOURCE_NULL_TEXT, c.SOURCE_NULL_NUMBER))):
                sums.append(F.count_if(value == F.lit(code[name not in text])).alias(f"m{k}_{name}"))
        counts.append(rows.groupBy(c.CODIGO_CLIENTE).agg(*sums))
    joined = counts[0].join(counts[1], c.CODIGO_CLIENTE, "left").join(counts[2], c.CODIGO_CLIENTE, "left")

    one = F.lit(1).cast("bigint")
    pairs = [F.coalesce(F.col(f"rows_{i}"), one) for i in range(3)]
    totals = [F.sum(pairs[0] * pairs[1] * pairs[2]).alias(N_ROWS)]
    for i, (_, names) in enumerate(tables):
        others = pairs[(i + 1) % 3] * pairs[(i + 2) % 3]
        for name in names:
            # A code without rows in the table has one unmatched row there.
            totals.append(F.sum(F.coalesce(F.col(f"m1_{name}"), one) * others).alias(f"m1_{name}"))
            totals.append(F.sum(F.coalesce(F.col(f"m2_{name}"), F.lit(0)) * others).alias(f"m2_{name}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.coalesce(f"m1_{name}", F.lit(0)).cast("bigint").alias("n_minus1"),
                F.coalesce(f"m2_{name}", F.lit(0)).cast("bigint").alias("n_minus2"),
            )
            for name in SUMMARY_COLUMNS
        ]
    )
    return joined.agg(*totals).select(F.coalesce(N_ROWS, F.lit(0)).cast("bigint").alias(N_ROWS), F.inline(rows)).select(
        "column_name", N_ROWS, "n_minus1", "n_minus2"
    )


def consent_field_types(lines: DataFrame) -> DataFrame:
    """Per consent field and JSON kind (string, number, boolean, null,
    absent, object, array): how many object lines carry it. Shows drift in
    how files encode codes and opt-ins before it changes how they read."""
    typed = typed_consent_fields(lines)
    kinds = typed.select(*[json_kind(F.col(name)).alias(name) for name in c.CONSENT_FIELDS])
    pairs = unpivot_columns(kinds, c.CONSENT_FIELDS, "field", "kind")
    counted = count_by(pairs, ["field", "kind"], "n_lines")
    return counted.withColumn("n_lines", F.col("n_lines").cast("bigint"))


# Case-, accent- and composition-insensitive Unicode collation.
CITY_MATCH_COLLATION = "UNICODE_CI_AI"


def city_spelling_variants(addresses: DataFrame) -> DataFrame:
    """Cities that the staging table still spells in several ways.

    Staging strips only U+0020 padding, so tabs, line breaks, case and
    composed versus decomposed accents keep one city apart. Blank text is no
    city. Spellings are
    grouped by an accent- and case-insensitive collation after removing JSON
    white space; per group with at least two spellings: the most frequent
    spelling (ties to the larger text), the number of spellings, and rows.
    Rows are counted per spelling first, with map-side combining, so the
    collation only runs over distinct spellings.
    """
    per_spelling = addresses.groupBy(c.CIDADE).agg(F.count(F.lit(1)).alias("n"))
    key = F.collate(F.btrim(F.col(c.CIDADE), F.lit(" \t\n\r")), CITY_MATCH_COLLATION)
    groups = per_spelling.where(F.btrim(F.col(c.CIDADE), F.lit(" \t\n\r")) != "").groupBy(key.alias("city_key")).agg(
        F.max(F.struct(F.col("n"), F.col(c.CIDADE))).alias("main"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").cast("bigint").alias(N_ROWS),
    )
    return groups.where(F.col("n_spellings") >= 2).select(
        F.col("main")[c.CIDADE].alias(c.CIDADE),
        "n_spellings",
        N_ROWS,
        F.col("main")["n"].alias("n_rows_main"),
    )


def consent_rates_by_state(customers: DataFrame, consents: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per state and channel: customers opted in, opted out, conflicting or unknown.

    Takes staging tables whose consents come from their own channels. Counts
    distinct codes with a birth date; one with addresses in several states counts in
    each, one without any under "-1". Records that hold both a yes and a no for a
    channel are conflicting, those with neither unknown.
    """
    codes = customers.where(F.col(c.DATA_NASCIMENTO).isNotNull()).select(c.CODIGO_CLIENTE).distinct()
    states = addresses.select(c.CODIGO_CLIENTE, c.UF).distinct()
    answers = consents.groupBy(c.CODIGO_CLIENTE).agg(
        *(F.max(F.col(flag)).alias(f"max_{name}") for name, _, flag in CHANNELS),
        *(F.min(F.when(F.col(flag) >= 0, F.col(flag))).alias(f"min_{name}") for name, _, flag in CHANNELS),
    )
    channels = F.array(
        *(
            F.struct(F.lit(name).alias("channel"), F.col(f"max_{name}").alias("most"), F.col(f"min_{name}").alias("least"))
            for name, _, _ in CHANNELS
        )
    )
    by_state = (
        codes.join(states, c.CODIGO_CLIENTE, "left")
        .join(answers, c.CODIGO_CLIENTE, "left")
        .select(F.coalesce(c.UF, F.lit(c.NO_MATCH_TEXT)).alias(c.UF), F.inline(channels))
    )
    return by_state.groupBy(c.UF, "channel").agg(
        F.count("*").alias("n_customers"),
        F.count_if(F.col("least") == 1).alias("n_opt_in"),
        F.count_if((F.col("least") == 0) & (F.col("most") == 0)).alias("n_opt_out"),
        F.count_if((F.col("least") == 0) & (F.col("most") == 1)).alias("n_conflicting"),
        F.count_if(F.col("least").isNull()).alias("n_unknown"),
    )
