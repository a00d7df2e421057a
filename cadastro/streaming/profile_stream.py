"""Keep the customer profile current as consent files arrive.

A streaming aggregation keeps, per customer code, the set of its distinct
conformed consent tuples, and in update mode emits every code named in a
micro-batch with its complete set. Each micro-batch then rebuilds the profile
rows of just those codes and stores them as the codes' new rows.

The profile store is a folder holding:

* ``customers`` and ``addresses``: the staging tables, written once when the
  store is created, partitioned by a hash bucket of the code and sorted by
  code, so that a micro-batch reads only the buckets its codes fall in;
* ``updates``: per micro-batch (``batch_id=N``), the codes it names with
  their complete consent sets, as emitted by the stream;
* ``profile``: profile rows partitioned by ``batch_id``. The initial build
  (batch -1) has every customer without consents; each micro-batch writes
  the complete new rows of the codes it names;
* ``snapshots``: compacted copies of the whole profile, each named after
  the last batch it includes (``upto=N``);
* ``settings``: the reference date, the bucket count and the buckets that
  hold staged rows, fixed for the store's life;
* ``checkpoint``: the stream's progress and its per-code consent state.

A code's current rows are those of the latest batch that wrote it, looking
at the latest snapshot (as batch ``N``) and the batches after it. A batch
costs work in proportion to its codes, not to the table or to the consent
history. Writes replace only their own ``batch_id`` partition, so a batch
replayed after a failure or restart writes the same rows again instead of
adding them twice.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cadastro import columns as c
from cadastro.functions.dates import AsOf
from cadastro.operators import cleaning as ops
from cadastro.plans.profile import profile_from_staging
from cadastro.plans.staging import clean_addresses, clean_customers
from cadastro.streaming.consent_ingest import (
    TEXT_COLUMN,
    conformed_consents,
    DEFAULT_FILES_PER_TRIGGER,
    consent_line_stream,
    stream_start_settings,
)

BATCH_ID = "batch_id"
BATCH_IN_PATH = re.compile(r"/batch_id=(-?\d+)/")
BUCKET = "bucket"
TUPLES = "tuples"
INITIAL_BATCH = -1
DEFAULT_BUCKETS = 256


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    names = ("customers", "addresses", "updates", "profile", "snapshots", "settings", "checkpoint")
    return {name: f"{root}/{name}" for name in names}


def code_bucket(code: Column, buckets: int) -> Column:
    """Hash bucket of a customer code."""
    return F.pmod(F.xxhash64(code), F.lit(buckets))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


@contextmanager
def _joined_by_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark send no table to every task because its files look small.

    Staged rows take many times their files' size in memory, and each such table
    passes through the driver.
    """
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write_bucketed(df: DataFrame, path: str, buckets: int) -> None:
    """A folder per bucket, rows sorted by code for row-group skipping. Large
    buckets are written by several tasks, small ones share a task."""
    (
        df.withColumn(BUCKET, code_bucket(F.col(c.CODIGO_CLIENTE), buckets))
        .hint("rebalance", BUCKET)
        .sortWithinPartitions(BUCKET, c.CODIGO_CLIENTE)
        .write.mode("overwrite")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def store_settings(spark: SparkSession, root: str) -> dict | None:
    """The store's fixed settings, or None when the store is not complete."""
    try:
        row = spark.read.parquet(_paths(root)["settings"]).first()
    except AnalysisException:
        return None
    return None if row is None else row.asDict()


def initialise_profile_store(
    spark: SparkSession,
    root: str,
    customers: DataFrame,
    addresses: DataFrame,
    as_of: AsOf = None,
    buckets: int = DEFAULT_BUCKETS,
) -> dict:
    """Create the store from conformed customers and addresses unless it
    exists; return its settings.

    The reference date is resolved once (today when ``as_of`` is None) and
    kept in the store, so ages do not change between batches or restarts.
    """
    settings = store_settings(spark, root)
    if settings is not None:
        return settings
    paths = _paths(root)
    if as_of is None:
        resolved = spark.range(1).select(F.current_date().alias("d")).first()["d"]
    else:
        resolved = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    _write_bucketed(clean_customers(customers), paths["customers"], buckets)
    _write_bucketed(clean_addresses(addresses), paths["addresses"], buckets)
    staged_customers = spark.read.parquet(paths["customers"])
    staged_addresses = spark.read.parquet(paths["addresses"])
    filled = {
        name: sorted(row[0] for row in table.select(BUCKET).distinct().collect())
        for name, table in (("customers", staged_customers), ("addresses", staged_addresses))
    }
    staged_customers, staged_addresses = staged_customers.drop(BUCKET), staged_addresses.drop(BUCKET)
    no_consents = spark.createDataFrame(
        [], "codigo_cliente string, flag_lgpd_call int, flag_lgpd_sms int, flag_lgpd_email int, flag_lgpd_push int"
    )
    initial = profile_from_staging(staged_customers, no_consents, staged_addresses, as_of=resolved)
    with _joined_by_shuffles(spark):
        _write_batch(initial, paths["profile"], INITIAL_BATCH)
    # The settings table is written last: its presence marks a complete store.
    settings = {
        "as_of": resolved,
        "buckets": buckets,
        "customer_buckets": filled["customers"],
        "address_buckets": filled["addresses"],
    }
    spark.createDataFrame(
        [tuple(settings.values())], "as_of date, buckets int, customer_buckets array<int>, address_buckets array<int>"
    ).write.mode("overwrite").parquet(paths["settings"])
    return settings


def consent_sets(lines: DataFrame, text_col: str = TEXT_COLUMN) -> DataFrame:
    """Per code, the set of its distinct conformed consent tuples.

    Run on a stream in update mode this keeps each set as state and emits the
    codes of every micro-batch. Sets are bounded by the few values an opt-in
    takes, and partial aggregation collapses a hot code's repeated lines
    before the shuffle.
    """
    records = ops.drop_null_keys(conformed_consents(lines, text_col))
    return records.groupBy(c.CODIGO_CLIENTE).agg(F.collect_set(F.struct(*c.FLAG_COLUMNS)).alias(TUPLES))


def _read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: list[int]) -> DataFrame:
    """Rows of the given bucket folders only; no other folder is listed."""
    if not buckets:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{BUCKET}={b}" for b in buckets])


def apply_consent_sets(
    spark: SparkSession, root: str, sets: DataFrame, batch_id: int, settings: dict, schemas: dict[str, StructType]
) -> None:
    """Rewrite the profile rows of the codes in ``sets`` (code, tuples).

    The sets are first written to the store and read back, so the batch is
    computed once and the rest of the work reads a small durable table.
    """
    paths = _paths(root)
    batch_path = f"{paths['updates']}/{BATCH_ID}={batch_id}"
    sets.write.mode("overwrite").parquet(batch_path)
    updates = spark.read.parquet(batch_path)
    named = updates.select(c.CODIGO_CLIENTE)
    bucket = code_bucket(F.col(c.CODIGO_CLIENTE), settings["buckets"])
    touched = {row[0] for row in named.select(bucket).distinct().collect()}
    if not touched:
        return

    def staged(name: str, filled: list[int]) -> DataFrame:
        table = _read_buckets(spark, paths[name], schemas[name], sorted(touched.intersection(filled)))
        return table.join(named, c.CODIGO_CLIENTE, "left_semi")

    consents = ops.encode_flags(updates.select(c.CODIGO_CLIENTE, F.inline(TUPLES)))
    rows = profile_from_staging(
        staged("customers", settings["customer_buckets"]),
        consents,
        staged("addresses", settings["address_buckets"]),
        as_of=settings["as_of"],
    )
    with _joined_by_shuffles(spark):
        _write_batch(rows, paths["profile"], batch_id)


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Batch number of the newest complete snapshot, if any."""
    try:
        marks = spark.read.parquet(f"{_paths(root)['snapshots']}/_complete")
    except AnalysisException:
        return None
    row = marks.agg(F.max("upto").alias("upto")).first()
    return None if row is None else row["upto"]


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Each code's rows from its latest batch.

    The latest batch per code comes from an aggregation with map-side
    combining; the semi join keeps the rows and lets adaptive execution split
    a hot code's partition. There is a row for every code, so these are joined
    by a shuffle and not sent to each task.
    """
    latest = rows.groupBy(c.CODIGO_CLIENTE).agg(F.max(BATCH_ID).alias(BATCH_ID)).hint("shuffle_hash")
    return rows.join(latest, [c.CODIGO_CLIENTE, BATCH_ID], "left_semi").select(*c.PROFILE_COLUMNS)


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile as it stands: each code's rows from its latest batch.

    Reads the newest snapshot, standing for its last batch, plus the batches
    written after it.
    """
    paths = _paths(root)
    rows = spark.read.parquet(paths["profile"])
    upto = _latest_snapshot(spark, root)
    if upto is not None:
        snapshot = spark.read.parquet(f"{paths['snapshots']}/upto={upto}").withColumn(BATCH_ID, F.lit(upto))
        rows = snapshot.unionByName(rows.where(F.col(BATCH_ID) > upto))
    return _latest_rows(rows)


def _newest_batch(rows: DataFrame) -> int | None:
    """Highest ``batch_id`` among the table's files, from the file listing
    alone (an aggregate over the partition column would read every file)."""
    found = [int(m.group(1)) for path in rows.inputFiles() if (m := BATCH_IN_PATH.search(path))]
    return max(found) if found else None


def compact_profile(spark: SparkSession, root: str) -> int | None:
    """Write the current profile as a snapshot; return its last batch.

    Later reads start from the snapshot instead of every batch since the
    store began. Nothing is deleted: batches a snapshot covers stay for
    audit until the operator's retention removes them. The snapshot covers
    the batches visible when it starts; on storage where a batch partition
    does not appear atomically, run it while the stream is stopped.
    """
    paths = _paths(root)
    rows = spark.read.parquet(paths["profile"])
    upto = _newest_batch(rows)
    previous = _latest_snapshot(spark, root)
    if upto is None or upto == previous:
        return upto
    bounded = rows.where(F.col(BATCH_ID) <= upto)
    if previous is not None:
        snapshot = spark.read.parquet(f"{paths['snapshots']}/upto={previous}").withColumn(BATCH_ID, F.lit(previous))
        bounded = snapshot.unionByName(bounded.where(F.col(BATCH_ID) > previous))
    _latest_rows(bounded).write.mode("overwrite").parquet(f"{paths['snapshots']}/upto={upto}")
    # The mark is written last: a snapshot without it is ignored by readers.
    spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{paths['snapshots']}/_complete")
    return upto


def start_profile_stream(
    spark: SparkSession,
    root: str,
    customers: DataFrame,
    addresses: DataFrame,
    input_dir: str,
    as_of: AsOf = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    buckets: int = DEFAULT_BUCKETS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Create the store if needed and start applying arriving consent files.

    ``customers`` and ``addresses`` are conformed tables; they are staged
    once, when the store is created. ``state_partitions`` sizes the per-code
    consent state (see :func:`~cadastro.streaming.consent_ingest.stream_start_settings`).
    """
    settings = initialise_profile_store(spark, root, customers, addresses, as_of, buckets)
    schemas = {"customers": clean_customers(customers).schema, "addresses": clean_addresses(addresses).schema}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_consent_sets(batch.sparkSession, root, batch, batch_id, settings, schemas)

    writer = (
        consent_sets(consent_line_stream(spark, input_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", _paths(root)["checkpoint"])
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_start_settings(spark, state_partitions):
        return writer.start()
