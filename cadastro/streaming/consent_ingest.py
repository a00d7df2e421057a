"""Continuous ingest of consent JSON Lines files into the consent staging table.

Each new file's lines are parsed, conformed, deduplicated against every
record seen so far, filtered and coded exactly like the batch staging table,
and appended to a Parquet table.

Deduplication is a streaming aggregation per conformed tuple that keeps the
first and last micro-batch time the tuple was seen; a tuple is new in a batch
exactly when both are that batch's time. Unlike a streaming distinct, the
aggregation combines repeated lines map-side, so copies of one line, however
many, never pile up in one task. Each batch writes its new rows into its own
``batch_id`` partition of the output, replacing it on replay, and the file
source keeps its progress in the checkpoint folder: a restart neither loses
nor repeats rows. This relies on micro-batch times increasing, as they do
while the driver's clock does.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastro import columns as c
from cadastro.operators import cleaning as ops
from cadastro.operators.conform import conform
from cadastro.sources.consent_lines import consent_records

TEXT_COLUMN = "value"
# Upper bound on the files one micro-batch takes, so that a backlog (after an
# outage, or at the first start) is worked off in bounded batches.
DEFAULT_FILES_PER_TRIGGER = 1000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def consent_line_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the consent files appearing under ``input_dir`` (any depth)."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(input_dir)


def conformed_consents(lines: DataFrame, text_col: str = TEXT_COLUMN) -> DataFrame:
    """Consent records of a line stream (or batch), call and push crossed as
    the source delivers them."""
    return conform(consent_records(lines, text_col), c.CROSSED_CONSENT_MAPPING)


FIRST_SEEN = "first_seen"
LAST_SEEN = "last_seen"
BATCH_ID = "batch_id"


def consent_tuple_sightings(lines: DataFrame, text_col: str = TEXT_COLUMN) -> DataFrame:
    """Per distinct conformed consent tuple with a code: the first and last
    micro-batch time it was seen (on a stream, the batch's own time).

    Dropping code-less rows before deduplicating gives the same rows as the
    batch order (deduplicate, then drop) and keeps them out of the state.
    """
    records = ops.drop_null_keys(conformed_consents(lines, text_col))
    stamped = records.withColumn("seen", F.current_timestamp())
    return stamped.groupBy(*records.columns).agg(F.min("seen").alias(FIRST_SEEN), F.max("seen").alias(LAST_SEEN))


def new_consent_rows(sightings: DataFrame) -> DataFrame:
    """Staging rows of the tuples first seen in this micro-batch."""
    fresh = sightings.where(F.col(FIRST_SEEN) == F.col(LAST_SEEN)).drop(FIRST_SEEN, LAST_SEEN)
    return ops.encode_flags(fresh)


def read_consent_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The staging table the ingest stream writes, without its batch column."""
    return spark.read.parquet(output_dir).drop(BATCH_ID)


def start_consent_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start appending cleaned consent rows of new files to ``output_dir``.

    The state holds every distinct consent tuple seen; see
    :func:`stream_start_settings` for its store and ``state_partitions``.
    Read the output with :func:`read_consent_table`.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (
            new_consent_rows(batch)
            .write.mode("overwrite")
            .parquet(f"{output_dir.rstrip('/')}/{BATCH_ID}={batch_id}")
        )

    sightings = consent_tuple_sightings(consent_line_stream(spark, input_dir, max_files_per_trigger))
    writer = (
        sightings.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_start_settings(spark, state_partitions):
        return writer.start()


@contextmanager
def stream_start_settings(spark: SparkSession, state_partitions: int | None = None):
    """Settings for stream queries started inside the block, restored after.

    The RocksDB state store replaces the in-memory default, because the
    state outgrows executor memory at scale. ``state_partitions`` sets how
    many partitions the state is split into (otherwise the session's shuffle
    partitions); each partition opens its own store in every micro-batch, so
    size it to the state, not to the largest batch job. Both choices are
    recorded in the checkpoint at the first start and kept across restarts.
    """
    changes = {}
    current = spark.conf.get(STATE_PROVIDER_SETTING, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        changes[STATE_PROVIDER_SETTING] = ROCKSDB_PROVIDER
    if state_partitions:
        changes[SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
    saved = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
