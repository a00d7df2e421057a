"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, tables_dir)`` and covers the whole table it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm import personal_data as personal
from cadastro.llm import language_model, secret_scan
from cadastro.llm.decontamination import find_benchmark_passages
from cadastro.llm.licence_scan import find_licences
from cadastro.llm.mixing import mix_sources
from cadastro.llm.pivot_index import link_vectors
from cadastro.llm.repeats import remove_repeats
from cadastro.llm.repetition import rate_repetition
from cadastro.llm.simhash import hex_fingerprint, near_duplicates
from cadastro.llm.spans import count_kind, labelled
from cadastro.llm.warc import read_warc, with_revisits, write_warc
from cadastro.sources.sinks import new_folder
from cadastro.sources.tables import read_table


def _base_digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the labels of the spans that count by their form alone."""
    return F.sha2(labelled(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("personal_data")
    return personal.find_personal_data(docs).select(
        "doc_id",
        *(count_kind(found, kind).alias(f"n_{kind}") for kind in personal.BASE_KINDS),
        _base_digest(found, personal.BASE_KINDS).alias("base_sha256"),
        labelled(found).alias("spans"),
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts by kind; starts a ledger of its own."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("secrets")
    return secret_scan.scan_history(docs, new_folder(spark, "secret-ledger")).select(
        "doc_id",
        *(count_kind(found, kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        _base_digest(found, secret_scan.BASE_KINDS).alias("base_sha256"),
        labelled(found).alias("spans"),
    )


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document carries, with the best match's score."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("licences")
    return find_licences(docs).select(
        "doc_id",
        F.size(found).cast("bigint").alias("n_licences"),
        F.get(found, F.lit(0))["licence"].alias("licence"),
        F.get(found, F.lit(0))["score"].alias("score"),
        F.array_join(F.transform(found, lambda s: s["licence"]), ",").alias("licences"),
    )


def repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, symbols and repeats, and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return rate_repetition(docs, keep=["doc_id"])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).withColumn("fingerprint", hex_fingerprint(F.col("fingerprint")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


_PAGE = "urn:page:"


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written to WARC archives and read back, each payload stored once."""
    pages = read_table(spark, tables_dir, "pages")
    folder = new_folder(spark, "warc")
    records = with_revisits(pages, "page_id", "html").select(
        F.concat(F.lit(_PAGE), F.coalesce(F.col("page_id").cast("string"), F.lit("unnamed"))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.col("html").alias("payload"),
        "payload_sha1",
        F.concat(F.lit(_PAGE), F.col("first_key").cast("string")).alias("refers_to"),
    )
    write_warc(records, folder)
    columns = ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    return read_warc(spark, folder, columns).select(
        F.replace("record_id", F.lit(_PAGE)).try_cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.replace("refers_to", F.lit(_PAGE)).cast("bigint").alias("refers_to"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability under a model of four fifths of them, and under word counts alone."""
    every = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 1
    model = language_model.train(every.where(~held_out), new_folder(spark, "language-model"))
    return language_model.score(every, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, with_text=False).drop("kept")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's near duplicates: how many, their group, and the one of each group to keep."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
