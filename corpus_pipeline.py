"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps;
``run`` writes each result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastro.llm.decontamination import find_benchmark_passages
from cadastro.llm.mixing import mix_sources
from cadastro.llm.personal_data import mask_personal_data
from cadastro.llm.repetition import rate_repetition
from cadastro.llm.simhash import near_duplicates
from cadastro.sources.sinks import new_folder
from cadastro.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; empty, very short and repetitive ones go."""
    return rate_repetition(docs).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    A row that repeats another's id and text goes as well; one without an id stays. Rows
    are told apart by id and text, so that an id used twice costs no other text.
    """
    marked = docs.withColumn("_text", F.xxhash64("text"))
    groups = near_duplicates(marked, keep=("_text",)).where("doc_id is not null")
    rows = groups.groupBy("doc_id", "_text").agg(F.first("component_id").alias("kept_id"), F.count("*").alias("n"))
    spare, repeated = rows.where("doc_id <> kept_id"), rows.where("doc_id = kept_id and n > 1")
    kept = marked.join(spare, ["doc_id", "_text"], "left_anti")
    once = kept.join(repeated, ["doc_id", "_text"], "left_anti")
    # Only the few repeated rows are brought together, not all texts.
    again = kept.join(repeated, ["doc_id", "_text"], "left_semi").dropDuplicates(["doc_id", "_text"])
    return once.unionByName(again).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``, their words in it, repeats counted."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the folder's ``documents``.

    Results between stages go to new folders under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
