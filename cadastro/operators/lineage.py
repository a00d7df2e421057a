"""Intermediate results on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadastro.sources.sinks import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor loses no part."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
