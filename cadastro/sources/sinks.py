"""Writing results and picking shared scratch locations."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with unpartitioned Parquet.

    Spark's overwrite commit removes earlier contents; a failed run leaves no
    success marker and a rerun writes one complete result again.
    """
    df.write.mode("overwrite").parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Work that must survive the loss of an executor writes there. A local
    session without the setting (tests, a laptop) gets a fresh local folder,
    registered as its checkpoint folder; on a cluster the setting is required,
    because a machine-local folder is not visible to the other machines.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="cadastro-scratch-")
    log.warning("%s is unset; using local folder %s for this local session", CHECKPOINT_SETTING, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
