"""Session-level helpers: shared scratch storage and settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and quarantine files below it,
    so that every executor sees them and they survive the loss of an executor. When the
    setting is absent and Spark runs in local mode, a fresh folder is made and set; on a
    cluster an absent setting is an error, because a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="driftload-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/driftload/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read again.

    Cuts the lineage: a lost executor costs only the tasks that read the table, and steps that
    use the rows several times see the same rows.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
