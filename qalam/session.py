"""Where jobs keep their intermediate tables, models and stream checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. Each process takes
its own run folder below it, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, never-used folder path under the shared folder."""
    return f"{shared_dir(spark)}/qalam-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder and read from there.

    For a result that several later steps read: it is computed a single time,
    and a lost executor costs no more than reading it again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
