"""Session-level helpers: shared working folders and table loading."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).

    Jobs that materialise intermediate tables, sinks or stream checkpoints put them below this
    folder, which on a cluster must be visible to every executor. Only a session that runs in one
    local process may leave it unset; it then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        base = tempfile.mkdtemp(prefix="eventide-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared folder, so that lost executors don't repeat it.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` the files go when ``df`` is no longer used.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/eventide/{purpose}-{uuid.uuid4().hex}"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
