"""Small helpers for job folders on shared storage, through Spark's own readers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder (or file) exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
