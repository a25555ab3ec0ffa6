"""Replacing a range of hours in an hourly-maximum results table from the captured log.

The results table is a folder of whole versions (``v=<n>``); a backfill writes version
``n + 1`` = the old rows outside the range plus the recomputed rows inside it, so readers of
version ``n`` are never disturbed and running the same backfill again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import utc_instant
from eventide.plans.windows import hourly_max_by_name
from eventide.streaming.files import path_exists

RESULT_SCHEMA = "name string, window_start timestamp, window_end timestamp, max_id long"


def _latest_version(spark: SparkSession, results_dir: str) -> int | None:
    if not path_exists(spark, results_dir):
        return None
    return spark.read.parquet(results_dir).agg(F.max("v").alias("v")).first()["v"]


def read_results(spark: SparkSession, results_dir: str) -> DataFrame:
    """The newest version of a results table (empty when none exists)."""
    v = _latest_version(spark, results_dir)
    if v is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{results_dir}/v={v}")


def write_results(df: DataFrame, results_dir: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{results_dir}/v={version}")


def backfill_range(spark: SparkSession, tables_dir: str, results_dir: str, from_hour, to_hour) -> DataFrame:
    """Recompute ``[from_hour, to_hour)`` over all good records (late ones count) and swap it in.

    Returns the recomputed rows of the range.
    """
    lo, hi = utc_instant(from_hour), utc_instant(to_hour)
    in_range = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
    fresh = hourly_max_by_name(spark, tables_dir).filter(in_range)
    v = _latest_version(spark, results_dir)
    kept = read_results(spark, results_dir).filter(~in_range)
    write_results(kept.unionByName(fresh), results_dir, 0 if v is None else v + 1)
    return read_results(spark, results_dir).filter(in_range)
