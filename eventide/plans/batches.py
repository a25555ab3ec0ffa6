"""Batch numbering, manifests and the partial batches left at close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import batching
from eventide.plans.common import ITEM_TABLE
from eventide.session import load_table

BATCH_COLUMNS = ["shard", "batch_no", "pos", "partition_id", "offset_no", "value"]


def _batches(spark: SparkSession, tables_dir: str, size: int, shards: int, table: str, with_text: bool = False) -> DataFrame:
    return batching.count_batches(load_table(spark, tables_dir, table), size, shards, with_text)


def count_batches(spark: SparkSession, tables_dir: str, size: int = 10, shards: int = 1, table: str = ITEM_TABLE) -> DataFrame:
    """Every message numbered into consecutive batches of ``size`` per shard, in arrival order."""
    return _batches(spark, tables_dir, size, shards, table, with_text=True).select(*BATCH_COLUMNS)


def final_partial_batches(spark: SparkSession, tables_dir: str, size: int = 10, shards: int = 1,
                          table: str = ITEM_TABLE) -> DataFrame:
    """The partial batch each shard still holds at shutdown."""
    return batching.final_partial_batches(_batches(spark, tables_dir, size, shards, table), size)


def batch_manifest(spark: SparkSession, tables_dir: str, size: int = 10, shards: int = 1, table: str = ITEM_TABLE) -> DataFrame:
    """One audit line per delivered batch."""
    return batching.batch_manifest(_batches(spark, tables_dir, size, shards, table), size)


# Reference SQL (DuckDB dialect) for the default batch size 10 and one shard.
_NUMBERED_SQL = """
WITH m AS (SELECT DISTINCT topic, partition_id, offset_no, broker_time, msg_value FROM item_stream),
n AS (
  SELECT *, 0 AS shard,
         row_number() OVER (ORDER BY broker_time, partition_id, offset_no) - 1 AS n
  FROM m)
"""

BATCH_MANIFEST_SQL = _NUMBERED_SQL + """
SELECT CAST(shard AS INTEGER) AS shard, n // 10 AS batch_no, CAST(count(*) AS INTEGER) AS size,
       count(*) = 10 AS complete, min(broker_time) AS first_time, max(broker_time) AS last_time,
       sum(coalesce(octet_length(msg_value), 0)) AS bytes
FROM n
GROUP BY shard, n // 10
"""

FINAL_PARTIAL_BATCHES_SQL = _NUMBERED_SQL + """
, last AS (SELECT shard, max(n) // 10 AS batch_no FROM n GROUP BY shard)
SELECT CAST(n.shard AS INTEGER) AS shard, last.batch_no, CAST(count(*) AS INTEGER) AS size,
       arg_min(partition_id, n) AS first_partition, arg_min(offset_no, n) AS first_offset,
       arg_max(partition_id, n) AS last_partition, arg_max(offset_no, n) AS last_offset
FROM n JOIN last ON n.shard = last.shard AND n.n // 10 = last.batch_no
GROUP BY n.shard, last.batch_no
HAVING count(*) < 10
"""
