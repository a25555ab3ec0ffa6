"""Numbering messages into consecutive fixed-size batches per shard, in arrival order.

Message ``n`` of a shard (0, 1, 2, ... in ``(broker_time, partition_id, offset_no)`` order)
goes to ``batch_no = n div B`` at ``pos = n mod B``; every batch but a shard's last is full.
``n`` is a running count computed in two levels (see :mod:`eventide.operators.cumulative`),
so even a single shard is numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.text import byte_length, utf8_text
from eventide.operators.cumulative import running
from eventide.operators.watermarks import BLOCKS_TOGETHER, DEFAULT_BLOCK_MS, arrival_block
from eventide.sources.topics import ARRIVAL_ORDER, MESSAGE_KEY, arrival, unique_messages


def shard_of(partition_col: str, shards: int):
    return F.pmod(F.col(partition_col), F.lit(shards)).cast("int")


def number_batches(messages: DataFrame, size: int = 10, shards: int = 1, start: DataFrame | None = None,
                   block_ms: int = DEFAULT_BLOCK_MS, copies: bool = False) -> DataFrame:
    """Add ``shard, n, batch_no, pos`` to text messages (``partition_id, offset_no, broker_time``).

    ``start`` optionally gives each shard's first number (``shard, start_n``), for numbering that
    continues from earlier deliveries. With ``copies``, equal rows count once; as they arrived at the
    same time, the shuffle that numbers the messages also brings them together.
    """
    if size < 1 or shards < 1:
        raise ValueError("batch size and shard count must be positive")
    d = messages.withColumn("shard", shard_of("partition_id", shards))
    d = d.withColumn("_arrived", arrival_block(block_ms))
    if copies:
        d = unique_messages(d.repartition("shard", "_arrived"))
    d = running(d, F.lit(1), "sum", ARRIVAL_ORDER, F.col("_arrived"), "n", partition=["shard"], coarse=BLOCKS_TOGETHER).drop("_arrived")
    if start is not None:
        d = d.join(start, "shard", "left").withColumn("n", F.col("n") + F.coalesce(F.col("start_n"), F.lit(0))).drop("start_n")
    return d.withColumn("batch_no", (F.col("n") / F.lit(size)).cast("long")).withColumn(
        "pos", F.pmod(F.col("n"), F.lit(size)).cast("int")
    )


def count_batches(messages: DataFrame, size: int = 10, shards: int = 1, with_text: bool = True) -> DataFrame:
    """Every message of a captured topic numbered into batches (no guard, nothing parsed).

    Returns ``shard, batch_no, pos, partition_id, offset_no, broker_time``, and the body as
    ``value``, or without ``with_text`` only its length as ``bytes``, which spares reports from
    moving the bodies.
    """
    body = utf8_text("msg_value").alias("value") if with_text else byte_length("msg_value").alias("bytes")
    return number_batches(messages.select(*MESSAGE_KEY, "broker_time", body), size, shards, copies=True).drop("topic")


def batch_manifest(batches: DataFrame, size: int = 10) -> DataFrame:
    """One row per delivered batch: size, completeness, first and last broker time, bytes."""
    agg = batches.groupBy("shard", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
        F.sum("bytes").cast("long").alias("bytes"),
    )
    return agg.select(
        "shard", "batch_no", "size", (F.col("size") == size).alias("complete"), "first_time", "last_time", "bytes"
    )


def final_partial_batches(batches: DataFrame, size: int = 10) -> DataFrame:
    """Per shard whose count is not a multiple of ``size``: the partial batch written at close."""
    per = batches.groupBy("shard", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.min_by(F.struct("partition_id", "offset_no"), arrival()).alias("_first"),
        F.max_by(F.struct("partition_id", "offset_no"), arrival()).alias("_last"),
    )
    last = per.groupBy("shard").agg(F.max_by(F.struct("batch_no", "size", "_first", "_last"), F.col("batch_no")).alias("_b"))
    out = last.filter(F.col("_b.size") < size)
    return out.select(
        "shard", F.col("_b.batch_no").alias("batch_no"), F.col("_b.size").alias("size"),
        F.col("_b._first.partition_id").alias("first_partition"), F.col("_b._first.offset_no").alias("first_offset"),
        F.col("_b._last.partition_id").alias("last_partition"), F.col("_b._last.offset_no").alias("last_offset"),
    )
