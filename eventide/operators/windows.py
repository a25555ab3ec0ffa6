"""Tumbling-window aggregates over typed records.

Windows are epoch-aligned ``[k*w, k*w + w)`` on epoch milliseconds, so they do not depend on the
session time zone. Aggregates are plain ``groupBy`` + ``agg``: Spark aggregates partially
before the shuffle, so a hot key or window costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.functions.timefmt import HOUR_MS, epoch_ms, floor_ms, from_epoch_ms, wrap_int32
from eventide.sources.topics import arrival


def tumbling_sum(items: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Sum of ``id`` per window of ``ts`` over all keys (one row per record on input).

    Returns ``window_start, window_end, records, sum_id`` (exact, BIGINT), ``printed_sum``
    (wrapped to 32 bits, as a 32-bit running sum prints) and the ``first_name`` and ``first_ts``
    of the window's earliest record in arrival order.
    """
    w = items.withColumn("_w", floor_ms(F.col("ts"), window_ms))
    agg = w.groupBy("_w").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("id").cast("long")).alias("sum_id"),
        F.min_by(F.struct("name", "ts"), arrival()).alias("_first"),
    )
    return agg.select(
        from_epoch_ms(F.col("_w")).alias("window_start"),
        from_epoch_ms(F.try_add(F.col("_w"), F.lit(window_ms))).alias("window_end"),
        "records",
        "sum_id",
        wrap_int32(F.col("sum_id")).alias("printed_sum"),
        F.col("_first.name").alias("first_name"),
        F.col("_first.ts").alias("first_ts"),
    )


def overflowed_sums(sums: DataFrame) -> DataFrame:
    """Windows whose exact sum lies outside the signed 32-bit range, with the printed error."""
    out = sums.filter((F.col("sum_id") < -2147483648) | (F.col("sum_id") > 2147483647))
    return out.select(
        "window_start", "records", "sum_id", "printed_sum",
        (F.col("sum_id") - F.col("printed_sum")).alias("error"),
    )


def hourly_max_by_name(dated: DataFrame, time_col: str = "rounded_time") -> DataFrame:
    """Largest ``id`` per ``name`` and hour window ``[h, h+1h)`` containing ``time_col``.

    ``max`` is idempotent, so copies of a message need not be removed first. A null name is
    its own group.
    """
    h = floor_ms(epoch_ms(F.col(time_col)), HOUR_MS)
    agg = dated.groupBy("name", h.alias("_h")).agg(F.max("id").cast("long").alias("max_id"))
    return agg.select(
        "name",
        from_epoch_ms(F.col("_h")).alias("window_start"),
        from_epoch_ms(F.col("_h") + HOUR_MS).alias("window_end"),
        "max_id",
    )


def hourly_name_stats(items: DataFrame) -> DataFrame:
    """Per name and event-time hour: records, min/max/sum of id, first and last ts."""
    h = floor_ms(F.col("ts"), HOUR_MS)
    agg = items.groupBy("name", h.alias("_h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(F.col("id").cast("long")).alias("sum_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return agg.select(
        "name", from_epoch_ms(F.col("_h")).alias("hour"), "records", "min_id", "max_id", "sum_id", "first_ts", "last_ts"
    )


def top_names_per_hour(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most records per event-time hour (ties by name, code point order).

    Counting happens before ranking, so the ranking window sees one row per (hour, name).
    """
    h = floor_ms(F.col("ts"), HOUR_MS)
    counts = (
        items.filter(F.col("name").isNotNull())
        .groupBy(h.alias("_h"), "name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    rank = F.row_number().over(Window.partitionBy("_h").orderBy(F.col("records").desc(), F.col("name").asc()))
    ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select(from_epoch_ms(F.col("_h")).alias("hour"), "name", "records", F.col("rank").cast("int"))
