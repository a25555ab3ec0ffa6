"""Watermarks over recorded streams, reproduced exactly and computed in parallel.

A watermark is the largest event time seen so far minus a delay; it never falls. On a table
the arrival order is ``(broker_time, partition_id, offset_no)``. Three generators exist:

* periodic:   every ``period_ms`` of arrival time, the largest ``ts`` of all earlier ticks
              minus ``delay_ms`` (null until a tick has passed);
* punctuated: after every record, ``max(0, largest earlier ts - delay_ms)`` (null for the first);
* zero delay: the largest earlier rounded time, across all keys (hourly feed).

The periodic one can also follow the slowest of several partitions instead of the fastest.

A record is late when its window is already closed: ``window_start + width - 1 <= watermark``.
A record merely behind the watermark still counts while its window is open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.timefmt import HOUR_MS, epoch_ms, floor_ms, from_epoch_ms, minus
from eventide.operators.cumulative import running
from eventide.sources.topics import ARRIVAL_ORDER

# Arrival-time block width for in-block running aggregates: bounds the rows one window task sorts.
DEFAULT_BLOCK_MS = 50
# Consecutive blocks that are carried on together.
BLOCKS_TOGETHER = 4096


def _check_delay(delay_ms: int) -> None:
    if delay_ms < 0:
        raise ValueError("a watermark delay cannot be negative")


def exact_div(col: Column, n: int) -> Column:
    """Floor division of an integral column by a positive constant, exact for 64-bit values."""
    return (F.try_subtract(col, F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def arrival_block(block_ms: int = DEFAULT_BLOCK_MS, time_col: str = "broker_time") -> Column:
    return exact_div(epoch_ms(F.col(time_col)), block_ms)


def late_flag(window_start_ms: Column, width_ms: int, watermark_ms: Column) -> Column:
    return F.coalesce(F.try_add(window_start_ms, F.lit(width_ms - 1)) <= watermark_ms, F.lit(False))


def tick_maxima(items: DataFrame, period_ms: int = 600, earlier_ticks: DataFrame | None = None) -> DataFrame:
    """The largest ``ts`` in each tick of ``period_ms`` of arrival time: ``tick, _tmax``.

    ``earlier_ticks``, in the same form, summarises records that arrived before ``items``.
    """
    rows = items.select(exact_div(epoch_ms(F.col("broker_time")), period_ms).alias("tick"), F.col("ts").alias("_tmax"))
    if earlier_ticks is not None:
        rows = rows.unionByName(earlier_ticks)
    return rows.groupBy("tick").agg(F.max("_tmax").alias("_tmax"))


def periodic_trace(
    items: DataFrame,
    delay_ms: int = 2000,
    period_ms: int = 600,
    window_ms: int = 5000,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Per record: the periodic watermark in force when it arrived, its window and lateness.

    Adds ``tick``, ``watermark_before`` (epoch ms), ``window_start`` (epoch ms) and ``late``.
    The per-tick maxima form a table bounded by the time span (one row per ``period_ms``); its
    running maximum is computed in two levels and joined back.
    A caller that has that table (:func:`tick_maxima`), perhaps with earlier records, gives it as ``ticks``.
    """
    _check_delay(delay_ms)
    d = items.withColumn("tick", exact_div(epoch_ms(F.col("broker_time")), period_ms))
    if ticks is None:
        ticks = d.groupBy("tick").agg(F.max("ts").alias("_tmax"))
    before = running(ticks, "_tmax", "max", ["tick"], exact_div(F.col("tick"), 4096), "_before")
    tick_wm = before.select("tick", minus(F.col("_before"), delay_ms).alias("watermark_before"))
    out = d.join(tick_wm, "tick", "left")
    ws = floor_ms(F.col("ts"), window_ms)
    return out.withColumn("window_start", ws).withColumn(
        "late", late_flag(F.col("window_start"), window_ms, F.col("watermark_before"))
    )


def slowest_partition_trace(
    items: DataFrame, delay_ms: int = 2000, period_ms: int = 600, window_ms: int = 5000, idle_ms: int = 60_000
) -> DataFrame:
    """Per record: the periodic watermark that the slowest active partition sets, and whether it saves the record.

    A partition's own time is its largest ``ts`` of earlier ticks. It is active until ``idle_ms`` have passed
    since its last record, so that a silent partition doesn't hold the others back. The smallest own time of
    the active partitions makes the watermark, which never falls. ``saved`` marks records that are late
    when all partitions are taken as one (:func:`periodic_trace`), but not here.

    Own times are laid out per tick and partition for the ticks in which the partition is active. That table is
    bounded by the time span and the number of partitions, whatever the number of records.
    """
    partition = ["topic", "partition_id"]
    d = periodic_trace(items, delay_ms, period_ms, window_ms).withColumnRenamed("late", "_late_as_one").drop("watermark_before")
    cells = d.groupBy(*partition, "tick").agg(F.max("ts").alias("_tmax"), F.max(epoch_ms(F.col("broker_time"))).alias("_last"))
    block = exact_div(F.col("tick"), 4096)
    own = running(cells, "_tmax", "max", ["tick"], block, "_own", partition=partition, exclusive=False)
    own = running(own, "tick", "min", ["tick"], block, "_next", partition=partition, descending=True)
    until = F.least(F.col("_next"), exact_div(F.col("_last") + (idle_ms - 1), period_ms))
    active = own.withColumn("_until", until).filter(F.col("_until") > F.col("tick")).select(
        F.explode(F.sequence(F.col("tick") + 1, F.col("_until"))).alias("tick"), "_own")
    # Ticks in which no partition is active keep the level reached before.
    levels = active.unionByName(cells.select("tick", F.lit(None).cast("long").alias("_own"))).groupBy("tick").agg(F.min("_own").alias("_level"))
    reached = running(levels, "_level", "max", ["tick"], block, "_reached", exclusive=False)
    out = d.join(reached.select("tick", minus(F.col("_reached"), delay_ms).alias("watermark_before")), "tick", "left")
    late = late_flag(F.col("window_start"), window_ms, F.col("watermark_before"))
    return out.withColumn("late", late).withColumn("saved", F.col("_late_as_one") & ~F.col("late")).drop("_late_as_one")


def punctuated_trace(
    items: DataFrame, delay_ms: int = 2000, window_ms: int = 5000, block_ms: int = DEFAULT_BLOCK_MS
) -> DataFrame:
    """Per record: the per-record watermark it meets, its window and lateness.

    ``watermark_before`` is null for the first record in arrival order and otherwise
    ``max(0, largest earlier ts - delay_ms)``.
    """
    _check_delay(delay_ms)
    d = running(items, "ts", "max", ARRIVAL_ORDER, arrival_block(block_ms), "_before", coarse=BLOCKS_TOGETHER)
    wm = F.when(F.col("_before").isNotNull(), F.greatest(minus(F.col("_before"), delay_ms), F.lit(0)))
    ws = floor_ms(F.col("ts"), window_ms)
    return (
        d.withColumn("watermark_before", wm.cast("long"))
        .drop("_before")
        .withColumn("window_start", ws)
        .withColumn("late", late_flag(F.col("window_start"), window_ms, F.col("watermark_before")))
    )


def rounded_trace(dated: DataFrame, block_ms: int = DEFAULT_BLOCK_MS, carry_ms: int | None = None) -> DataFrame:
    """Per hourly-feed record: the zero-delay watermark over rounded times and lateness.

    Adds ``watermark_before`` and ``window_start`` (timestamps) and ``late``; the window is the
    hour containing ``rounded_time``. ``carry_ms`` is the largest rounded time of records that
    arrived before ``dated`` (earlier micro-batches of a stream).
    """
    d = dated.withColumn("_r", epoch_ms(F.col("rounded_time")))
    d = running(d, "_r", "max", ARRIVAL_ORDER, arrival_block(block_ms), "_before", coarse=BLOCKS_TOGETHER)
    if carry_ms is not None:
        d = d.withColumn("_before", F.greatest(F.col("_before"), F.lit(int(carry_ms)).cast("long")))
    ws = floor_ms(F.col("_r"), HOUR_MS)
    return (
        d.withColumn("watermark_before", from_epoch_ms(F.col("_before")))
        .withColumn("window_start", from_epoch_ms(ws))
        .withColumn("late", late_flag(ws, HOUR_MS, F.col("_before")))
        .drop("_r", "_before")
    )


def closed_windows(windows: DataFrame, start_ms: str, width_ms: int, max_col: str, delay_ms: int,
                   floor_zero: bool = False, partition: tuple[str, ...] = ()) -> DataFrame:
    """Add ``closed``: whether the final watermark (largest event time of all minus the delay)
    reaches ``window end - 1``.

    ``windows`` holds one row per window with ``max_col`` = its largest event time. A larger
    event time can only sit in a later window, so the final watermark relevant to a window is
    a suffix maximum over the window table, computed in two levels.
    """
    later = running(
        windows, max_col, "max", [start_ms], exact_div(F.col(start_ms), width_ms * 4096), "_later",
        partition=partition, exclusive=True, descending=True,
    )
    final = minus(F.greatest(F.col("_later"), F.col(max_col)), delay_ms)
    if floor_zero:
        final = F.greatest(final, F.lit(0))
    return later.withColumn("closed", late_flag(F.col(start_ms), width_ms, final)).drop("_later")
