"""Late data: what the windowed jobs keep, drop and emit, and when.

All functions take a watermark trace (see :mod:`eventide.operators.watermarks`) with one row
per record and return report tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.timefmt import HOUR_MS, MINUTE_MS, epoch_ms, floor_ms, from_epoch_ms, minus, result_line, wrap_int32
from eventide.operators.cumulative import running
from eventide.operators.watermarks import closed_windows, exact_div
from eventide.sources.topics import arrival


def late_item_records(trace: DataFrame) -> DataFrame:
    """The records a windowed sum drops as late, with how far behind the watermark they were."""
    late = trace.filter(F.col("late"))
    return late.select(
        "partition_id", "offset_no", "broker_time", "id", "name", "ts", "window_start", "watermark_before",
        (F.try_subtract("watermark_before", "ts")).alias("behind_ms"),
    )


def closed_window_sums(trace: DataFrame, window_ms: int, delay_ms: int, floor_zero: bool = False) -> DataFrame:
    """Sums per window of kept records, for windows the final watermark closes.

    Returns ``window_start, window_end, sum_id, printed_sum, first_name, first_ts``; first
    name and ts belong to the earliest kept record in arrival order.
    """
    kept = ~F.col("late")
    per = trace.groupBy("window_start").agg(
        F.max("ts").alias("_mx"),
        F.count(F.when(kept, F.lit(1))).alias("_kept"),
        F.sum(F.when(kept, F.col("id").cast("long"))).alias("sum_id"),
        F.min_by(F.struct("name", "ts"), F.when(kept, arrival())).alias("_first"),
    )
    closed = closed_windows(per, "window_start", window_ms, "_mx", delay_ms, floor_zero)
    out = closed.filter(F.col("closed") & (F.col("_kept") > 0))
    return out.select(
        from_epoch_ms(F.col("window_start")).alias("window_start"),
        from_epoch_ms(F.try_add(F.col("window_start"), F.lit(window_ms))).alias("window_end"),
        "sum_id",
        wrap_int32(F.col("sum_id")).alias("printed_sum"),
        F.col("_first.name").alias("first_name"),
        F.col("_first.ts").alias("first_ts"),
    )


def retry_sum_impact(trace: DataFrame, retries: DataFrame, window_ms: int = 5000, delay_ms: int = 2000) -> DataFrame:
    """Emitted windows whose sums include producer retries, and how much the retries add.

    A retried message has its own offset, so the windowed sum counts its id a second time.
    ``retries`` names the repeated messages by ``partition_id, offset_no``; only retries the
    window kept (not dropped as late) add to the sum. Both joins are on keys, so neither side
    is collected or broadcast without a size check.
    """
    kept = trace.filter(~F.col("late")).select("partition_id", "offset_no", "window_start", "id")
    hit = kept.join(retries.select("partition_id", "offset_no"), ["partition_id", "offset_no"], "left_semi")
    per = hit.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("retries"), F.sum(F.col("id").cast("long")).alias("retry_sum")
    ).select(from_epoch_ms(F.col("window_start")).alias("window_start"), "retries", "retry_sum")
    sums = closed_window_sums(trace, window_ms, delay_ms).select("window_start", "window_end", "sum_id")
    out = sums.join(per, "window_start")
    return out.select(
        "window_start", "window_end", "sum_id", "retries", "retry_sum",
        (F.col("sum_id") - F.col("retry_sum")).alias("sum_without_retries"),
    )


def late_data_report(trace: DataFrame, window_ms: int = 5000, delay_ms: int = 2000) -> DataFrame:
    """Per window: kept and late counts and sums, and whether the final watermark closed it."""
    late = F.col("late")
    per = trace.groupBy("window_start").agg(
        F.max("ts").alias("_mx"),
        F.count(F.when(~late, F.lit(1))).alias("kept"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.coalesce(F.sum(F.when(~late, F.col("id").cast("long"))), F.lit(0)).alias("kept_sum"),
        F.coalesce(F.sum(F.when(late, F.col("id").cast("long"))), F.lit(0)).alias("late_sum"),
    )
    closed = closed_windows(per, "window_start", window_ms, "_mx", delay_ms)
    return closed.select(
        from_epoch_ms(F.col("window_start")).alias("window_start"),
        from_epoch_ms(F.try_add(F.col("window_start"), F.lit(window_ms))).alias("window_end"),
        "kept", "late", "kept_sum", "late_sum", "closed",
    )


def late_rate_per_hour(trace: DataFrame, behind_ms: Column | None = None) -> DataFrame:
    """Share of records dropped as late per arrival hour and partition.

    ``behind_ms`` is how far a late record's event time lies behind the watermark it met; by
    default that of a periodic or punctuated trace (``watermark_before - ts``, both in ms).
    """
    hour = floor_ms(epoch_ms(F.col("broker_time")), HOUR_MS)
    late = F.col("late")
    if behind_ms is None:
        behind_ms = F.try_subtract("watermark_before", "ts")
    agg = trace.groupBy(hour.alias("_h"), "partition_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(F.when(late, behind_ms)).alias("max_behind_ms"),
    )
    return agg.select(
        from_epoch_ms(F.col("_h")).alias("hour"), "partition_id", "records", "late",
        (F.col("late") / F.col("records")).cast("double").alias("late_share"), "max_behind_ms",
    )


def late_share_by_name(trace: DataFrame, job: str) -> DataFrame:
    """Per device name: records a windowed job saw, how many it dropped as late, and the share.

    A grouped count aggregates partially in every task, so a name on a third of all rows adds
    one partial row per task. A null name is its own group.
    """
    agg = trace.groupBy("name").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("late"), F.lit(1))).alias("late")
    )
    return agg.select(
        F.lit(job).alias("job"), "name", "records", "late",
        (F.col("late") / F.col("records")).cast("double").alias("late_share"),
    )


def window_emit_times(trace: DataFrame, window_ms: int = 5000, delay_ms: int = 2000, period_ms: int = 600) -> DataFrame:
    """When each emitted window leaves the periodic-watermark job, on broker time.

    A window ``[s, e)`` is emitted at the start of the first tick whose watermark reaches
    ``e - 1``. With ``P(t)`` the largest ts up to and including tick ``t``, that is tick
    ``t* + 1`` for the first tick ``t*`` with ``P(t*) - delay >= e - 1``. Each tick closes all
    window ends up to ``floor(P(t) - delay + 1)``; the first tick that closes at least ``e`` is
    a suffix minimum over those ends, computed in two levels.
    """
    sums = closed_window_sums(trace, window_ms, delay_ms).select(epoch_ms(F.col("window_end")).alias("_e"))
    ticks = trace.groupBy("tick").agg(F.max("ts").alias("_tmax"))
    upto = running(ticks, "_tmax", "max", ["tick"], exact_div(F.col("tick"), 4096), "_p", exclusive=False)
    ends = upto.select(floor_ms(minus(F.col("_p"), delay_ms - 1), window_ms).alias("_e"), "tick")
    first = ends.groupBy("_e").agg(F.min("tick").alias("_first"))
    both = first.select("_e", "_first", F.lit(1).alias("_kind")).unionByName(
        sums.select("_e", F.lit(None).cast("long").alias("_first"), F.lit(0).alias("_kind"))
    )
    found = running(
        both, "_first", "min", ["_e", "_kind"], exact_div(F.col("_e"), window_ms * 4096), "_tick",
        exclusive=False, descending=True,
    ).filter(F.col("_kind") == 0)
    emit = (F.col("_tick") + 1) * F.lit(period_ms)
    return found.select(
        from_epoch_ms(F.try_subtract(F.col("_e"), F.lit(window_ms))).alias("window_start"),
        from_epoch_ms(F.col("_e")).alias("window_end"),
        from_epoch_ms(emit).alias("emit_time"),
        (emit - F.col("_e")).alias("emit_delay_ms"),
    )


def watermark_progress_per_minute(items: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """Periodic watermark at the end of each arrival minute, empty minutes included."""
    m = floor_ms(epoch_ms(F.col("broker_time")), MINUTE_MS)
    per = items.groupBy(m.alias("_m")).agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_mx"))
    grid = per.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi")).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(MINUTE_MS))).alias("_m")
    )
    g = grid.join(per, "_m", "left")
    g = running(g, "_mx", "max", ["_m"], exact_div(F.col("_m"), MINUTE_MS * 1440), "_p", exclusive=False)
    wm = F.col("_p") - F.lit(delay_ms)
    return g.select(
        from_epoch_ms(F.col("_m")).alias("minute"),
        F.coalesce(F.col("_n"), F.lit(0)).alias("records"),
        wm.alias("watermark"),
        (F.col("_m") + F.lit(MINUTE_MS) - wm).alias("skew_ms"),
    )


def hourly_windows(trace: DataFrame) -> DataFrame:
    """Per (name, hour window) of a rounded trace: kept, late and overall maxima, and emission.

    A window is emitted when it holds a kept record and the largest rounded time of all
    reaches ``window end - 1 ms``.
    """
    late = F.col("late")
    per = trace.groupBy("name", "window_start").agg(
        F.count(F.when(late, F.lit(1))).alias("late_records"),
        F.max(F.when(~late, F.col("id"))).cast("long").alias("kept_max"),
        F.max("id").cast("long").alias("all_max"),
    )
    hours = trace.groupBy(epoch_ms(F.col("window_start")).alias("_h")).agg(
        F.max(epoch_ms(F.col("rounded_time"))).alias("_mx")
    )
    closed = closed_windows(hours, "_h", HOUR_MS, "_mx", 0).select(
        from_epoch_ms(F.col("_h")).alias("window_start"), "closed"
    )
    out = per.join(closed, "window_start", "left")
    return out.withColumn("emitted", F.col("closed") & F.col("kept_max").isNotNull()).drop("closed")


def hourly_job_results(trace: DataFrame, clock: str = "24h") -> DataFrame:
    """The hourly job's emitted rows: ``name, window_start, window_end, max_id, line``."""
    w = hourly_windows(trace).filter(F.col("emitted"))
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return w.select(
        "name", "window_start", end.alias("window_end"), F.col("kept_max").alias("max_id"),
        result_line(end, F.col("kept_max"), clock).alias("line"),
    )


def hourly_late_impact(trace: DataFrame) -> DataFrame:
    """Per (name, hour) with late records: whether the dropped records would raise the maximum."""
    w = hourly_windows(trace).filter(F.col("late_records") > 0)
    raised = F.col("kept_max").isNull() | (F.col("all_max") > F.col("kept_max"))
    return w.select("name", "window_start", "late_records", "kept_max", "all_max", raised.alias("raised"), "emitted")
