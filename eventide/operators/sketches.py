"""Approximate and exact summaries for sizing watermarks and spotting skewed keys.

Quantiles use Spark's mergeable ``percentile_approx`` sketches and distinct counts its
HyperLogLog++ (``approx_count_distinct``); both aggregate partially before the shuffle, so
the cost per group does not grow with the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventide.functions.timefmt import HOUR_MS, epoch_ms, floor_ms, from_epoch_ms
from eventide.operators.cumulative import running
from eventide.operators.watermarks import BLOCKS_TOGETHER, DEFAULT_BLOCK_MS, arrival_block
from eventide.sources.topics import ARRIVAL_ORDER


def lag_quantiles_per_hour(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival hour: how far event time lags broker time (p50, p90, p99 approximate)."""
    lag = F.try_subtract(epoch_ms(F.col("broker_time")), F.col("ts"))
    hour = floor_ms(epoch_ms(F.col("broker_time")), HOUR_MS)
    agg = items.groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max(lag).alias("max_lag"),
    )
    return agg.select(
        from_epoch_ms(F.col("_h")).alias("hour"), "records",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_lag",
    )


def upload_delay_per_name(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device name: how far its event times run behind broker time (p50, p99 approximate).

    A device that uploads in bulk long after recording shows a large median delay; such
    devices are the ones whose records a short watermark drops. A null name is its own group,
    and a name on a third of all rows still adds only one partial sketch per task.
    """
    delay = F.try_subtract(epoch_ms(F.col("broker_time")), F.col("ts"))
    agg = items.groupBy("name").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(delay, [0.5, 0.99], accuracy).alias("_q"),
        F.max(delay).alias("max_delay_ms"),
    )
    return agg.select(
        "name", "records", F.col("_q")[0].alias("p50_delay_ms"), F.col("_q")[1].alias("p99_delay_ms"), "max_delay_ms",
    )


def out_of_orderness_quantiles(items: DataFrame, accuracy: int = 100_000, block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Per arrival hour: how far records fall behind the largest earlier event time."""
    d = running(items, "ts", "max", ARRIVAL_ORDER, arrival_block(block_ms), "_before", coarse=BLOCKS_TOGETHER)
    behind = F.coalesce(F.greatest(F.try_subtract("_before", "ts"), F.lit(0)), F.lit(0))
    hour = floor_ms(epoch_ms(F.col("broker_time")), HOUR_MS)
    agg = d.withColumn("_behind", behind).groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_behind", [0.5, 0.99, 0.999], accuracy).alias("_q"),
        F.max("_behind").alias("max_behind"),
    )
    return agg.select(
        from_epoch_ms(F.col("_h")).alias("hour"), "records",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), F.col("_q")[2].alias("p999"), "max_behind",
    )


def heavy_hitter_names(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Names carrying at least ``share`` of the named records.

    Counts are exact: a grouped count aggregates partially in every task, so even a name on a
    third of all rows adds one partial row per task. The total per topic is joined by key.
    """
    named = items.filter(F.col("name").isNotNull())
    counts = named.groupBy("topic", "name").agg(F.count(F.lit(1)).alias("est_records"))
    totals = counts.groupBy("topic").agg(F.sum("est_records").alias("_n"))
    j = counts.join(totals, "topic").filter(F.col("est_records") >= F.lit(share) * F.col("_n"))
    return j.select("name", "est_records", (F.col("est_records") / F.col("_n")).cast("double").alias("est_share"))


def approx_distinct_names_per_hour(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event-time hour: exact record count and an estimate of distinct non-null names."""
    hour = floor_ms(F.col("ts"), HOUR_MS)
    agg = items.groupBy(hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("name", rsd).alias("distinct_names"),
    )
    return agg.select(from_epoch_ms(F.col("_h")).alias("hour"), "records", "distinct_names")
