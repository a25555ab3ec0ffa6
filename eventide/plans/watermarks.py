"""Watermark traces, late-data reports and the table forms of the two windowed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import epoch_ms, utc_instant
from eventide.operators import lateness, topic_health, watermarks
from eventide.plans.common import dated_table, good_dated, good_items, items_table, materialized, parsed_once

TRACE_COLUMNS = ["partition_id", "offset_no", "broker_time", "ts", "watermark_before", "window_start", "late"]


def _items_after(spark: SparkSession, tables_dir: str, launch_time=None) -> DataFrame:
    raw = items_table(spark, tables_dir)
    if launch_time is not None:
        raw = raw.filter(F.col("broker_time") >= utc_instant(launch_time))
    return parsed_once(good_items(raw))


def periodic_trace(spark: SparkSession, tables_dir: str, delay_ms: int = 2000, period_ms: int = 600,
                   window_ms: int = 5000, launch_time=None) -> DataFrame:
    return watermarks.periodic_trace(_items_after(spark, tables_dir, launch_time), delay_ms, period_ms, window_ms)


def periodic_watermark_trace(spark: SparkSession, tables_dir: str, delay_ms: int = 2000, period_ms: int = 600,
                             window_ms: int = 5000) -> DataFrame:
    """Per item record: the periodic watermark in force at arrival, its window and lateness."""
    return periodic_trace(spark, tables_dir, delay_ms, period_ms, window_ms).select(*TRACE_COLUMNS)


def partition_watermark_trace(spark: SparkSession, tables_dir: str, delay_ms: int = 2000, period_ms: int = 600,
                              window_ms: int = 5000, idle_ms: int = 60_000) -> DataFrame:
    """Per item record: the watermark when the slowest active partition sets it, and whether that saves the record."""
    t = watermarks.slowest_partition_trace(_items_after(spark, tables_dir), delay_ms, period_ms, window_ms, idle_ms)
    return t.select("partition_id", "offset_no", "watermark_before", "window_start", "late", "saved")


def punctuated_watermark_trace(spark: SparkSession, tables_dir: str, delay_ms: int = 2000, window_ms: int = 5000) -> DataFrame:
    """Per item record: the per-record watermark it meets, its window and lateness."""
    t = watermarks.punctuated_trace(parsed_once(good_items(items_table(spark, tables_dir))), delay_ms, window_ms)
    return t.select(*TRACE_COLUMNS)


def rounded_trace(spark: SparkSession, tables_dir: str, clock: str = "24h") -> DataFrame:
    return watermarks.rounded_trace(parsed_once(good_dated(dated_table(spark, tables_dir), clock)))


def rounded_watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly-feed record: the zero-delay watermark over rounded times and lateness."""
    return rounded_trace(spark, tables_dir).select(
        "partition_id", "offset_no", "broker_time", "name", "rounded_time", "watermark_before", "window_start", "late"
    )


def late_item_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the out-of-order sum drops as late, with how far behind they were."""
    return lateness.late_item_records(periodic_trace(spark, tables_dir))


def late_dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the hourly job drops because their rounded hour had already closed."""
    t = rounded_trace(spark, tables_dir).filter(F.col("late"))
    return t.select("partition_id", "offset_no", "broker_time", "name", "id", "event_time", "rounded_time", "watermark_before")


def late_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second window: what the out-of-order job kept and lost to lateness."""
    return lateness.late_data_report(periodic_trace(spark, tables_dir))


def late_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of item records dropped as late per arrival hour and partition."""
    return lateness.late_rate_per_hour(periodic_trace(spark, tables_dir))


def late_dated_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of hourly-feed records the zero-delay watermark drops, per arrival hour and partition.

    ``max_behind_ms`` is how far the latest late record's rounded time lay behind the watermark.
    """
    behind = epoch_ms(F.col("watermark_before")) - epoch_ms(F.col("rounded_time"))
    return lateness.late_rate_per_hour(rounded_trace(spark, tables_dir), behind)


def late_records_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device name and windowed job: records seen, dropped as late, and the late share.

    ``job`` is ``five_second_sum`` (item feed, periodic watermark) or ``hourly_max`` (hourly
    feed, zero-delay watermark over rounded times).
    """
    sums = lateness.late_share_by_name(periodic_trace(spark, tables_dir), "five_second_sum")
    hourly = lateness.late_share_by_name(rounded_trace(spark, tables_dir), "hourly_max")
    return sums.unionByName(hourly)


def watermark_progress_per_minute(spark: SparkSession, tables_dir: str, delay_ms: int = 2000) -> DataFrame:
    """The periodic watermark at the end of each arrival minute, against arrival time."""
    return lateness.watermark_progress_per_minute(parsed_once(good_items(items_table(spark, tables_dir))), delay_ms)


def window_emit_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the out-of-order job emits each window, on broker time."""
    return lateness.window_emit_times(materialized(periodic_trace(spark, tables_dir)))


def out_of_order_sums(spark: SparkSession, tables_dir: str, launch_time=None, delay_ms: int = 2000,
                      period_ms: int = 600, window_ms: int = 5000) -> DataFrame:
    """Closed 5-second sums under the periodic watermark, late records dropped (table form)."""
    t = periodic_trace(spark, tables_dir, delay_ms, period_ms, window_ms, launch_time)
    return lateness.closed_window_sums(t, window_ms, delay_ms)


def retry_window_sum_impact(spark: SparkSession, tables_dir: str, retry_window_ms: int = 5000) -> DataFrame:
    """Closed 5-second sums that count producer retries twice, with the amount the retries add."""
    retries = topic_health.producer_retries(items_table(spark, tables_dir), retry_window_ms)
    return lateness.retry_sum_impact(materialized(periodic_trace(spark, tables_dir)), retries)


def five_second_sums_punctuated(spark: SparkSession, tables_dir: str, delay_ms: int = 2000, window_ms: int = 5000) -> DataFrame:
    """Closed 5-second sums under the per-record watermark, late records dropped."""
    t = watermarks.punctuated_trace(parsed_once(good_items(items_table(spark, tables_dir))), delay_ms, window_ms)
    return lateness.closed_window_sums(t, window_ms, delay_ms, floor_zero=True)


def hourly_max_results(spark: SparkSession, tables_dir: str, clock: str = "24h") -> DataFrame:
    """The hourly job's emitted windows with their printed lines (table form)."""
    return lateness.hourly_job_results(materialized(rounded_trace(spark, tables_dir, clock)), clock)


def hourly_result_lines_12h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly job's result lines as a 12-hour pattern without AM/PM reads and prints them."""
    return hourly_max_results(spark, tables_dir, clock="12h")


def hourly_max_late_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and hour: whether records dropped as late would have raised the maximum."""
    return lateness.hourly_late_impact(materialized(rounded_trace(spark, tables_dir)))
