"""Window aggregates over the whole captured log, every good record counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import windows
from eventide.plans.common import dated_table, good_dated, good_items, items_table
from eventide.operators.parsing import parse_dated_items


def five_second_sums(spark: SparkSession, tables_dir: str, window_ms: int = 5000) -> DataFrame:
    """Sum of item ids per 5-second event-time window, with no lateness rule."""
    return windows.tumbling_sum(good_items(items_table(spark, tables_dir)), window_ms)


def overflowed_window_sums(spark: SparkSession, tables_dir: str, window_ms: int = 5000) -> DataFrame:
    """5-second windows whose id sum leaves the signed 32-bit range."""
    return windows.overflowed_sums(five_second_sums(spark, tables_dir, window_ms))


def hourly_max_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest id per name and rounded hour over the whole hourly feed.

    Copies of a message cannot change a maximum, so this parses and aggregates without the
    de-duplicating shuffle: one shuffle of partial maxima in all.
    """
    raw = dated_table(spark, tables_dir).select("msg_value")
    good = parse_dated_items(raw).filter(F.col("good"))
    return windows.hourly_max_by_name(good)


def hourly_name_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and event-time hour: count, min, max and sum of id, first and last ts."""
    return windows.hourly_name_stats(good_items(items_table(spark, tables_dir)))


def top_names_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest device names per event-time hour."""
    return windows.top_names_per_hour(good_items(items_table(spark, tables_dir)), k)


def good_dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return good_dated(dated_table(spark, tables_dir))
