"""Distribution summaries of the item feed for choosing watermark delays and spotting skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import sketches
from eventide.plans.common import good_items, items_table, parsed_once


def lag_quantiles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of event-to-broker lag per arrival hour."""
    return sketches.lag_quantiles_per_hour(good_items(items_table(spark, tables_dir)))


def out_of_orderness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of how far records fall behind the largest earlier event time."""
    return sketches.out_of_orderness_quantiles(parsed_once(good_items(items_table(spark, tables_dir))))


def device_upload_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device name: approximate median and 99th-percentile delay from event time to broker time."""
    return sketches.upload_delay_per_name(good_items(items_table(spark, tables_dir)))


def heavy_hitter_names_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Device names that carry at least ``share`` of the named item records."""
    return sketches.heavy_hitter_names(good_items(items_table(spark, tables_dir)), share)


def approx_distinct_names_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct device names per event-time hour."""
    return sketches.approx_distinct_names_per_hour(good_items(items_table(spark, tables_dir)))
