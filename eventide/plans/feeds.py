"""Queries that read, parse, validate and quarantine the captured feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import HOUR_MS, epoch_ms, floor_ms, from_epoch_ms
from eventide.operators import quality
from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.plans.common import (
    CONFIG_COLUMNS, CONFIG_TABLE, DATED_TABLE, ITEM_TABLE, config_table, dated_table, good_dated,
    good_items, items_table, messages,
)
from eventide.session import load_table
from eventide.sources.topics import MESSAGE_KEY, decode_topic_records as _decode, unique_messages


def decode_topic_records(spark: SparkSession, tables_dir: str, table: str = ITEM_TABLE) -> DataFrame:
    """One row per message of a captured topic with key and body as text."""
    return _decode(load_table(spark, tables_dir, table))


def parse_item_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-feed messages as typed (id, name, ts, event_time) records, with a good flag."""
    p = parse_items(messages(items_table(spark, tables_dir)))
    cols = ["partition_id", "offset_no", "broker_time", "id", "name", "ts", "event_time", "good"]
    return p.select(*cols)


def parse_dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly-feed messages as typed records with event_time and rounded_time, with a good flag."""
    p = parse_dated_items(messages(dated_table(spark, tables_dir)))
    cols = ["partition_id", "offset_no", "broker_time", "id", "name", "event_time", "rounded_time", "good"]
    return p.select(*cols)


def parse_config_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config-feed messages as (config_id, config_name) text entries, with a good flag."""
    p = parse_config(messages(config_table(spark, tables_dir)))
    cols = [*CONFIG_COLUMNS, "good"]
    return p.select(*cols)


def _bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsers = [(ITEM_TABLE, parse_items), (DATED_TABLE, parse_dated_items), (CONFIG_TABLE, parse_config)]
    out = None
    for table, parse in parsers:
        bad = parse(messages(load_table(spark, tables_dir, table))).filter(~F.col("good")).select(*MESSAGE_KEY, "broker_time", "reason", "value")
        out = bad if out is None else out.unionByName(bad)
    return out


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad record of the three JSON feeds with its body text and first broken rule."""
    return _bad_records(spark, tables_dir)


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad records per feed, arrival hour and reason, with their share of the hour's messages."""
    hour = floor_ms(epoch_ms(F.col("broker_time")), HOUR_MS)
    bad = _bad_records(spark, tables_dir).groupBy("topic", hour.alias("_h"), "reason").agg(
        F.count(F.lit(1)).alias("bad")
    )
    totals = None
    for table in (ITEM_TABLE, DATED_TABLE, CONFIG_TABLE):
        t = unique_messages(load_table(spark, tables_dir, table).select(*MESSAGE_KEY, "broker_time"))
        t = t.groupBy("topic", floor_ms(epoch_ms(F.col("broker_time")), HOUR_MS).alias("_h")).agg(
            F.count(F.lit(1)).alias("total")
        )
        totals = t if totals is None else totals.unionByName(t)
    out = bad.join(totals, ["topic", "_h"], "inner")
    return out.select(
        "topic", from_epoch_ms(F.col("_h")).alias("hour"), "reason", "bad", "total",
        (F.col("bad") / F.col("total")).cast("double").alias("share"),
    )


def guard_flagged_records(spark: SparkSession, tables_dir: str, needle: str = "55", table: str = ITEM_TABLE) -> DataFrame:
    """Messages whose body text contains ``needle``; nothing is parsed."""
    return quality.guard_flagged(load_table(spark, tables_dir, table), needle)


def future_dated_records(spark: SparkSession, tables_dir: str, slack_ms: int = 0) -> DataFrame:
    """Good item records stamped later than their arrival at the broker (producer clock skew)."""
    return quality.future_dated(good_items(items_table(spark, tables_dir)), slack_ms)


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by case, surrounding white space or Unicode form."""
    items = good_items(items_table(spark, tables_dir)).select("name")
    dated = good_dated(dated_table(spark, tables_dir)).select("name")
    return quality.spelling_variants(items.unionByName(dated))
