"""Queries over the config feed and the user actions it configures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.text import utf8_text
from eventide.operators import config as cfg
from eventide.plans.common import actions_table, config_table, good_config
from eventide.sources.topics import MESSAGE_KEY, unique_messages

# A fixed instant inside the captured span, used when no instant is given.
DEFAULT_AS_OF = "2026-02-03 00:00:00"


def config_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broadcast side of the config job: each key keeps the first setting ever seen."""
    return cfg.first_wins(good_config(config_table(spark, tables_dir))).select(
        "config_id", "config_name", "first_offset", "first_time", "ignored"
    )


def config_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dynamic-update variant: each key keeps its latest setting."""
    return cfg.last_wins(good_config(config_table(spark, tables_dir)))


def ignored_config_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config records that first-wins ignores, with the setting that stays."""
    return cfg.ignored_updates(good_config(config_table(spark, tables_dir)))


def config_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config ids that differ only by surrounding spaces or leading zeros, with what each kept."""
    return cfg.key_variants(good_config(config_table(spark, tables_dir)))


def config_as_of_time(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """The first-wins snapshot an event would see at instant ``at``."""
    return cfg.as_of(good_config(config_table(spark, tables_dir)), at)


def actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user action: position, broker time and body text, never parsed."""
    raw = actions_table(spark, tables_dir).select(*MESSAGE_KEY, "broker_time", "msg_value")
    return unique_messages(raw).select(*MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("action_value"))


def config_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cfg.first_wins(good_config(config_table(spark, tables_dir)))


def events_with_visible_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user action once, unchanged, with the map of config entries visible at its arrival."""
    out = cfg.events_with_config_map(actions(spark, tables_dir), config_entries(spark, tables_dir))
    return out.select(
        "partition_id", "offset_no", out["broker_time"].alias("action_time"), "action_value", "config", "entries"
    )


def config_broadcast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per action and visible config entry (table form of the config job)."""
    out = cfg.events_with_config_pairs(actions(spark, tables_dir), config_entries(spark, tables_dir))
    return out.select(
        "partition_id", "offset_no", out["broker_time"].alias("action_time"), "action_value", "config_id", "config_name"
    )
