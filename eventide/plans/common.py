"""Loading and cleaning the captured feeds, shared by the named queries.

Each loader removes capture copies, parses, keeps good records and selects only the columns the
queries use. Bodies are flat records about as long as the typed rows they become, so the one shuffle
that removes copies moves about as much before parsing as after it. Coming first, it saves parsing
copies and deals the parsing out evenly, however few row groups a capture has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.session import checkpointed, load_table
from eventide.sources.topics import MESSAGE_KEY, unique_messages

ITEM_TABLE = "item_stream"
DATED_TABLE = "dated_stream"
CONFIG_TABLE = "config_stream"
ACTION_TABLE = "action_stream"
OFFSETS_TABLE = "group_offsets"
STREAM_TABLES = [ITEM_TABLE, DATED_TABLE, CONFIG_TABLE, ACTION_TABLE]

ITEM_COLUMNS = ["partition_id", "offset_no", "broker_time", "id", "name", "ts"]
DATED_COLUMNS = ["partition_id", "offset_no", "broker_time", "id", "name", "event_time", "rounded_time"]
CONFIG_COLUMNS = ["partition_id", "offset_no", "broker_time", "config_id", "config_name"]


def messages(raw: DataFrame) -> DataFrame:
    """One row per message with its body, as the parse functions take it."""
    return unique_messages(raw.select(*MESSAGE_KEY, "broker_time", "msg_value"))


def good_items(items_raw: DataFrame) -> DataFrame:
    """One row per good item-feed message: topic, partition_id, offset_no, broker_time, id, name, ts."""
    p = parse_items(messages(items_raw))
    return p.filter(F.col("good")).select("topic", *ITEM_COLUMNS)


def good_dated(dated_raw: DataFrame, clock: str = "24h") -> DataFrame:
    """One row per good hourly-feed message, with event_time and rounded_time."""
    p = parse_dated_items(messages(dated_raw), clock=clock)
    return p.filter(F.col("good")).select("topic", *DATED_COLUMNS)


def good_config(config_raw: DataFrame) -> DataFrame:
    """One row per good config-feed message: config_id and config_name as text."""
    p = parse_config(messages(config_raw))
    return p.filter(F.col("good")).select("topic", *CONFIG_COLUMNS)


def parsed_once(df: DataFrame) -> DataFrame:
    """Cut lineage after parsing for queries that read the typed records more than once.

    Two-level running aggregates and closure checks read their input in several branches;
    without this, each branch would parse the raw JSON bodies again. The narrow typed rows
    are written once to the shared checkpoint folder (``spark.checkpoint.dir``) and every
    branch reads them from there, which also survives the loss of an executor.
    """
    return checkpointed(df)


def materialized(df: DataFrame) -> DataFrame:
    """Cut lineage before a derived table (a watermark trace) that several branches read.

    Without the cut each branch recomputes the running aggregates behind it, shuffles
    included. The rows go to the shared checkpoint folder once and every branch reads them.
    """
    return checkpointed(df)


def items_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, ITEM_TABLE)


def dated_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, DATED_TABLE)


def config_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, CONFIG_TABLE)


def actions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, ACTION_TABLE)


def all_stream_tables(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The four captured topics as one DataFrame (each topic keeps its own name)."""
    frames = [load_table(spark, tables_dir, t).select(*columns) for t in STREAM_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
