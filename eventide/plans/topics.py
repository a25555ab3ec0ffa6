"""Queries over captured topics and consumer-group commits: replays, gaps, retries, skew, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import HOUR_MS
from eventide.operators import topic_health
from eventide.plans.common import ITEM_TABLE, OFFSETS_TABLE, all_stream_tables, good_items, items_table
from eventide.session import load_table
from eventide.sources import offsets, topics

# A fixed launch instant inside the captured span, used when none is given.
DEFAULT_LAUNCH = "2026-02-04 00:00:00"
DEFAULT_GROUP = "grp-sink"
MESSAGE_COLUMNS = ["topic", "partition_id", "offset_no", "broker_time", "msg_key", "msg_value"]


def replayed_message_report(spark: SparkSession, tables_dir: str, table: str = ITEM_TABLE) -> DataFrame:
    """Messages the capture holds more than once, with their number of copies."""
    return topics.replayed_messages(load_table(spark, tables_dir, table))


def start_from_latest(spark: SparkSession, tables_dir: str, launch_time: str = DEFAULT_LAUNCH,
                      table: str = ITEM_TABLE) -> DataFrame:
    """Only the messages that arrive at or after the launch instant."""
    return topics.start_from_latest(load_table(spark, tables_dir, table), launch_time)


def latest_group_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of every group on every partition."""
    return offsets.latest_positions(load_table(spark, tables_dir, OFFSETS_TABLE))


def resume_from_group_offsets(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP,
                              table: str = ITEM_TABLE) -> DataFrame:
    """Read each partition of the group's topic from its latest committed offset onwards."""
    return offsets.resume_from_group(load_table(spark, tables_dir, OFFSETS_TABLE), load_table(spark, tables_dir, table), group)


def consumer_lag_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured messages and broker time beyond each group's committed position."""
    messages = all_stream_tables(spark, tables_dir, ["topic", "partition_id", "offset_no", "broker_time"])
    return offsets.consumer_lag(load_table(spark, tables_dir, OFFSETS_TABLE), messages)


def offset_gap_report(spark: SparkSession, tables_dir: str, table: str = ITEM_TABLE) -> DataFrame:
    """Runs of missing offsets inside each captured partition."""
    return topic_health.offset_gaps(load_table(spark, tables_dir, table))


def producer_retry_duplicates(spark: SparkSession, tables_dir: str, window_ms: int = 5000, table: str = ITEM_TABLE) -> DataFrame:
    """Messages that repeat the key and body of a slightly earlier message (producer retries)."""
    return topic_health.producer_retries(load_table(spark, tables_dir, table), window_ms)


def partition_skew_report(spark: SparkSession, tables_dir: str, table: str = ITEM_TABLE) -> DataFrame:
    """Load skew across the partitions of a topic and the key dominating each."""
    return topic_health.partition_skew(load_table(spark, tables_dir, table))


def arrival_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per topic and broker-time minute, over all captured topics."""
    return topic_health.arrival_rate(all_stream_tables(spark, tables_dir, MESSAGE_COLUMNS))


def silent_devices(spark: SparkSession, tables_dir: str, min_silence_ms: int = HOUR_MS) -> DataFrame:
    """Device names that sent nothing for longer than ``min_silence_ms``, and those silent still."""
    items = items_table(spark, tables_dir)
    end = items.agg(F.unix_micros(F.max("broker_time"))).first()[0]
    return topic_health.silences(good_items(items), F.timestamp_micros(F.lit(end).cast("long")), min_silence_ms)


def topic_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON fields and value types that producers really send on each topic, to notice schema changes."""
    return topic_health.topic_fields(all_stream_tables(spark, tables_dir, MESSAGE_COLUMNS))


# Reference SQL (DuckDB dialect) for the reports above, over the captured tables as views.
REPLAYED_MESSAGES_SQL = """
SELECT topic, partition_id, offset_no, min(broker_time) AS broker_time, count(*) AS copies
FROM item_stream
GROUP BY topic, partition_id, offset_no
HAVING count(*) > 1
"""

LATEST_GROUP_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM group_offsets),
o AS (
  SELECT *,
         committed_offset < lag(committed_offset) OVER (
           PARTITION BY group_id, topic, partition_id ORDER BY commit_time, committed_offset) AS back,
         row_number() OVER (
           PARTITION BY group_id, topic, partition_id ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM d)
SELECT group_id, topic, partition_id,
       max(CASE WHEN rn = 1 THEN committed_offset END) AS committed_offset,
       max(CASE WHEN rn = 1 THEN commit_time END) AS commit_time,
       count(*) AS commits,
       coalesce(bool_or(back), false) AS rewound
FROM o
GROUP BY group_id, topic, partition_id
"""

OFFSET_GAPS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition_id, offset_no, broker_time FROM item_stream),
p AS (
  SELECT *, lag(offset_no) OVER w AS po, lag(broker_time) OVER w AS pt
  FROM m WINDOW w AS (PARTITION BY topic, partition_id ORDER BY offset_no))
SELECT topic, partition_id, po + 1 AS gap_start, offset_no - 1 AS gap_end,
       offset_no - po - 1 AS missing, pt AS before_time, broker_time AS after_time
FROM p
WHERE po < offset_no - 1
"""

PRODUCER_RETRIES_SQL = """
WITH m AS (
  SELECT DISTINCT topic, partition_id, offset_no, broker_time, msg_key, msg_value
  FROM item_stream WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL),
p AS (
  SELECT *, lag(offset_no) OVER w AS po, lag(broker_time) OVER w AS pt
  FROM m WINDOW w AS (PARTITION BY topic, partition_id, msg_key, msg_value ORDER BY offset_no))
SELECT topic, partition_id, offset_no, broker_time, po AS original_offset,
       epoch_ms(broker_time) - epoch_ms(pt) AS delay_ms
FROM p
WHERE po IS NOT NULL AND epoch_ms(broker_time) - epoch_ms(pt) <= 5000
"""

_ALL_TOPICS_SQL = """
  SELECT topic, partition_id, offset_no, broker_time, msg_value FROM item_stream
  UNION ALL SELECT topic, partition_id, offset_no, broker_time, msg_value FROM dated_stream
  UNION ALL SELECT topic, partition_id, offset_no, broker_time, msg_value FROM config_stream
  UNION ALL SELECT topic, partition_id, offset_no, broker_time, msg_value FROM action_stream
"""

ARRIVAL_RATE_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM ({_ALL_TOPICS_SQL}))
SELECT topic, to_timestamp((epoch_ms(broker_time) // 60000) * 60) AS minute,
       count(*) AS messages,
       sum(coalesce(octet_length(msg_value), 0)) AS bytes,
       count(*) FILTER (WHERE msg_value IS NULL) AS null_values,
       max(coalesce(octet_length(msg_value), 0)) AS max_value_bytes
FROM m
GROUP BY topic, epoch_ms(broker_time) // 60000
"""

CONSUMER_LAG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM group_offsets),
pos AS (
  SELECT group_id, topic, partition_id, committed_offset AS position
  FROM (SELECT *, row_number() OVER (
          PARTITION BY group_id, topic, partition_id ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM d)
  WHERE rn = 1),
m AS (SELECT DISTINCT topic, partition_id, offset_no, broker_time FROM ({_ALL_TOPICS_SQL})),
j AS (
  SELECT p.group_id, p.topic, p.partition_id, p.position, m.offset_no, m.broker_time
  FROM pos p JOIN m ON p.topic = m.topic AND p.partition_id = m.partition_id)
SELECT group_id, topic, partition_id, position,
       max(offset_no) + 1 AS log_end,
       count(*) FILTER (WHERE offset_no >= position) AS lag_messages,
       CASE WHEN count(*) FILTER (WHERE offset_no >= position) > 0 THEN
         epoch_ms(arg_max(broker_time, offset_no))
         - epoch_ms(arg_min(broker_time, offset_no) FILTER (WHERE offset_no >= position)) END AS lag_ms
FROM j
GROUP BY group_id, topic, partition_id, position
"""
