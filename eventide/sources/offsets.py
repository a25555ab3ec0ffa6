"""Consumer-group positions from a commit history, and reading a topic from them.

A commit row is ``group_id, topic, partition_id, committed_offset, commit_time, commit_meta``;
``committed_offset`` is the next offset the group will read. The latest commit (by time, then
by offset) is the resume position, even when it rewinds.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window, functions as F

from eventide.functions.text import utf8_text
from eventide.sources.topics import MESSAGE_KEY, unique_messages

POSITION_KEY = ["group_id", "topic", "partition_id"]


def latest_positions(commits: DataFrame) -> DataFrame:
    """Per group and partition: latest committed offset and time, distinct commits, and rewinds."""
    d = commits.distinct()
    w = Window.partitionBy(*POSITION_KEY).orderBy("commit_time", "committed_offset")
    d = d.withColumn("_back", F.col("committed_offset") < F.lag("committed_offset").over(w))
    latest = F.max_by(F.struct("committed_offset", "commit_time"), F.struct("commit_time", "committed_offset"))
    agg = d.groupBy(*POSITION_KEY).agg(
        latest.alias("_l"),
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.max("_back"), F.lit(False)).alias("rewound"),
    )
    return agg.select(
        *POSITION_KEY, F.col("_l.committed_offset").alias("committed_offset"), F.col("_l.commit_time").alias("commit_time"),
        "commits", "rewound",
    )


def resume_from_group(commits: DataFrame, messages: DataFrame, group: str) -> DataFrame:
    """Messages a group reads when it resumes: offsets at or after each partition's position.

    A partition the group never committed starts at its first message; a position in a gap
    starts at the next present offset; a position past the end reads nothing.
    """
    pos = latest_positions(commits.filter(F.col("group_id") == group)).select(
        "topic", "partition_id", F.col("committed_offset").alias("_pos")
    )
    d = unique_messages(messages.select(*MESSAGE_KEY, "broker_time", "msg_value"))
    j = d.join(pos, ["topic", "partition_id"], "left")
    read = j.filter(F.col("_pos").isNull() | (F.col("offset_no") >= F.col("_pos")))
    return read.select("partition_id", "offset_no", "broker_time", utf8_text("msg_value").alias("value"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: captured messages and broker time beyond the committed position."""
    pos = latest_positions(commits).select(*POSITION_KEY, F.col("committed_offset").alias("position"))
    d = unique_messages(messages.select(*MESSAGE_KEY, "broker_time"))
    j = d.join(pos, ["topic", "partition_id"], "inner")
    unread = F.col("offset_no") >= F.col("position")
    agg = j.groupBy(*POSITION_KEY, "position").agg(
        (F.max("offset_no") + 1).alias("log_end"),
        F.count(F.when(unread, F.lit(1))).alias("lag_messages"),
        F.max_by("broker_time", "offset_no").alias("_last"),
        F.min_by("broker_time", F.when(unread, F.col("offset_no"))).alias("_first_unread"),
    )
    lag_ms = F.unix_millis(F.col("_last")) - F.unix_millis(F.col("_first_unread"))
    return agg.select(
        *POSITION_KEY, "position", "log_end", "lag_messages",
        F.when(F.col("lag_messages") > 0, lag_ms).alias("lag_ms"),
    )


def starting_offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """``startingOffsets`` JSON for the topic source from (topic, partition, offset) triples."""
    out: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out, sort_keys=True)
