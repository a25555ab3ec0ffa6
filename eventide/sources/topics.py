"""Topic sources: captured topic tables, live topic streams and start positions.

A topic table holds one row per delivered message in the layout of a topic consumer:
``topic, partition_id, offset_no, broker_time, time_type, msg_key, msg_value`` with key and
value as raw bytes. A captured table may hold the same message more than once (overlapping
captures); a message is identified by ``(topic, partition_id, offset_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions.text import utf8_text
from eventide.functions.timefmt import utc_instant

TOPIC_SCHEMA = (
    "topic STRING, partition_id BIGINT, offset_no BIGINT, broker_time TIMESTAMP, "
    "time_type INT, msg_key BINARY, msg_value BINARY"
)
MESSAGE_KEY = ["topic", "partition_id", "offset_no"]
# Arrival order within one topic; across topics add "topic" after broker_time.
ARRIVAL_ORDER = ["broker_time", "partition_id", "offset_no"]
ARRIVAL_ORDER_ACROSS_TOPICS = ["broker_time", "topic", "partition_id", "offset_no"]


def arrival(prefix: str = "") -> Column:
    """The arrival-order key of a message within one topic, as a comparable struct."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ARRIVAL_ORDER])


def read_topic_files_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captured topic files as a stream: every new file in ``folder`` is a new set of messages.

    What matches ``file_glob`` may be a file or, as Spark writes tables, a folder of files.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a path without a pattern for a folder; the braces make a single name a pattern too.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def topic_source_options(bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for Spark's topic source (``format("kafka")``).

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` (skip the backlog) or a JSON map of
    per-partition offsets, for example from :func:`eventide.sources.offsets.starting_offsets_json`.
    A restarted query resumes from its checkpoint, not from these options, and fails if messages
    that it has not read yet have aged out of the topic.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "includeHeaders": "false",
    }


def from_topic_source_columns(df: DataFrame) -> DataFrame:
    """Rename the topic source's columns (key, value, partition, offset, timestamp, timestampType)."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").alias("time_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """A live topic as a stream in the captured-table layout (needs the topic connector jar)."""
    opts = topic_source_options(bootstrap_servers, topics, starting_offsets)
    return from_topic_source_columns(spark.readStream.format("kafka").options(**opts).load())


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per message: copies with equal (topic, partition_id, offset_no) count once.

    Capture copies are identical rows, and columns derived from them (parsed fields, decoded
    text) are identical too, so ``distinct`` over the selected columns keeps exactly one row per
    message. It plans as a hash aggregate on grouping keys alone, where keeping "any one" row
    per key (``dropDuplicates``) would need a sort-based aggregate for string and binary
    columns. Select only the columns a job needs first, so the shuffle moves as little as
    possible.
    """
    return df.distinct()


def decode_topic_records(df: DataFrame) -> DataFrame:
    """One row per message with key and body as UTF-8 text; nothing trimmed or parsed."""
    cols = unique_messages(df.select(*MESSAGE_KEY, "broker_time", "msg_key", "msg_value"))
    return cols.select(
        *MESSAGE_KEY, "broker_time", utf8_text("msg_key").alias("key"), utf8_text("msg_value").alias("value")
    )


def start_from_latest(df: DataFrame, launch_time) -> DataFrame:
    """Messages that arrive at or after ``launch_time``, as a reader started at the latest position.

    Broker time never falls along the offsets of one partition, so this equals starting each
    partition just after its last message before the launch.
    """
    t = utc_instant(launch_time)
    read = unique_messages(
        df.filter(F.col("broker_time") >= t).select(*MESSAGE_KEY, "broker_time", "msg_value")
    )
    return read.select("partition_id", "offset_no", "broker_time", utf8_text("msg_value").alias("value"))


def replayed_messages(df: DataFrame) -> DataFrame:
    """Messages stored more than once, with their number of copies, before de-duplication."""
    return (
        df.groupBy(*MESSAGE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("broker_time").alias("broker_time"))
        .filter(F.col("copies") > 1)
        .select(*MESSAGE_KEY, "broker_time", "copies")
    )
