"""Streams that use Spark's own event-time watermark instead of the reproduced rules.

These trade row-for-row agreement with the exact rules for the engine's built-in state
management: Spark closes a window when its watermark reaches the window end (not end - 1),
and drops stragglers one micro-batch later than a per-record watermark would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import utf8_text
from eventide.operators import config as cfg
from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.plans.common import CONFIG_COLUMNS
from eventide.sources.topics import MESSAGE_KEY, unique_messages
from eventide.streaming.tables import EpochTable, SnapshotState


def native_window_sums(messages: DataFrame, delay: str = "2 seconds", window: str = "5 seconds", observed: str | None = None) -> DataFrame:
    """Streaming 5-second sums with the engine watermark, for ``outputMode("append")``.

    Capture copies are dropped within the watermark (they share event time and position). With a
    name in ``observed``, the stream's progress reports good and bad records under it.
    """
    parsed = parse_items(messages.select(*MESSAGE_KEY, "broker_time", "msg_value"))
    if observed:
        parsed = parsed.observe(observed, F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    good = parsed.filter(F.col("good")).select(*MESSAGE_KEY, "id", "event_time").withWatermark("event_time", delay)
    good = good.dropDuplicatesWithinWatermark(MESSAGE_KEY)
    agg = good.groupBy(F.window("event_time", window)).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("id").cast("long")).alias("sum_id")
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records", "sum_id"
    )


def batch_metrics(query: StreamingQuery, observed: str) -> DataFrame:
    """One row per micro-batch that a query over ``native_window_sums`` has reported lately.

    Returns batch_id, started, input_rows, good, bad, copies (dropped as such), late (dropped by the
    watermark, in the removal of copies or in the sums), windows_open and watermark. Spark keeps the latest
    ``spark.sql.streaming.numRecentProgressUpdates`` reports.
    """
    rows = []
    for p in query.recentProgress:
        seen, states = p.observedMetrics.get(observed), p.stateOperators
        copies = sum(int(s.customMetrics.get("numDroppedDuplicateRows", 0)) for s in states)
        sums = [s.numRowsTotal for s in states if s.operatorName == "stateStoreSave"]
        rows.append((p.batchId, p.timestamp, p.numInputRows, seen.good if seen else 0, seen.bad if seen else 0, copies,
                     sum(s.numRowsDroppedByWatermark for s in states), sum(sums), p.eventTime.get("watermark")))
    found = SparkSession.active().createDataFrame(rows, "batch_id long, started string, input_rows long, good long, bad long, copies long, late long, windows_open long, watermark string")
    return found.withColumn("started", F.to_timestamp("started")).withColumn("watermark", F.to_timestamp("watermark"))


def native_hourly_max(messages: DataFrame) -> DataFrame:
    """Streaming hourly maxima over rounded times with a zero-delay engine watermark.

    Use with ``outputMode("update")``: a window is re-emitted whenever its maximum changes.
    """
    good = parse_dated_items(messages.select("msg_value")).filter(F.col("good"))
    good = good.select("name", "id", "rounded_time").withWatermark("rounded_time", "0 seconds")
    agg = good.groupBy("name", F.window("rounded_time", "1 hour")).agg(F.max("id").cast("long").alias("max_id"))
    return agg.select("name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "max_id")


class LiveConfigJoin:
    """Each user action joined with the config entries held when its micro-batch runs.

    Input is one stream with both feeds tagged by ``feed``. Entries persist across
    micro-batches; an action sees the entries held before its micro-batch plus those of its own
    micro-batch that arrived before it, as one map column.
    """

    def __init__(self, work_dir: str):
        from eventide.streaming.jobs import ConfigBroadcastJob

        self.work_dir = work_dir.rstrip("/")
        self.entries = SnapshotState(f"{self.work_dir}/state/entries", ConfigBroadcastJob.ENTRIES)
        self.output = EpochTable(f"{self.work_dir}/output")

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        msgs = batch.select("feed", *MESSAGE_KEY, "broker_time", "msg_value")
        parsed = parse_config(msgs.filter(F.col("feed") == "config").drop("feed"))
        good = unique_messages(parsed.filter(F.col("good")).select("topic", *CONFIG_COLUMNS))
        previous = self.entries.previous(spark, epoch)
        fresh = cfg.first_wins(good).join(previous.select("config_id"), "config_id", "left_anti")
        entries = previous.unionByName(fresh.select(*previous.columns)).persist()
        actions = unique_messages(msgs.filter(F.col("feed") == "action").drop("feed")).select(
            *MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("action_value")
        )
        out = cfg.events_with_config_map(actions, entries)
        self.output.write(out.select(
            "partition_id", "offset_no", F.col("broker_time").alias("action_time"), "action_value", "config", "entries",
        ), epoch)
        self.entries.write(entries, epoch)
        entries.unpersist()

    def results(self, spark: SparkSession) -> DataFrame:
        out = self.output.read(spark)
        if out is None:
            return spark.createDataFrame([], "partition_id long, offset_no long, action_time timestamp, action_value string, config map<string,string>, entries int, batch_id long")
        return out.withColumnRenamed("epoch", "batch_id")
