"""The four streaming jobs, with exact watermark rules across micro-batches.

Each job is a ``foreachBatch`` function over a stream of topic messages. Inside a micro-batch
the work is ordinary parallel DataFrame code (the same operators as the table forms); between
micro-batches a small state snapshot carries what the next batch needs: the largest event
time so far, open windows, config entries, per-shard counters and pending rows. When each
micro-batch holds messages that arrived after those of the previous one (as a topic source
delivers them), results equal the table forms row for row.

Writes are idempotent per batch id (see :mod:`eventide.streaming.tables`), so a replayed
micro-batch after a failure or restart neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from eventide.functions.text import utf8_text
from eventide.functions.timefmt import HOUR_MS, epoch_ms, from_epoch_ms, minus, result_line, utc_instant, wrap_int32
from eventide.operators import batching, config as cfg, watermarks
from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.operators.quality import apply_guard
from eventide.plans.common import CONFIG_COLUMNS, DATED_COLUMNS, ITEM_COLUMNS
from eventide.sources.topics import MESSAGE_KEY, unique_messages
from eventide.streaming.tables import EpochTable, ReceivedOffsets, SnapshotState

QUARANTINE_COLUMNS = [*MESSAGE_KEY, "broker_time", "reason", "value"]


def run(stream: DataFrame, process, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``process(batch_df, batch_id)`` over ``stream`` with a checkpoint.

    ``trigger`` defaults to ``{"availableNow": True}`` (process what is there, then stop);
    a long-running job passes ``{"processingTime": "5 seconds"}``.
    """
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def scalar(df: DataFrame, col: str):
    row = df.first()
    return None if row is None else row[col]


def bad_records(parsed: DataFrame) -> DataFrame:
    return unique_messages(parsed.filter(~F.col("good")).select(*QUARANTINE_COLUMNS))


class HourlyMaxJob:
    """Hourly maximum per name over rounded times, zero-delay watermark, late records dropped.

    Output rows: ``name, window_start, window_end, max_id, line``, appended once per window
    when the watermark closes it. Windows that no later record has closed wait in state, where
    :meth:`unclosed` shows them. Bad records go to a quarantine table with body and reason.
    """

    WATERMARK = StructType([StructField("wm", LongType())])
    OPEN = StructType([
        StructField("name", StringType()), StructField("window_start", TimestampType()),
        StructField("kept_max", LongType()), StructField("records", LongType()),
    ])

    def __init__(self, work_dir: str, clock: str = "24h"):
        self.work_dir = work_dir.rstrip("/")
        self.clock = clock
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.output = EpochTable(f"{self.work_dir}/output")
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")
        self.wm_state = SnapshotState(f"{self.work_dir}/state/watermark", self.WATERMARK)
        self.open_state = SnapshotState(f"{self.work_dir}/state/open", self.OPEN)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_value"), epoch)
        parsed = parse_dated_items(fresh, clock=self.clock).persist()
        self.quarantine.write(parsed.filter("NOT good").select(*QUARANTINE_COLUMNS), epoch)
        good = parsed.filter(F.col("good")).select("topic", *DATED_COLUMNS)
        carry = scalar(self.wm_state.previous(spark, epoch), "wm")
        trace = watermarks.rounded_trace(good, carry_ms=carry)
        kept = trace.filter(~F.col("late")).groupBy("name", "window_start").agg(
            F.max("id").cast("long").alias("kept_max"), F.count("*").alias("records")
        )
        merged = self.open_state.previous(spark, epoch).unionByName(kept).groupBy("name", "window_start").agg(
            F.max("kept_max").alias("kept_max"), F.sum("records").alias("records")
        ).persist()
        batch_max = scalar(good.agg(F.max(epoch_ms(F.col("rounded_time"))).alias("m")), "m")
        wm = max([v for v in (carry, batch_max) if v is not None], default=None)
        closed = F.lit(False) if wm is None else epoch_ms(F.col("window_start")) + F.lit(HOUR_MS - 1) <= F.lit(wm)
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        emitted = merged.filter(closed).select(
            "name", "window_start", end.alias("window_end"), F.col("kept_max").alias("max_id"),
            result_line(end, F.col("kept_max"), self.clock).alias("line"),
        )
        self.output.write(emitted, epoch)
        self.open_state.write(merged.filter(~closed), epoch)
        self.wm_state.write(spark.createDataFrame([(wm,)], self.WATERMARK), epoch)
        for d in (merged, parsed, fresh):
            d.unpersist()

    def unclosed(self, spark: SparkSession) -> DataFrame:
        """Windows that the job still holds: name, window_start, window_end, max_id and records. Nothing changes by reading."""
        return self.open_state.latest(spark).select(
            "name", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), F.col("kept_max").alias("max_id"), "records")

    def results(self, spark: SparkSession) -> DataFrame:
        out = self.output.read(spark)
        cols = ["name", "window_start", "window_end", "max_id", "line"]
        if out is None:
            return spark.createDataFrame([], "name string, window_start timestamp, window_end timestamp, max_id long, line string")
        return out.select(*cols)


class OutOfOrderSumJob:
    """5-second sums over all keys under a 2 s periodic (600 ms) watermark, late records dropped.

    Messages that arrived before ``launch_time`` are skipped (start from the latest position).
    Copies of a message count once, also if they come in a later micro-batch. Every raw body is
    echoed to a raw table; bad records are quarantined. Each window is appended once, when the
    watermark reaches its end - 1. A tick of the watermark counts once a later tick has begun, so it
    does not matter where a micro-batch ends; :meth:`results` adds the windows that the last tick
    closes when the job ends.
    """

    TICKS = StructType([StructField("tick", LongType()), StructField("_tmax", LongType())])
    OPEN = StructType([
        StructField("window_start", LongType()), StructField("kept", LongType()), StructField("sum_id", LongType()),
        StructField("first", StructType([
            StructField("broker_time", TimestampType()), StructField("partition_id", LongType()),
            StructField("offset_no", LongType()), StructField("name", StringType()), StructField("ts", LongType()),
        ])),
    ])

    def __init__(self, work_dir: str, launch_time=None, delay_ms: int = 2000, period_ms: int = 600, window_ms: int = 5000):
        if delay_ms < 0:
            raise ValueError("a watermark delay cannot be negative")
        self.work_dir = work_dir.rstrip("/")
        self.launch_time = launch_time
        self.delay_ms, self.period_ms, self.window_ms = delay_ms, period_ms, window_ms
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.raw = EpochTable(f"{self.work_dir}/raw")
        self.output = EpochTable(f"{self.work_dir}/output")
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")
        self.tick_state = SnapshotState(f"{self.work_dir}/state/ticks", self.TICKS)
        self.open_state = SnapshotState(f"{self.work_dir}/state/open", self.OPEN)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        msgs = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_value"), epoch)
        self.raw.write(msgs.select(*MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("value")), epoch)
        if self.launch_time is not None:
            parsed = parse_items(msgs.filter(F.col("broker_time") >= utc_instant(self.launch_time))).persist()
        else:
            parsed = parse_items(msgs).persist()
        self.quarantine.write(bad_records(parsed), epoch)
        good = parsed.filter(F.col("good")).select("topic", *ITEM_COLUMNS)
        ticks = watermarks.tick_maxima(good, self.period_ms, self.tick_state.previous(spark, epoch)).persist()
        trace = watermarks.periodic_trace(good, self.delay_ms, self.period_ms, self.window_ms, ticks=ticks)
        kept = ~F.col("late")
        first = F.struct("broker_time", "partition_id", "offset_no", "name", "ts")
        per = trace.filter(kept).groupBy("window_start").agg(
            F.count(F.lit(1)).alias("kept"), F.sum(F.col("id").cast("long")).alias("sum_id"), F.min(first).alias("first")
        )
        merged = self.open_state.previous(spark, epoch).unionByName(per).groupBy("window_start").agg(
            F.sum("kept").alias("kept"), F.sum("sum_id").alias("sum_id"), F.min("first").alias("first")
        ).persist()
        last_ticks = compact_ticks(ticks).persist()
        over = scalar(last_ticks.filter(F.col("tick") == -1).agg(F.max("_tmax").alias("m")), "m")
        self.emit(self._sums(merged.filter(self._closed(over))), over, epoch)
        self.open_state.write(merged.filter(~self._closed(over)), epoch)
        self.tick_state.write(last_ticks, epoch)
        for d in (last_ticks, merged, ticks, parsed, msgs):
            d.unpersist()

    def emit(self, sums: DataFrame, largest: int | None, epoch: int) -> None:
        """Write the sums of the windows that records up to ``largest`` have closed."""
        self.output.write(sums, epoch)

    def _closed(self, largest: int | None) -> Column:
        """Whether the watermark after records up to ``largest`` closes a window."""
        return watermarks.late_flag(F.col("window_start"), self.window_ms, minus(F.lit(largest).cast("long"), self.delay_ms))

    def _sums(self, windows: DataFrame) -> DataFrame:
        return windows.select(
            from_epoch_ms(F.col("window_start")).alias("window_start"),
            from_epoch_ms(F.try_add("window_start", F.lit(self.window_ms))).alias("window_end"),
            "sum_id", wrap_int32(F.col("sum_id")).alias("printed_sum"),
            F.col("first.name").alias("first_name"), F.col("first.ts").alias("first_ts"),
        )

    def results(self, spark: SparkSession, at_close: bool = True) -> DataFrame:
        """Sums of closed windows; without ``at_close`` only those that a running job has emitted."""
        largest = scalar(self.tick_state.latest(spark).agg(F.max("_tmax").alias("m")), "m")
        rest = self._sums(self.open_state.latest(spark).filter(self._closed(largest) if at_close else F.lit(False)))
        out = self.output.read(spark)
        return rest if out is None else out.select(*rest.columns).unionByName(rest)


def compact_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the last tick as it is and fold every earlier tick into one row (tick -1).

    Later micro-batches only need the largest ts before their own ticks, plus the last tick's
    maximum in case that tick continues. ``ticks`` has one row for each tick.
    """
    last = scalar(ticks.agg(F.max("tick").alias("t")), "t")
    if last is None:
        return ticks
    folded = ticks.withColumn("tick", F.when(F.col("tick") == F.lit(last), F.col("tick")).otherwise(F.lit(-1).cast("long")))
    return folded.groupBy("tick").agg(F.max("_tmax").alias("_tmax"))


class ConfigBroadcastJob:
    """Config entries (first wins) made visible to every user action that arrives after them.

    The input is one stream holding both feeds, tagged by ``feed`` (``"config"`` or
    ``"action"``). Config bodies are echoed to a raw table and bad ones quarantined; entries
    persist across micro-batches and restarts; each action is appended once per visible entry
    (or once with null config columns when it sees none). Actions are never parsed.
    """

    ENTRIES = StructType([
        StructField("config_id", StringType()), StructField("config_name", StringType()),
        StructField("first_offset", LongType()), StructField("first_time", TimestampType()),
        StructField("first_partition", LongType()), StructField("topic", StringType()),
        StructField("ignored", LongType()),
    ])

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.raw = EpochTable(f"{self.work_dir}/config_raw")
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")
        self.output = EpochTable(f"{self.work_dir}/output")
        self.entries = SnapshotState(f"{self.work_dir}/state/entries", self.ENTRIES)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        msgs = batch.select("feed", *MESSAGE_KEY, "broker_time", "msg_value").persist()
        conf = msgs.filter(F.col("feed") == "config").drop("feed")
        self.raw.write(unique_messages(conf).select(*MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("value")), epoch)
        parsed = parse_config(conf).persist()
        self.quarantine.write(bad_records(parsed), epoch)
        good = unique_messages(parsed.filter(F.col("good")).select("topic", *CONFIG_COLUMNS))
        previous = self.entries.previous(spark, epoch)
        fresh = cfg.first_wins(good).join(previous.select("config_id"), "config_id", "left_anti")
        entries = previous.unionByName(fresh.select(*self.ENTRIES.fieldNames())).persist()
        actions = unique_messages(msgs.filter(F.col("feed") == "action").drop("feed")).select(
            *MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("action_value")
        )
        pairs = cfg.events_with_config_pairs(actions, entries).select(
            "partition_id", "offset_no", F.col("broker_time").alias("action_time"), "action_value",
            "config_id", "config_name",
        )
        self.output.write(pairs, epoch)
        self.entries.write(entries, epoch)
        for d in (entries, parsed, msgs):
            d.unpersist()

    def results(self, spark: SparkSession) -> DataFrame:
        out = self.output.read(spark)
        cols = ["partition_id", "offset_no", "action_time", "action_value", "config_id", "config_name"]
        if out is None:
            return spark.createDataFrame([], "partition_id long, offset_no long, action_time timestamp, action_value string, config_id string, config_name string")
        return out.select(*cols)


class BatchedSinkJob:
    """Deliver messages to a sink in batches of exactly ``size`` per shard, in arrival order.

    A guard looks for ``needle`` in the bodies before the sink and quarantines those messages, or
    fails the run with ``on_match="fail"``. Copies of a message, also of one that an earlier
    micro-batch delivered, are left out. Numbering continues across
    micro-batches from per-shard counters; rows of an unfinished batch wait in state (and so
    survive a restart) until their batch fills, or until :meth:`close` flushes them. The sink is
    keyed by ``(shard, batch_no, pos)``: a replayed or re-flushed batch overwrites itself.
    """

    COUNTS = StructType([StructField("shard", IntegerType()), StructField("next_n", LongType())])
    PENDING = StructType([
        StructField("shard", IntegerType()), StructField("n", LongType()), StructField("partition_id", LongType()),
        StructField("offset_no", LongType()), StructField("broker_time", TimestampType()), StructField("value", StringType()),
    ])
    SINK_COLUMNS = ["shard", "batch_no", "pos", "partition_id", "offset_no", "value"]
    SINK_KEY = ["shard", "batch_no", "pos"]

    def __init__(self, work_dir: str, size: int = 10, shards: int = 1, needle: str | None = "55",
                 on_match: str = "quarantine"):
        if size < 1 or shards < 1:
            raise ValueError("batch size and shard count must be positive")
        self.work_dir = work_dir.rstrip("/")
        self.size, self.shards, self.needle, self.on_match = size, shards, needle, on_match
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.sink = EpochTable(f"{self.work_dir}/sink")
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")
        self.counts = SnapshotState(f"{self.work_dir}/state/counts", self.COUNTS)
        self.pending = SnapshotState(f"{self.work_dir}/state/pending", self.PENDING)

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_value"), epoch)
        msgs = fresh.select(*MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("value"))
        if self.needle is not None:
            msgs, flagged = apply_guard(msgs, self.needle, self.on_match)
            self.quarantine.write(flagged.withColumn("reason", F.lit("guard")), epoch)
        start = self.counts.previous(spark, epoch).select("shard", F.col("next_n").alias("start_n"))
        numbered = batching.number_batches(msgs.drop("topic"), self.size, self.shards, start=start)
        rows = numbered.select(*self.PENDING.fieldNames()).unionByName(self.pending.previous(spark, epoch)).persist()
        counts = rows.groupBy("shard").agg((F.max("n") + 1).alias("next_n")).unionByName(
            self.counts.previous(spark, epoch)
        ).groupBy("shard").agg(F.max("next_n").alias("next_n")).persist()
        full_upto = counts.select("shard", (F.col("next_n") / F.lit(self.size)).cast("long").alias("_full"))
        j = rows.withColumn("batch_no", (F.col("n") / F.lit(self.size)).cast("long")).join(F.broadcast(full_upto), "shard")
        ready = F.col("batch_no") < F.col("_full")
        delivered = j.filter(ready).withColumn("pos", F.pmod(F.col("n"), F.lit(self.size)).cast("int"))
        self.deliver(delivered.select(*self.SINK_COLUMNS), epoch)
        self.pending.write(j.filter(~ready).select(*self.PENDING.fieldNames()), epoch)
        self.counts.write(counts, epoch)
        for d in (counts, rows, fresh):
            d.unpersist()

    def deliver(self, rows: DataFrame, epoch: int, closing: bool = False) -> None:
        """Write messages of whole batches, or when ``closing`` those of the last partial ones."""
        self.sink.write(rows, -1 - epoch if closing else epoch)

    def close(self, spark: SparkSession) -> None:
        """Flush the last partial batch of every shard to the sink (state is kept)."""
        last_epoch = self.pending.last_epoch(spark)
        if last_epoch is None:  # no micro-batch has run
            return
        out = self.pending.latest(spark).withColumn("batch_no", (F.col("n") / F.lit(self.size)).cast("long")).withColumn(
            "pos", F.pmod(F.col("n"), F.lit(self.size)).cast("int")
        )
        self.deliver(out.select(*self.SINK_COLUMNS), last_epoch, closing=True)

    def results(self, spark: SparkSession) -> DataFrame:
        cur = self.sink.current(spark, self.SINK_KEY)
        if cur is None:
            return spark.createDataFrame([], "shard int, batch_no long, pos int, partition_id long, offset_no long, value string")
        return cur.select(*self.SINK_COLUMNS)
