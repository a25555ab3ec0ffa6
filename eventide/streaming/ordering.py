"""Releasing out-of-order records in event-time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventide.functions.timefmt import minus
from eventide.operators.cumulative import running
from eventide.operators.parsing import parse_items
from eventide.operators.watermarks import BLOCKS_TOGETHER, DEFAULT_BLOCK_MS, periodic_trace, tick_maxima
from eventide.plans.common import ITEM_COLUMNS
from eventide.sources.topics import ARRIVAL_ORDER, MESSAGE_KEY
from eventide.streaming.jobs import OutOfOrderSumJob, bad_records, compact_ticks, scalar
from eventide.streaming.tables import EpochTable, ReceivedOffsets, SnapshotState

HELD = "partition_id long, offset_no long, broker_time timestamp, id int, name string, ts long"


def time_block() -> Column:
    return F.floor(F.col("ts") / DEFAULT_BLOCK_MS)


class EventTimeOrderJob:
    """Item records in event-time order, released as the periodic watermark passes them.

    A record waits in state until the watermark reaches its ``ts``. One that arrives when the
    watermark has reached its ``ts`` already goes to the table of late records. Whatever comes
    later is thus newer than all that was released, and ``seq``, the place in the whole output,
    never changes. Bad records are quarantined.
    """

    def __init__(self, work_dir: str, delay_ms: int = 2000, period_ms: int = 600):
        if delay_ms < 0:
            raise ValueError("a watermark delay cannot be negative")
        self.work_dir = work_dir.rstrip("/")
        self.delay_ms, self.period_ms = delay_ms, period_ms
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.output = EpochTable(f"{self.work_dir}/output")
        self.late = EpochTable(f"{self.work_dir}/late")
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")
        self.ticks = SnapshotState(f"{self.work_dir}/state/ticks", OutOfOrderSumJob.TICKS)
        self.held = SnapshotState(f"{self.work_dir}/state/held", HELD)
        self.released = SnapshotState(f"{self.work_dir}/state/released", "released long")

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_value"), epoch)
        parsed = parse_items(fresh).persist()
        self.quarantine.write(bad_records(parsed), epoch)

        good = parsed.filter("good").select(*ITEM_COLUMNS)
        ticks = tick_maxima(good, self.period_ms, self.ticks.previous(spark, epoch)).persist()
        trace = periodic_trace(good, self.delay_ms, self.period_ms, ticks=ticks)
        too_late = F.coalesce(F.col("ts") <= F.col("watermark_before"), F.lit(False))
        held = self.held.previous(spark, epoch).withColumn("too_late", F.lit(False))
        records = trace.select(*ITEM_COLUMNS, "watermark_before", too_late.alias("too_late")).unionByName(held, allowMissingColumns=True).persist()
        self.late.write(records.filter("too_late").select(*ITEM_COLUMNS, "watermark_before"), epoch)

        last_ticks = compact_ticks(ticks).persist()
        largest = scalar(last_ticks.filter("tick = -1").agg(F.max("_tmax").alias("m")), "m")
        passed = F.coalesce(F.col("ts") <= minus(F.lit(largest).cast("long"), self.delay_ms), F.lit(False))

        waiting = records.filter("NOT too_late").select(*ITEM_COLUMNS)
        release = waiting.filter(passed)
        counts = self._counts(release).persist()
        before = scalar(self.released.previous(spark, epoch), "released") or 0
        self.output.write(self._numbered(release, counts, before), epoch)
        self.held.write(waiting.filter(~passed), epoch)
        self.released.write(counts.agg((F.coalesce(F.sum("records"), F.lit(0)) + before).alias("released")), epoch)
        self.ticks.write(last_ticks, epoch)
        for d in (counts, last_ticks, records, ticks, parsed, fresh):
            d.unpersist()

    @staticmethod
    def _counts(records: DataFrame) -> DataFrame:
        """The number of records in each short block of event time."""
        return records.groupBy(time_block().alias("block")).agg(F.count("*").alias("records"))

    @staticmethod
    def _numbered(records: DataFrame, counts: DataFrame, first: int) -> DataFrame:
        """Add ``seq``, counting from ``first`` in event-time order; ties go by arrival. ``counts`` are those of the records."""
        earlier = running(counts, "records", "sum", ["block"], F.floor(F.col("block") / BLOCKS_TOGETHER), "earlier")
        in_block = F.row_number().over(Window.partitionBy("block").orderBy("ts", *ARRIVAL_ORDER))
        placed = records.withColumn("block", time_block()).withColumn("in_block", in_block).join(earlier.drop("records"), "block", "left")
        return placed.select((F.col("earlier") + F.col("in_block") - 1 + first).cast("long").alias("seq"), *ITEM_COLUMNS)

    def results(self, spark: SparkSession, at_close: bool = True) -> DataFrame:
        """Released records; ``at_close`` adds those still held, as the end of the feed releases them."""
        held = self.held.latest(spark) if at_close else spark.createDataFrame([], HELD)
        rest = self._numbered(held, self._counts(held), scalar(self.released.latest(spark), "released") or 0)
        out = self.output.read(spark)
        return rest if out is None else out.select(*rest.columns).unionByName(rest)
