"""Named streaming queries: each runs a job over a captured topic table read as a file stream.

The captured table is read with Spark's file source, so a folder that receives new files is
a live source; with a topic broker, :func:`eventide.sources.topics.read_topic_stream` gives a
stream of the same shape. Each run gets a fresh work folder below ``spark.checkpoint.dir``
holding its checkpoint, state and output tables, and returns the output table's content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.plans.common import ACTION_TABLE, CONFIG_TABLE, DATED_TABLE, ITEM_TABLE, OFFSETS_TABLE, STREAM_TABLES, all_stream_tables
from eventide.session import load_table, new_work_dir
from eventide.sources.topics import read_topic_files_stream
from eventide.streaming import ingest, jobs, native
from eventide.streaming.consumers import ConsumerGroupJob
from eventide.streaming.funnel import PurchaseFunnelJob
from eventide.streaming.handoff import BATCH_COLUMNS, BatchWriter, FolderWriter, TransactionalSinkJob
from eventide.streaming.lookup import DimensionLookupJob
from eventide.streaming.ordering import EventTimeOrderJob
from eventide.streaming.rollup import HourlyRollupJob
from eventide.streaming.sessions import UserSessionsJob

RESET_TO = "2026-02-04 00:00:00"
BACKFILL_FROM = "2026-02-03 00:00:00"
BACKFILL_TO = "2026-02-03 12:00:00"


def topic_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A captured topic table as a stream; if it is a folder, every new file in it is new input."""
    return read_topic_files_stream(spark, tables_dir, f"{table}.parquet")


def all_topics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of all captured topics as one stream."""
    return reduce(DataFrame.unionByName, [topic_stream(spark, tables_dir, t) for t in STREAM_TABLES]).select(
        "topic", "partition_id", "offset_no", "broker_time", "msg_key", "msg_value")


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    conf = topic_stream(spark, tables_dir, CONFIG_TABLE).withColumn("feed", F.lit("config"))
    acts = topic_stream(spark, tables_dir, ACTION_TABLE).withColumn("feed", F.lit("action"))
    return conf.unionByName(acts)


def run_to_end(job, stream: DataFrame, work: str, trigger: dict | None = None) -> None:
    q = jobs.run(stream, job.process, f"{work}/checkpoint", trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def hourly_max_job(spark: SparkSession, tables_dir: str, clock: str = "24h") -> DataFrame:
    """Hourly job as a stream: closed hourly maxima per name, late records dropped."""
    work = new_work_dir(spark, "hourly-max-job")
    job = jobs.HourlyMaxJob(work, clock=clock)
    run_to_end(job, topic_stream(spark, tables_dir, DATED_TABLE), work)
    return job.results(spark)


def hourly_max_job_12h_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly job as a stream, reading and printing times on a 12-hour pattern without AM/PM.

    Hour 12 of the date text reads as hour 0 of the same day, so records move to other hour
    windows and the watermark, lateness and printed lines follow from those times.
    """
    return hourly_max_job(spark, tables_dir, clock="12h")


def unclosed_hour_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the hourly job still holds when it stops: maxima of hours that no later record has closed."""
    work = new_work_dir(spark, "unclosed-hours")
    job = jobs.HourlyMaxJob(work)
    run_to_end(job, topic_stream(spark, tables_dir, DATED_TABLE), work)
    return job.unclosed(spark)


def out_of_order_sum_job(spark: SparkSession, tables_dir: str, launch_time=None) -> DataFrame:
    """Out-of-order job as a stream: closed 5-second sums under the periodic watermark."""
    work = new_work_dir(spark, "out-of-order-sum-job")
    job = jobs.OutOfOrderSumJob(work, launch_time=launch_time)
    run_to_end(job, topic_stream(spark, tables_dir, ITEM_TABLE), work)
    return job.results(spark)


def hourly_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and peak of the 5-second sums of each hour that is over, from the stream that computes the sums."""
    work = new_work_dir(spark, "hourly-rollup-job")
    job = HourlyRollupJob(work)
    run_to_end(job, topic_stream(spark, tables_dir, ITEM_TABLE), work)
    return job.hourly_results(spark)


def config_broadcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config job as a stream over both feeds: each action with every entry visible to it."""
    work = new_work_dir(spark, "config-broadcast-job")
    job = jobs.ConfigBroadcastJob(work)
    run_to_end(job, tagged_union(spark, tables_dir), work)
    return job.results(spark)


def batched_sink_job(spark: SparkSession, tables_dir: str, size: int = 10, shards: int = 1) -> DataFrame:
    """Sink job as a stream: guarded messages in batches of ``size``, last partial batch at close."""
    work = new_work_dir(spark, "batched-sink-job")
    job = jobs.BatchedSinkJob(work, size=size, shards=shards)
    run_to_end(job, topic_stream(spark, tables_dir, ITEM_TABLE), work)
    job.close(spark)
    return job.results(spark)


def two_phase_sink_job(spark: SparkSession, tables_dir: str, size: int = 10, shards: int = 1,
                       writer: BatchWriter | None = None) -> DataFrame:
    """Sink job that hands each batch to a writer, which shows it to readers once its transaction commits.

    ``writer`` defaults to one that writes to a folder of its own. Returns what a reader of that folder
    sees at the end, or nothing with a writer that has no ``read``.
    """
    work = new_work_dir(spark, "two-phase-sink-job")
    writer = writer or FolderWriter(f"{work}/target")
    job = TransactionalSinkJob(work, writer, size=size, shards=shards)
    run_to_end(job, topic_stream(spark, tables_dir, ITEM_TABLE), work)
    job.close(spark)
    return writer.read(spark) if hasattr(writer, "read") else spark.createDataFrame([], BATCH_COLUMNS)


def ingest_items_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item feed landed into a typed table partitioned by event date, once per message."""
    work = new_work_dir(spark, "ingest-items")
    job = ingest.IngestJob(work, "items")
    run_to_end(job, topic_stream(spark, tables_dir, ITEM_TABLE), work)
    return job.results(spark)


def ingest_dated_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly feed landed into a typed table with parsed and rounded times, once per message."""
    work = new_work_dir(spark, "ingest-dated")
    job = ingest.IngestJob(work, "dated")
    run_to_end(job, topic_stream(spark, tables_dir, DATED_TABLE), work)
    return job.results(spark)


def merge_config_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config table maintained from the config stream by insert-only merges."""
    work = new_work_dir(spark, "merge-config")
    job = ingest.FirstWinsConfigTable(work)
    run_to_end(job, topic_stream(spark, tables_dir, CONFIG_TABLE), work)
    return job.results(spark)


def config_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting of each config key with the period in which it stood, kept from the config stream."""
    work = new_work_dir(spark, "config-history")
    job = ingest.ConfigHistory(work)
    run_to_end(job, topic_stream(spark, tables_dir, CONFIG_TABLE), work)
    return job.results(spark)


def event_time_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item records released in event-time order as the periodic watermark passes them, late ones set aside."""
    work = new_work_dir(spark, "event-time-order")
    job = EventTimeOrderJob(work)
    run_to_end(job, topic_stream(spark, tables_dir, ITEM_TABLE), work)
    return job.results(spark)


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each user, parted by at least 30 minutes without an action."""
    work = new_work_dir(spark, "user-sessions")
    job = UserSessionsJob(work)
    run_to_end(job, topic_stream(spark, tables_dir, ACTION_TABLE), work)
    return job.results(spark)


def purchase_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the visits that go on from viewing to the cart and to a purchase."""
    work = new_work_dir(spark, "purchase-funnel")
    job = PurchaseFunnelJob(work)
    run_to_end(job, topic_stream(spark, tables_dir, ACTION_TABLE), work)
    return job.funnel(spark)


def repair_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly-feed records whose date is sound but written in another form, moved to the typed table."""
    work = new_work_dir(spark, "repair-quarantine")
    job = ingest.IngestJob(work, "dated")
    run_to_end(job, topic_stream(spark, tables_dir, DATED_TABLE), work)
    return job.repair_dates(spark)


def consumer_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every consumer group reads from its committed positions to the end of its topics."""
    job = ConsumerGroupJob(new_work_dir(spark, "consumer-groups"), load_table(spark, tables_dir, OFFSETS_TABLE))
    return job.run(all_topics_stream(spark, tables_dir))


def group_time_reset_job(spark: SparkSession, tables_dir: str, to_time: str = RESET_TO) -> DataFrame:
    """All consumer groups set to a point in time, with what each will read again or skip."""
    job = ConsumerGroupJob(new_work_dir(spark, "group-reset"), load_table(spark, tables_dir, OFFSETS_TABLE))
    return job.reset_to_time(all_stream_tables(spark, tables_dir, ["topic", "partition_id", "offset_no", "broker_time"]), to_time)


def dimension_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User actions with the segment, nation and region of the customer behind them."""
    work = new_work_dir(spark, "dimension-lookup")
    job = DimensionLookupJob(work, *(load_table(spark, tables_dir, t) for t in ("customer", "nation", "region")))
    run_to_end(job, topic_stream(spark, tables_dir, ACTION_TABLE), work)
    return job.results(spark)


def merge_hourly_max_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly-maximum results table upserted after every micro-batch."""
    work = new_work_dir(spark, "merge-hourly-max")
    job = ingest.HourlyMaxResults(work)
    run_to_end(job, topic_stream(spark, tables_dir, DATED_TABLE), work)
    return job.results(spark)


def config_join_live_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live config join over both feeds, entries kept across micro-batches."""
    work = new_work_dir(spark, "config-live-join")
    job = native.LiveConfigJoin(work)
    run_to_end(job, tagged_union(spark, tables_dir), work)
    return job.results(spark)


def native_watermark_window_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second sums with the engine's 2 s watermark, append mode, each window once."""
    work = new_work_dir(spark, "native-window-sums")
    sums = native.native_window_sums(topic_stream(spark, tables_dir, ITEM_TABLE))
    q = (sums.writeStream.outputMode("append").format("parquet").option("path", f"{work}/output")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(sums.schema).parquet(f"{work}/output")


def stream_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, bad, repeated and late records of each micro-batch of the 5-second sums, to watch a running job."""
    work = new_work_dir(spark, "batch-metrics")
    sums = native.native_window_sums(topic_stream(spark, tables_dir, ITEM_TABLE), observed="records")
    q = (sums.writeStream.outputMode("append").format("parquet").option("path", f"{work}/output")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return native.batch_metrics(q, "records")


def hourly_max_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly maxima in update mode with a zero-delay engine watermark; every update kept."""
    work = new_work_dir(spark, "hourly-max-updates")
    updates = native.native_hourly_max(topic_stream(spark, tables_dir, DATED_TABLE))
    sink = ingest.EpochTable(f"{work}/output")
    q = (updates.writeStream.outputMode("update").foreachBatch(lambda df, epoch: sink.write(df, epoch))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    out = sink.read(spark)
    return out.withColumnRenamed("epoch", "batch_id") if out is not None else spark.createDataFrame(
        [], "name string, window_start timestamp, window_end timestamp, max_id long, batch_id long"
    )


def backfill_hourly_max_range(spark: SparkSession, tables_dir: str, from_hour: str = BACKFILL_FROM,
                              to_hour: str = BACKFILL_TO, results_dir: str | None = None) -> DataFrame:
    """Recompute hourly maxima for ``[from_hour, to_hour)`` and replace that range in a results table."""
    from eventide.streaming.backfill import backfill_range

    results = results_dir or new_work_dir(spark, "hourly-max-results")
    return backfill_range(spark, tables_dir, results, from_hour, to_hour)
