"""Streaming jobs agree with the table forms, and survive a restart mid-stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import batches, config, watermarks, windows
from eventide.session import load_table, new_work_dir
from eventide.sources.topics import TOPIC_SCHEMA
from eventide.streaming import ingest, jobs, queries


def _rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, v) for v in t))


def test_hourly_job_stream_equals_table(spark, small_dir):
    cols = ["name", "window_start", "window_end", "max_id", "line"]
    assert _rows(queries.hourly_max_job(spark, small_dir), cols) == _rows(watermarks.hourly_max_results(spark, small_dir), cols)


def test_sum_job_stream_equals_table(spark, small_dir):
    cols = ["window_start", "window_end", "sum_id", "printed_sum", "first_name", "first_ts"]
    assert _rows(queries.out_of_order_sum_job(spark, small_dir), cols) == _rows(watermarks.out_of_order_sums(spark, small_dir), cols)


def test_config_job_stream_equals_table(spark, small_dir):
    cols = ["partition_id", "offset_no", "config_id", "config_name"]
    assert _rows(queries.config_broadcast_job(spark, small_dir), cols) == _rows(config.config_broadcast_pairs(spark, small_dir), cols)


def test_merges_equal_batch_results(spark, small_dir):
    cols = ["config_id", "config_name", "first_offset", "first_time"]
    assert _rows(queries.merge_config_first_wins(spark, small_dir), cols) == _rows(config.config_first_wins(spark, small_dir), cols)
    cols = ["name", "window_start", "window_end", "max_id"]
    assert _rows(queries.merge_hourly_max_results(spark, small_dir), cols) == _rows(windows.hourly_max_by_name(spark, small_dir), cols)


def test_ingest_lands_each_good_message_once(spark, small_dir):
    from eventide.plans.feeds import parse_item_records

    landed = queries.ingest_items_to_table(spark, small_dir)
    good = parse_item_records(spark, small_dir).filter("good")
    assert landed.count() == good.count() == landed.select("partition_id", "offset_no").distinct().count()


def _staged_source(spark, folder):
    return spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(folder)


def test_hourly_12h_stream_across_batches_and_restart(spark, small_dir):
    work = new_work_dir(spark, "test-hourly-12h")
    raw = load_table(spark, small_dir, "dated_stream")
    cuts = [F.lit(c).cast("timestamp") for c in ("2026-02-02 12:00:00", "2026-02-03 12:00:00")]
    t = F.col("broker_time")
    parts = [t < cuts[0], (t >= cuts[0]) & (t < cuts[1]), t >= cuts[1]]
    raw.filter(parts[0]).coalesce(1).write.parquet(f"{work}/input/part=0")
    first = jobs.HourlyMaxJob(f"{work}/job", clock="12h")
    jobs.run(_staged_source(spark, f"{work}/input"), first.process, f"{work}/job/checkpoint").awaitTermination()
    for i in (1, 2):
        raw.filter(parts[i]).coalesce(1).write.parquet(f"{work}/input/part={i}")
    second = jobs.HourlyMaxJob(f"{work}/job", clock="12h")
    jobs.run(_staged_source(spark, f"{work}/input"), second.process, f"{work}/job/checkpoint").awaitTermination()
    cols = ["name", "window_start", "window_end", "max_id", "line"]
    want = _rows(watermarks.hourly_result_lines_12h(spark, small_dir), cols)
    assert _rows(second.results(spark), cols) == want
    assert _rows(queries.hourly_max_job_12h_stream(spark, small_dir), cols) == want


@pytest.mark.parametrize("shards", [1, 2])
def test_batched_sink_restart_keeps_every_message_once(spark, small_dir, shards):
    work = new_work_dir(spark, "test-sink-restart")
    raw = load_table(spark, small_dir, "item_stream")
    cuts = ["2026-02-02 12:00:00", "2026-02-03 12:00:00"]
    t = F.col("broker_time")
    parts = [t < F.lit(cuts[0]).cast("timestamp"),
             (t >= F.lit(cuts[0]).cast("timestamp")) & (t < F.lit(cuts[1]).cast("timestamp")),
             t >= F.lit(cuts[1]).cast("timestamp")]
    raw.filter(parts[0]).coalesce(1).write.parquet(f"{work}/input/part=0")
    first = jobs.BatchedSinkJob(f"{work}/job", shards=shards)
    jobs.run(_staged_source(spark, f"{work}/input"), first.process, f"{work}/job/checkpoint").awaitTermination()
    first.close(spark)
    for i in (1, 2):
        raw.filter(parts[i]).coalesce(1).write.parquet(f"{work}/input/part={i}")
    second = jobs.BatchedSinkJob(f"{work}/job", shards=shards)
    jobs.run(_staged_source(spark, f"{work}/input"), second.process, f"{work}/job/checkpoint").awaitTermination()
    second.close(spark)
    cols = ["shard", "batch_no", "pos", "partition_id", "offset_no", "value"]
    whole = queries.batched_sink_job(spark, small_dir, shards=shards)
    assert _rows(second.results(spark), cols) == _rows(whole, cols)
    guarded = batches.count_batches(spark, small_dir).filter(~F.col("value").contains("55") | F.col("value").isNull())
    assert whole.count() == guarded.count()


def test_upsert_sink_ignores_resends(spark, small_dir):
    work = new_work_dir(spark, "test-upsert")
    rows = batches.count_batches(spark, small_dir)
    rows.write.parquet(f"{work}/input/a")
    rows.filter(F.col("batch_no") % 3 == 0).write.parquet(f"{work}/input/b")
    src = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(f"{work}/input")
    sink = ingest.UpsertSink(f"{work}/sink", ["shard", "batch_no", "pos"])
    jobs.run(src, sink.process, f"{work}/checkpoint").awaitTermination()
    cols = ["shard", "batch_no", "pos", "partition_id", "offset_no", "value"]
    assert _rows(sink.results(spark), cols) == _rows(rows, cols)


def test_backfill_replaces_only_its_range(spark, small_dir):
    results = new_work_dir(spark, "test-backfill")
    whole = queries.backfill_hourly_max_range(spark, small_dir, "2026-02-01 00:00:00", "2026-02-06 00:00:00", results)
    part = queries.backfill_hourly_max_range(spark, small_dir, "2026-02-03 00:00:00", "2026-02-03 06:00:00", results)
    from eventide.streaming.backfill import read_results

    cols = ["name", "window_start", "max_id"]
    assert _rows(read_results(spark, results), cols) == _rows(whole, cols)
    assert part.count() > 0


def test_raw_tap_echoes_every_message_beside_a_job(spark, small_dir):
    from eventide.functions.text import utf8_text
    from eventide.streaming import sinks

    work = new_work_dir(spark, "tap-test")
    stream = queries.topic_stream(spark, small_dir, "item_stream")
    job = jobs.OutOfOrderSumJob(f"{work}/job")
    q_job = jobs.run(stream, job.process, f"{work}/job-checkpoint")
    q_tap = sinks.tap_raw(stream, f"{work}/tap-checkpoint", fmt="memory", query_name="raw_tap_test")
    q_job.awaitTermination()
    q_tap.awaitTermination()
    assert q_job.exception() is None and q_tap.exception() is None
    tapped = spark.table("raw_tap_test")
    source = load_table(spark, small_dir, "item_stream")
    assert tapped.count() == source.count()
    assert tapped.columns == ["topic", "partition_id", "offset_no", "broker_time", "value"]
    expect = source.select("partition_id", "offset_no", utf8_text("msg_value").alias("value"))
    got = tapped.select("partition_id", "offset_no", "value")
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    assert job.results(spark).count() == watermarks.out_of_order_sums(spark, small_dir).count()
