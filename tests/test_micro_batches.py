"""Streaming jobs over made-up messages, fed to them one micro-batch at a time."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness, watermarks
from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.operators.windows import tumbling_sum
from eventide.plans import config, topics
from eventide.session import new_work_dir
from eventide.sources.topics import TOPIC_SCHEMA, from_topic_source_columns, topic_source_options, unique_messages
from eventide.streaming import ingest, jobs

START = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)
SUM_COLUMNS = ["window_start", "window_end", "sum_id", "printed_sum", "first_name", "first_ts"]


def messages(spark, rows, topic="item-feed"):
    """Messages (arrival in ms after the start, offset, body) of one partition."""
    data = [(topic, 0, offset, START + dt.timedelta(milliseconds=at), 1, None, bytearray(body.encode())) for at, offset, body in rows]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def item(ts, value=1):
    return json.dumps({"id": value, "name": "n", "ts": ts})


def tuples(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_sum_windows_come_once_wherever_a_batch_ends(spark):
    # one tick of 600 ms holds the record that closes the first window and a late one for it
    rows = [(0, 0, item(START_MS, 1)), (610, 1, item(START_MS + 7_500, 2)), (650, 2, item(START_MS + 10, 4)),
            (1_300, 3, item(START_MS + 20, 8)), (1_900, 4, item(START_MS + 20_000, 16))]
    good = unique_messages(parse_items(messages(spark, rows)).filter("good").drop("msg_value", "msg_key"))
    want = tuples(lateness.closed_window_sums(watermarks.periodic_trace(good), 5_000, 2_000), SUM_COLUMNS)
    assert [r[2] for r in want] == [5, 2]
    for cuts in ([5], [2, 5], [1, 2, 3, 4, 5]):
        work = new_work_dir(spark, "test-sums")
        begin = 0
        for epoch, end in enumerate(cuts):
            part = rows[max(begin - 1, 0):end]  # the last message of the batch before comes again
            jobs.OutOfOrderSumJob(work).process(messages(spark, part), epoch)  # a job object of its own, as after a restart
            begin = end
        assert tuples(jobs.OutOfOrderSumJob(work).results(spark), SUM_COLUMNS) == want


def test_known_tick_maxima_are_not_computed_again(spark):
    folder = new_work_dir(spark, "test-ticks")
    rows = [(0, 0, item(START_MS)), (610, 1, item(START_MS + 9_000)), (1_300, 2, item(START_MS + 10)), (1_300, 3, item(START_MS + 7_001))]
    parse_items(messages(spark, rows)).select("offset_no", "broker_time", "ts").write.parquet(f"{folder}/items")
    spark.createDataFrame([(-1, START_MS + 3_000)], "tick long, _tmax long").write.parquet(f"{folder}/earlier")
    items = spark.read.parquet(f"{folder}/items")
    watermarks.tick_maxima(items, 600, spark.read.parquet(f"{folder}/earlier")).write.parquet(f"{folder}/ticks")
    trace = watermarks.periodic_trace(items, ticks=spark.read.parquet(f"{folder}/ticks"))
    assert trace._jdf.queryExecution().optimizedPlan().toString().count("Relation [offset_no") == 1
    got = [(r.watermark_before - START_MS, r.late) for r in trace.orderBy("offset_no").collect()]
    assert got == [(1_000, False), (1_000, False), (7_000, True), (7_000, False)]


def test_sum_job_computes_tick_maxima_once(spark, monkeypatch):
    kept, trace = [], watermarks.periodic_trace
    monkeypatch.setattr(watermarks, "periodic_trace", lambda *args, **more: kept.append(more["ticks"].is_cached) or trace(*args, **more))
    job = jobs.OutOfOrderSumJob(new_work_dir(spark, "test-sums"))
    job.process(messages(spark, [(0, 0, item(START_MS, 1)), (700, 1, item(START_MS + 9_000, 2))]), 0)
    assert kept == [True] and [r.sum_id for r in job.results(spark).collect()] == [1]


def test_extreme_times_pass_through(spark):
    times = [10**16, 2**63 - 1, -(2**63), START_MS]
    batch = messages(spark, [(i, i, item(ts)) for i, ts in enumerate(times)])
    parsed = {r.ts: r.event_time for r in parse_items(batch).filter("good").collect()}
    assert set(parsed) == set(times) and [t for t in times if parsed[t] is None] == times[:3]
    assert tumbling_sum(parse_items(batch).filter("good")).count() >= 1
    job = jobs.OutOfOrderSumJob(new_work_dir(spark, "test-extremes"))
    job.process(batch, 0)
    job.results(spark).collect()
    land = ingest.IngestJob(new_work_dir(spark, "test-extremes"), "items")
    land.process(batch, 0)
    assert land.results(spark).count() == 4


def test_sink_delivers_a_repeated_copy_once(spark):
    work = new_work_dir(spark, "test-sink")
    job = jobs.BatchedSinkJob(work, size=2)
    rows = [(i, i, f"m{i}") for i in range(5)]
    job.process(messages(spark, rows[:3]), 0)
    job.process(messages(spark, rows[1:]), 1)
    job.close(spark)
    assert [(r.batch_no, r.pos, r.value) for r in job.results(spark).orderBy("batch_no", "pos").collect()] == [
        (0, 0, "m0"), (0, 1, "m1"), (1, 0, "m2"), (1, 1, "m3"), (2, 0, "m4")]


def test_guard_quarantines_or_fails(spark):
    batch = messages(spark, [(0, 0, "id 55"), (1, 1, "fine")])
    job = jobs.BatchedSinkJob(new_work_dir(spark, "test-guard"))
    job.process(batch, 0)
    job.close(spark)
    assert [r.value for r in job.results(spark).collect()] == ["fine"]
    assert [(r.value, r.reason) for r in job.quarantine.read(spark).collect()] == [("id 55", "guard")]
    with pytest.raises(Exception, match="guarded text"):
        jobs.BatchedSinkJob(new_work_dir(spark, "test-guard"), on_match="fail").process(batch, 0)


def test_ingest_counts_copies_once_and_dates_by_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        job = ingest.IngestJob(new_work_dir(spark, "test-ingest"), "items")
        rows = [(i, i, item(START_MS + i)) for i in range(4)]
        job.process(messages(spark, rows[:3]), 0)
        job.process(messages(spark, rows[1:]), 1)
        found = job.results(spark).select("offset_no", F.col("event_date").cast("string").alias("day")).collect()
        assert sorted(map(tuple, found)) == [(i, "2026-02-03") for i in range(4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_results_keep_the_first_arrival_of_a_maximum(spark):
    body = lambda value: json.dumps({"id": value, "name": "n", "date": "2026-02-03 01:00:00"})
    job = ingest.HourlyMaxResults(new_work_dir(spark, "test-hourly"))
    job.process(messages(spark, [(5, 0, body(3)), (6, 1, body(7))]), 0)
    job.process(messages(spark, [(7, 2, body(7)), (8, 3, body(1))]), 1)
    row = job.results(spark).select("max_id", F.unix_millis("set_at").alias("at")).first()
    assert tuple(row) == (7, START_MS + 6)


@pytest.mark.parametrize("tail", ["]", "] junk", "}", " {}", ",", '], "x": ['])
def test_nothing_may_follow_the_object(spark, tail):
    for parse, body in ((parse_items, '{"id":1,"ts":1}'), (parse_config, '{"id":"1"}'), (parse_dated_items, '{"id":1,"date":"2026-02-03 10:00:00"}')):
        reasons = [r.reason for r in parse(messages(spark, [(0, 0, f" {body}\n"), (1, 1, body + tail)])).orderBy("offset_no").collect()]
        assert reasons == [None, "not_json"]


def test_values_are_read_as_written(spark):
    read = lambda parse, body: parse(messages(spark, [(0, 0, body)])).first()
    assert read(parse_items, '{"id":"5\\n","ts":1}').reason == "bad_id"
    assert read(parse_dated_items, '{"id":5,"date":"2026-02-03 10:00:00\\n"}').reason == "bad_time"
    assert read(parse_config, '{"id":7.0}').reason == "bad_id"
    assert read(parse_config, '{"id":7,"name":1e3}').config_name == "1e3"
    assert read(parse_config, '{"id":123456789012345678901234567890}').config_id == "123456789012345678901234567890"
    assert read(parse_items, '{"id":1,"ts":1,"name":1.50}').name == "1.50"


def test_new_files_are_seen_and_nothing_stays_cached(spark):
    folder = new_work_dir(spark, "test-files")
    offsets = "group_id string, topic string, partition_id long, committed_offset long, commit_time timestamp, commit_meta string"
    commit = lambda offset, at: spark.createDataFrame([("grp-sink", "item-feed", 0, offset, START + dt.timedelta(seconds=at), None)], offsets)
    messages(spark, [(i, i, item(i)) for i in range(10)]).write.parquet(f"{folder}/item_stream.parquet")
    messages(spark, [(100, 0, "act")], "user-actions").write.parquet(f"{folder}/action_stream.parquet")
    messages(spark, [(1, 0, '{"id":"a","name":"x"}')], "cfg-updates").write.parquet(f"{folder}/config_stream.parquet")
    commit(2, 0).write.parquet(f"{folder}/group_offsets.parquet")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert topics.resume_from_group_offsets(spark, folder).count() == 8
    assert config.events_with_visible_config(spark, folder).first().config == {"a": "x"}
    commit(8, 9).write.mode("append").parquet(f"{folder}/group_offsets.parquet")
    messages(spark, [(2, 1, '{"id":"b"}')], "cfg-updates").write.mode("append").parquet(f"{folder}/config_stream.parquet")
    assert topics.resume_from_group_offsets(spark, folder).count() == 2
    assert config.events_with_visible_config(spark, folder).first().config == {"a": "x", "b": None}
    job = jobs.OutOfOrderSumJob(new_work_dir(spark, "test-cache"))
    for epoch in range(3):
        job.process(messages(spark, [(epoch * 1000, epoch, item(START_MS))]), epoch)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_live_topic_columns_and_options(spark):
    live = spark.createDataFrame([(bytearray(b"k"), bytearray(b"v"), "t", 3, 7, START, 1)],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = from_topic_source_columns(live).first()
    assert (row.topic, row.partition_id, row.offset_no, row.time_type, bytes(row.msg_key), bytes(row.msg_value)) == ("t", 3, 7, 1, b"k", b"v")
    options = topic_source_options("host:1", "a,b", '{"a": {"0": 5}}')
    assert options["subscribe"] == "a,b" and options["startingOffsets"] == '{"a": {"0": 5}}' and "failOnDataLoss" not in options
