"""Hourly roll-ups, open hours, dimension lookups, group resets and batch metrics against plain Python."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.plans import feeds, topics
from eventide.plans.common import all_stream_tables
from eventide.session import load_table, new_work_dir
from eventide.streaming import jobs, queries
from eventide.streaming.consumers import ConsumerGroupJob
from eventide.streaming.lookup import DimensionLookupJob
from eventide.streaming.rollup import HourlyRollupJob


def in_parts(job, raw, parts):
    """Feed ``raw`` to a job in arrival order, cut at times of arrival; each part repeats the end of the one before."""
    first, last = raw.agg(F.min("broker_time"), F.max("broker_time")).first()
    cuts = [first + (last - first) * i / parts for i in range(parts)] + [last + timedelta(1)]
    for epoch in range(parts):
        again = cuts[epoch] - timedelta(minutes=5)
        job.process(raw.filter((F.col("broker_time") >= F.lit(again)) & (F.col("broker_time") < F.lit(cuts[epoch + 1]))), epoch)


def test_hourly_rollup(spark, small_dir):
    raw = load_table(spark, small_dir, "item_stream")
    job = HourlyRollupJob(new_work_dir(spark, "test-rollup"))
    in_parts(job, raw, 3)
    sums = job.results(spark).collect()
    largest = feeds.parse_item_records(spark, small_dir).filter("good").agg(F.max("ts")).first()[0]
    want = {}
    for r in sums:
        want.setdefault(r.window_start.replace(minute=0, second=0), []).append((r.sum_id, r.window_start))
    epoch = datetime(1970, 1, 1)
    want = {h: (len(x), sum(s for s, _ in x), *min((-s, w) for s, w in x)) for h, x in want.items()
            if ((h - epoch) // timedelta(milliseconds=1)) + 3_600_000 - 1 <= largest - 2_000}
    got = {r.hour_start: (r.windows, r.total_id, -r.peak_id, r.peak_start) for r in job.hourly_results(spark).collect()}
    assert got == want and len(got) > 20


def test_rollup_reads_no_sums_back(spark, small_dir, monkeypatch):
    raw = load_table(spark, small_dir, "item_stream").limit(200)
    job = HourlyRollupJob(new_work_dir(spark, "test-rollup"))
    monkeypatch.setattr(job.output, "read", lambda *_: pytest.fail("the sums are at hand when they are written"))
    job.process(raw, 0)
    monkeypatch.undo()
    hours = job.hours.latest(spark).unionByName(job.hourly.read(spark).select(F.lit(None).cast("long").alias("hour"), "windows"), allowMissingColumns=True)
    assert hours.agg(F.sum("windows")).first()[0] == job.output.read(spark).count() > 0


def test_open_hours_and_emitted_ones_are_all(spark, odd_dir):
    job = jobs.HourlyMaxJob(new_work_dir(spark, "test-open"))
    in_parts(job, load_table(spark, odd_dir, "dated_stream"), 2)
    good = feeds.parse_dated_records(spark, odd_dir).filter("good").select("name", F.date_trunc("hour", "rounded_time").alias("start"), "id", "rounded_time").collect()
    newest = max(r.rounded_time for r in good)
    want = {}
    for r in good:
        if r.start + timedelta(hours=1) - timedelta(milliseconds=1) > newest:
            want.setdefault((r.name, r.start), []).append(r.id)
    got = {(r.name, r.window_start): (r.max_id, r.records) for r in job.unclosed(spark).collect()}
    assert got == {k: (max(v), len(v)) for k, v in want.items()}
    assert not got.keys() & {(r.name, r.window_start) for r in job.results(spark).collect()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dimension_lookup(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = [load_table(spark, folder, t) for t in ("customer", "nation", "region")]
    job = DimensionLookupJob(new_work_dir(spark, "test-lookup"), *tables)
    in_parts(job, load_table(spark, folder, "action_stream"), 2)
    customer, nation, region = ({r[0]: r for r in t.collect()} for t in tables)
    rows = job.results(spark).collect()
    assert len(rows) == load_table(spark, folder, "action_stream").select("partition_id", "offset_no").distinct().count()
    matched = 0
    for r in rows:
        number = re.fullmatch("u([0-9]+)", r.user_id or "")
        c = customer.get(int(number[1])) if number else None
        n = nation.get(c.c_nationkey) if c else None
        g = region.get(n.n_regionkey) if n else None
        assert (r.custkey, r.segment, r.nation, r.region) == (c and c.c_custkey, c and c.c_mktsegment, n and n.n_name, g and g.r_name)
        matched += c is not None
    assert matched


def test_group_reset(spark, small_dir):
    messages = all_stream_tables(spark, small_dir, ["topic", "partition_id", "offset_no", "broker_time"])
    history = load_table(spark, small_dir, "group_offsets")
    job, at = ConsumerGroupJob(new_work_dir(spark, "test-reset"), history), datetime(2026, 2, 4)
    held = {}
    for r in messages.distinct().collect():
        held.setdefault((r.topic, r.partition_id), []).append((r.offset_no, r.broker_time))
    old = {(r.group_id, r.topic, r.partition_id): r.committed_offset for r in topics.latest_group_offsets(spark, small_dir).collect()}
    want = {}
    for (group, *part), before in old.items():
        if part_messages := held.get(tuple(part)):
            new = min((o for o, t in part_messages if t >= at), default=max(o for o, _ in part_messages) + 1)
            want[group, *part] = (before, new, sum(new <= o < before for o, _ in part_messages), sum(before <= o < new for o, _ in part_messages))
    rows = lambda df: {(r.group_id, r.topic, r.partition_id): (r.old_offset, r.new_offset, r.reread, r.skipped) for r in df.collect()}
    assert rows(job.reset_to_time(messages, "2026-02-04 00:00:00")) == want
    commits = job.all_commits().count()
    assert rows(job.reset_to_time(messages, "2026-02-04 00:00:00")) == {k: (new, new, 0, 0) for k, (_, new, _, _) in want.items()}
    assert job.all_commits().count() == commits == history.count() + sum(v[0] != v[1] for v in want.values())


def test_batch_metrics_add_up(spark, small_dir):
    rows = queries.stream_batch_metrics(spark, small_dir).collect()
    assert sum(r.input_rows for r in rows) == load_table(spark, small_dir, "item_stream").count() == sum(r.good + r.bad for r in rows)
    assert sum(r.bad for r in rows) > 0 and sum(r.copies for r in rows) > 0
