"""Reordering, sessions, consumer groups, repairs and field reports against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import brute
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.topic_health import fields_of, topic_fields
from eventide.plans import topics
from eventide.plans.common import STREAM_TABLES, all_stream_tables
from eventide.session import load_table, new_work_dir
from eventide.sources.topics import TOPIC_SCHEMA
from eventide.streaming import ingest, queries
from eventide.streaming.consumers import ConsumerGroupJob
from eventide.streaming.funnel import PurchaseFunnelJob
from eventide.streaming.ordering import EventTimeOrderJob
from eventide.streaming.sessions import UserSessionsJob

UTC = dt.timezone.utc
both_folders = pytest.mark.parametrize("which", ["small_dir", "odd_dir"])


def in_parts(spark, raw, job):
    """Feed a table to new job objects in three parts by arrival; each repeats the end of the one before."""
    for epoch, (begin, end) in enumerate([("2026-01-01", "2026-02-03 06:00"), ("2026-02-03 05:50", "2026-02-04 01:30"), ("2026-02-04 01:00", "2027-01-01")]):
        job().process(raw.filter(F.col("broker_time").between(F.lit(begin).cast("timestamp"), F.lit(end).cast("timestamp"))), epoch)
    return job().results(spark)


@both_folders
def test_event_time_order(spark, request, which):
    folder = request.getfixturevalue(which)
    kept = [r for r in brute.periodic(brute.good_item_rows(folder)) if r["wm"] is None or r["ts"] > r["wm"]]
    kept.sort(key=lambda r: (r["ts"], r["bt"], r["partition_id"], r["offset_no"]))
    want = [(i, r["partition_id"], r["offset_no"], r["bt"], r["id"], r["name"], r["ts"]) for i, r in enumerate(kept)]
    columns = ["seq", "partition_id", "offset_no", F.unix_millis("broker_time"), "id", "name", "ts"]
    assert sorted(map(tuple, queries.event_time_order_job(spark, folder).select(*columns).collect())) == want
    if which == "small_dir":
        work = new_work_dir(spark, "test-order")
        got = in_parts(spark, load_table(spark, folder, "item_stream"), lambda: EventTimeOrderJob(work))
        assert sorted(map(tuple, got.select(*columns).collect())) == want


def user(key, body):
    named = (brute.text(key) or "").strip()
    if not named:
        body = brute.text(body) or ""
        obj = brute.load_object(body)
        if obj is not None:
            named = obj.get("uid") if isinstance(obj.get("uid"), str) else ""
        else:
            found = re.search(r"(?:^|\s)uid=(\S*)", body, re.IGNORECASE | re.ASCII)
            named = found[1] if found else ""
    return named.strip().lower() or None


@both_folders
def test_sessions(spark, request, which):
    folder = request.getfixturevalue(which)
    times = defaultdict(list)
    for r in brute.unique_rows(pd.read_parquet(f"{folder}/action_stream.parquet")).itertuples():
        times[user(r.msg_key, r.msg_value)].append(brute.ms(r.broker_time))
    want = []
    for name, at in times.items():
        if name is None:
            continue
        at.sort()
        begin = 0
        for i in range(1, len(at) + 1):
            if i == len(at) or at[i] - at[i - 1] >= 1_800_000:
                want.append((name, at[begin], at[i - 1], i - begin))
                begin = i
    columns = ["user_id", F.unix_millis("session_start"), F.unix_millis("session_end"), "actions"]
    assert sorted(map(tuple, queries.user_sessions_job(spark, folder).select(*columns).collect())) == sorted(want)
    if which == "small_dir":
        work = new_work_dir(spark, "test-sessions")
        got = in_parts(spark, load_table(spark, folder, "action_stream"), lambda: UserSessionsJob(work))
        assert sorted(map(tuple, got.select(*columns).collect())) == sorted(want)


def act(body):
    body = brute.text(body) or ""
    obj = brute.load_object(body)
    if obj is not None:
        return obj["act"].lower() if isinstance(obj.get("act"), str) else None
    found = re.search(r"(?:^|\s)act=(\S*)", body, re.IGNORECASE | re.ASCII)
    return found and found[1].lower()


class FunnelInOneCall(PurchaseFunnelJob):
    def results(self, spark, at_close=True):
        return self.funnel(spark)


@both_folders
def test_purchase_funnel(spark, request, which):
    folder = request.getfixturevalue(which)
    actions = defaultdict(list)
    for r in brute.unique_rows(pd.read_parquet(f"{folder}/action_stream.parquet")).itertuples():
        actions[user(r.msg_key, r.msg_value)].append((brute.ms(r.broker_time), r.partition_id, r.offset_no, act(r.msg_value)))
    actions.pop(None, None)
    days = defaultdict(lambda: [0, 0, 0, 0])
    for of_user in actions.values():
        before = None
        for at, _, _, what in sorted(of_user, key=lambda a: a[:3]):
            if before is None or at - before >= 1_800_000:
                day, stage = dt.datetime.fromtimestamp(at / 1000, UTC).date(), 0
                days[day][0] += 1
            if stage < 3 and what == ("view", "cart", "purchase")[stage]:
                stage += 1
                days[day][stage] += 1
            before = at
    want = sorted((day, *n) for day, n in days.items())
    assert all(n[3] > 0 for n in want)
    assert sorted(map(tuple, queries.purchase_funnel_job(spark, folder).collect())) == want
    if which == "small_dir":
        work = new_work_dir(spark, "test-funnel")
        assert sorted(map(tuple, in_parts(spark, load_table(spark, folder, "action_stream"), lambda: FunnelInOneCall(work)).collect())) == want


@both_folders
def test_consumer_groups(spark, request, which):
    folder = request.getfixturevalue(which)
    offsets = defaultdict(set)
    for name in STREAM_TABLES:
        for r in pd.read_parquet(f"{folder}/{name}.parquet").itertuples():
            offsets[r.topic, r.partition_id].add(r.offset_no)
    latest = {}
    for r in pd.read_parquet(f"{folder}/group_offsets.parquet").sort_values(["commit_time", "committed_offset"]).itertuples():
        latest[r.group_id, r.topic, r.partition_id] = r.committed_offset
    want = []
    for group, topic in {k[:2] for k in latest}:
        for (of, partition), held in offsets.items():
            if of == topic:
                position = latest.get((group, topic, partition))
                read = [x for x in held if position is None or x >= position]
                want.append((group, topic, partition, min(read, default=None), len(read), max(read) + 1 if read else position))

    work, history = new_work_dir(spark, "test-groups"), load_table(spark, folder, "group_offsets")
    stream = queries.all_topics_stream(spark, folder)
    job = ConsumerGroupJob(work, history)
    assert sorted(map(tuple, job.run(stream).collect()), key=str) == sorted(want, key=str)
    assert job.landed.read(spark).count() == sum(w[4] for w in want)
    again = ConsumerGroupJob(work, history).run(stream).collect()  # a restarted job
    assert [r for r in again if r.messages or r.start_offset is not None] == []
    assert {tuple(r)[:3] + (r.committed_offset,) for r in again} == {w[:3] + (w[5],) for w in want}


def test_consumer_groups_in_parts_and_after_a_reset(spark, small_dir):
    history = load_table(spark, small_dir, "group_offsets")
    raw = all_stream_tables(spark, small_dir, ["topic", "partition_id", "offset_no", "broker_time", "msg_key", "msg_value"]).persist()
    source = new_work_dir(spark, "test-parts")
    reader = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    key = ["group_id", "topic", "partition_id", "offset_no"]
    whole = ConsumerGroupJob(new_work_dir(spark, "test-whole"), history)
    whole.process(raw, 0)
    want = sorted(map(tuple, whole.landed.read(spark).select(*key).collect()))

    job = ConsumerGroupJob(new_work_dir(spark, "test-groups"), history)
    read = 0
    for part in range(2):  # the parts overlap, and the first one has later messages than the second
        raw.filter(f"offset_no % 5 {'>= 2' if part == 0 else '<= 2'}").coalesce(1).write.parquet(f"{source}/part-{part}")
        read += sum(r.messages for r in job.run(reader.parquet(source)).collect())
    assert sorted(map(tuple, job.landed.read(spark).select(*key).collect())) == want and read == len(want)

    moved = {(r.group_id, r.topic, r.partition_id): r for r in job.reset_to_time(raw, "2026-02-04 00:00:00").collect()}
    assert sum(r.reread for r in moved.values()) > 0
    for r in job.run(reader.parquet(source)).collect():
        if (reset := moved.get((r.group_id, r.topic, r.partition_id))) is not None:
            assert r.messages == reset.reread and r.committed_offset == reset.old_offset


OTHER_FORM = re.compile(r"([0-9-]+)[ T]([0-9:]+)(\.[0-9]+)?(Z| UTC)?", re.ASCII)


@both_folders
def test_repaired_dates(spark, request, which):
    folder = request.getfixturevalue(which)
    want, other = [], 0
    for r in brute.unique_rows(pd.read_parquet(f"{folder}/dated_stream.parquet")).itertuples():
        if brute.dated(r.msg_value)[0] is None:
            continue
        obj = brute.load_object(brute.text(r.msg_value) or "")
        form = OTHER_FORM.fullmatch(obj["date"]) if obj and isinstance(obj.get("date"), str) else None
        reason, value, name, at = brute.dated(json.dumps(dict(obj, date=f"{form[1]} {form[2]}"), default=str).encode()) if form else ("", 0, "", None)
        if reason is None:
            want.append((r.partition_id, r.offset_no, value, name, brute.ms(at), brute.ms(brute.round_up(at)), obj["date"]))
        else:
            other += 1
    columns = ["partition_id", "offset_no", "id", "name", F.unix_millis("event_time"), F.unix_millis("rounded_time"), "original_date"]
    job = ingest.IngestJob(new_work_dir(spark, "test-repair"), "dated")
    job.process(load_table(spark, folder, "dated_stream"), 0)
    good = job.results(spark).count()
    for _ in range(2):  # the second repair adds nothing
        assert sorted(map(tuple, job.repair_dates(spark).select(*columns).collect()), key=str) == sorted(want, key=str)
        assert job.results(spark).count() == good + len(want)
        assert job.quarantined(spark).count() == other


def test_fields_of_made_up_bodies():
    assert fields_of(' {"a": 1, "a": "x", "a": 2, " B": 1.0, "\\u0063": {"d": 1}} ') == [(" B", "number"), ("a", "integer"), ("a", "string"), ("c", "object")]
    assert fields_of('{"a": null, "b": [], "c": true, "d": 1e3}') == [("a", "null"), ("b", "array"), ("c", "boolean"), ("d", "number")]
    assert fields_of('{"\\ud800": 1}') == [("�", "integer")]
    assert fields_of("{}") == []
    assert [fields_of(x) for x in ("", "[1]", "7", '{"a": NaN}', '{"a": 1} x', '{"a": 1', "[" * 100_000)] == [None] * 7


def test_fields_of_many_bodies_need_no_new_parser(monkeypatch):
    monkeypatch.setattr(json, "JSONDecoder", None)  # one made for each body takes longer than reading it
    assert [fields_of(f'{{"a": {n}}}') for n in ("1", "1" * 5000)] == [[("a", "integer")]] * 2


@both_folders
def test_topic_fields(spark, request, which):
    folder = request.getfixturevalue(which)
    found, objects = defaultdict(list), defaultdict(int)
    for name in STREAM_TABLES:
        for r in brute.unique_rows(pd.read_parquet(f"{folder}/{name}.parquet")).itertuples():
            fields = fields_of(brute.text(r.msg_value) or "")
            objects[r.topic] += fields is not None
            for field in fields or []:
                found[r.topic, *field].append(brute.ms(r.broker_time))
    want = [(*k, len(at), len(at) / objects[k[0]], min(at), max(at)) for k, at in found.items()]
    got = topics.topic_field_report(spark, folder).select(
        "topic", "field", "json_type", "messages", "share", F.unix_millis("first_time"), F.unix_millis("last_time"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topic_fields(spark.createDataFrame([], TOPIC_SCHEMA)).count() == 0
