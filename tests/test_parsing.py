"""Parsing of the three JSON feeds against a plain-Python statement of the rules."""

from __future__ import annotations

import os

import pytest

import brute
from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.sources.topics import unique_messages


def _load(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_items_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _load(spark, folder, "item_stream")
    got = unique_messages(parse_items(raw)).select(
        "partition_id", "offset_no", "reason", "id", "name", "ts"
    ).toPandas()
    pdf = brute.unique_rows(raw.toPandas())
    want = {(r.partition_id, r.offset_no): brute.item(r.msg_value) for r in pdf.itertuples()}
    assert len(got) == len(want)
    bad = []
    for r in got.itertuples():
        w = want[(r.partition_id, r.offset_no)]
        g = (r.reason, None if r.id != r.id or r.id is None else int(r.id), r.name,
             None if r.ts != r.ts or r.ts is None else int(r.ts))
        if g != w:
            bad.append((g, w))
    assert not bad, bad[:10]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dated_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _load(spark, folder, "dated_stream")
    got = unique_messages(parse_dated_items(raw)).select(
        "partition_id", "offset_no", "reason", "id", "name", "event_time", "rounded_time"
    ).collect()
    pdf = brute.unique_rows(raw.toPandas())
    want = {(r.partition_id, r.offset_no): brute.dated(r.msg_value) for r in pdf.itertuples()}
    assert len(got) == len(want)
    bad = []
    for r in got:
        reason, i, name, t = want[(r.partition_id, r.offset_no)]
        et = None if r.event_time is None else r.event_time.replace(tzinfo=None)
        wt = None if t is None else t.replace(tzinfo=None)
        rt = None if r.rounded_time is None else r.rounded_time.replace(tzinfo=None)
        wr = None if t is None else brute.round_up(t).replace(tzinfo=None)
        if (r.reason, r.id, r.name, et, rt) != (reason, i, name, wt, wr):
            bad.append(((r.reason, r.id, r.name, et, rt), (reason, i, name, wt, wr)))
    assert not bad, bad[:10]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_config_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = _load(spark, folder, "config_stream")
    got = unique_messages(parse_config(raw)).select(
        "partition_id", "offset_no", "reason", "config_id", "config_name"
    ).collect()
    pdf = brute.unique_rows(raw.toPandas())
    want = {(r.partition_id, r.offset_no): brute.config(r.msg_value) for r in pdf.itertuples()}
    assert len(got) == len(want)
    bad = [((r.reason, r.config_id, r.config_name), want[(r.partition_id, r.offset_no)])
           for r in got if (r.reason, r.config_id, r.config_name) != want[(r.partition_id, r.offset_no)]]
    assert not bad, bad[:10]


def test_made_up_bodies(spark):
    # Bodies made up for this test, one per rule.
    bodies = [
        b'{"id":"5","name":7,"ts":"9"}', b'{"id":1,"ts":1,"extra":true}', b'{"name":"a","ts":1}',
        b'{"id":1}', b"nope", b"", None, b'{"id":5.9,"ts":1}', b'{"id":3000000000,"ts":1}',
        b'{"id":1,"id":2,"ts":1}', b'{"id":1,"ts":1} tail', b'  {"id":1,"ts":2}\n', b'{"id":1,"ts":1,"name":true}',
        b'{"id":1,"ts":1e3}', b'{"id":" 5","ts":1}', b'{"id":1,"ts":"-12"}', b'[{"id":1,"ts":1}]',
        b'{"id":1,"ts":99999999999999999999}', b'{"id":1,"name":"\\u00e9\xff","ts":3}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "offset_no long, msg_value binary")
    got = {r.offset_no: (r.reason, r.id, r.name, r.ts) for r in parse_items(df).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == brute.item(b), (b, got[i])
