"""Config entries, visibility and batch numbering against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import brute
from eventide.operators import batching
from eventide.plans import batches, config


def _config_rows(folder):
    pdf = brute.unique_rows(pd.read_parquet(f"{folder}/config_stream.parquet"))
    rows = []
    for r in pdf.itertuples():
        reason, key, name = brute.config(r.msg_value)
        if reason is None:
            rows.append({"topic": r.topic, "partition_id": r.partition_id, "offset_no": r.offset_no,
                         "bt": brute.ms(r.broker_time), "id": key, "name": name})
    rows.sort(key=lambda d: (d["bt"], d["partition_id"], d["offset_no"]))
    return rows


def _firsts(rows):
    first, count = {}, {}
    for r in rows:
        first.setdefault(r["id"], r)
        count[r["id"]] = count.get(r["id"], 0) + 1
    return first, count


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_first_and_last_wins(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _config_rows(folder)
    first, count = _firsts(rows)
    got = {r.config_id: (r.config_name, r.first_offset, r.ignored) for r in config.config_first_wins(spark, folder).collect()}
    assert got == {k: (v["name"], v["offset_no"], count[k] - 1) for k, v in first.items()}
    last = {}
    for r in rows:
        last[r["id"]] = r
    got = {r.config_id: (r.config_name, r.last_offset, r.versions) for r in config.config_last_wins(spark, folder).collect()}
    assert got == {k: (v["name"], v["offset_no"], count[k]) for k, v in last.items()}
    ignored = {(r["partition_id"], r["offset_no"]): (r["name"], first[r["id"]]["name"], r["name"] != first[r["id"]]["name"])
               for r in rows if r is not first[r["id"]]}
    got = {(r.partition_id, r.offset_no): (r.config_name, r.kept_name, r.differs)
           for r in config.ignored_config_updates(spark, folder).collect()}
    assert got == ignored


def test_as_of_only_adds(spark, small_dir):
    early = {r.config_id: r.config_name for r in config.config_as_of_time(spark, small_dir, "2026-02-02 06:00:00").collect()}
    late = {r.config_id: r.config_name for r in config.config_as_of_time(spark, small_dir, "2026-02-04 06:00:00").collect()}
    assert set(early) <= set(late)
    assert all(late[k] == v for k, v in early.items())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_visible_config(spark, request, which):
    folder = request.getfixturevalue(which)
    first, _ = _firsts(_config_rows(folder))
    entries = sorted(first.values(), key=lambda r: (r["bt"], r["topic"], r["partition_id"], r["offset_no"]))
    acts = brute.unique_rows(pd.read_parquet(f"{folder}/action_stream.parquet"))
    want, pairs = {}, 0
    for a in acts.itertuples():
        key = (brute.ms(a.broker_time), a.topic, a.partition_id, a.offset_no)
        seen = {e["id"]: e["name"] for e in entries if (e["bt"], e["topic"], e["partition_id"], e["offset_no"]) < key}
        want[(a.partition_id, a.offset_no)] = (brute.text(a.msg_value), seen)
        pairs += max(1, len(seen))
    got = {(r.partition_id, r.offset_no): (r.action_value, dict(r.config)) for r in config.events_with_visible_config(spark, folder).collect()}
    assert got == want
    assert config.config_broadcast_pairs(spark, folder).count() == pairs


def _messages(folder, table="item_stream"):
    pdf = brute.unique_rows(pd.read_parquet(f"{folder}/{table}.parquet"))
    rows = [{"partition_id": r.partition_id, "offset_no": r.offset_no, "bt": brute.ms(r.broker_time),
             "value": brute.text(r.msg_value), "bytes": 0 if r.msg_value is None else len(r.msg_value)} for r in pdf.itertuples()]
    rows.sort(key=lambda d: (d["bt"], d["partition_id"], d["offset_no"]))
    return rows


@pytest.mark.parametrize("shards", [1, 3])
def test_count_batches(spark, small_dir, shards):
    seen, want = {}, {}
    for r in _messages(small_dir):
        s = r["partition_id"] % shards
        n = seen.get(s, 0)
        seen[s] = n + 1
        want[(s, n // 10, n % 10)] = (r["partition_id"], r["offset_no"], r["value"])
    got = {(r.shard, r.batch_no, r.pos): (r.partition_id, r.offset_no, r.value)
           for r in batches.count_batches(spark, small_dir, shards=shards).collect()}
    assert got == want
    partial = {r.shard: (r.batch_no, r.size) for r in batches.final_partial_batches(spark, small_dir, shards=shards).collect()}
    assert partial == {s: (n // 10, n % 10) for s, n in seen.items() if n % 10}
    manifest = batches.batch_manifest(spark, small_dir, shards=shards).collect()
    assert sum(r.size for r in manifest) == sum(seen.values())
    assert all(r.complete == (r.size == 10) for r in manifest)


def _canonical(key):
    c = key.strip(" ")
    s = c.lstrip("0")
    return "0" if c and not s else s


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_config_key_variants(spark, request, which):
    folder = request.getfixturevalue(which)
    first, count = _firsts(_config_rows(folder))
    groups = {}
    for k, v in first.items():
        if k is not None:
            groups.setdefault(_canonical(k), []).append((k, v["name"], count[k]))
    want = {}
    for c, g in groups.items():
        if len(g) > 1:
            g.sort()
            want[c] = (len(g), sum(n for _, _, n in g), [(k, name) for k, name, _ in g], len({name for _, name, _ in g}) > 1)
    got = {r.canonical_id: (r.spellings, r.records, [(k.config_id, k.config_name) for k in r.keys], r.names_differ)
           for r in config.config_key_variants(spark, folder).collect()}
    assert got == want


def test_numbering_shuffles_bodies_once_and_leaves_out_copies(spark, capsys):
    rows = [("t", i % 2, i, dt.datetime(2026, 2, 3, 0, 0, i), f"m{i}".encode()) for i in range(12)]
    messages = spark.createDataFrame(rows + rows[3:7], "topic string, partition_id long, offset_no long, broker_time timestamp, msg_value binary")
    found = batching.count_batches(messages, size=5)
    assert sorted((r.batch_no, r.pos, r.value) for r in found.collect()) == [(i // 5, i % 5, f"m{i}") for i in range(12)]
    found.explain()
    assert "Exchange hashpartitioning(topic" not in capsys.readouterr().out
