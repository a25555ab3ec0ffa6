"""Config history and silences against plain Python over small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from eventide.plans import feeds, topics
from eventide.session import load_table, new_work_dir
from eventide.streaming import ingest, queries


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_silences(spark, request, which):
    folder = request.getfixturevalue(which)
    times = defaultdict(list)
    for r in feeds.parse_item_records(spark, folder).filter("good AND name IS NOT NULL").collect():
        times[r.name].append(r.broker_time)
    end = max(r.broker_time for r in load_table(spark, folder, "item_stream").select("broker_time").collect())
    want = []
    for name, at in times.items():
        at.sort()
        for before, after in zip(at, [*at[1:], None], strict=True):
            ms = ((after or end) - before).total_seconds() * 1000
            if ms > 3_600_000:
                want.append((name, before, after, round(ms)))
    assert sorted(map(tuple, topics.silent_devices(spark, folder).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_config_history(spark, request, which):
    folder = request.getfixturevalue(which)
    records = feeds.parse_config_records(spark, folder).filter("good").collect()
    want = defaultdict(list)
    for r in sorted(records, key=lambda r: (r.broker_time, r.partition_id, r.offset_no)):
        stood = want[r.config_id]
        if stood and stood[-1][0] == r.config_name:
            stood[-1][2] += 1
        else:
            stood.append([r.config_name, r.broker_time, 1])
    flat = [(key, i + 1, name, at, stood[i + 1][1] if i + 1 < len(stood) else None, n)
            for key, stood in want.items() for i, (name, at, n) in enumerate(stood)]
    assert sorted(map(tuple, queries.config_history_job(spark, folder).collect()), key=str) == sorted(flat, key=str)
    if which == "small_dir":  # the same content in three parts that overlap and come out of order
        raw, job = load_table(spark, folder, "config_stream"), ingest.ConfigHistory(new_work_dir(spark, "test-history"))
        for epoch, part in enumerate(("offset_no % 3 = 1", "offset_no % 3 < 2", "offset_no % 3 = 2")):
            job.process(raw.filter(part), epoch)
        assert sorted(map(tuple, job.results(spark).collect()), key=str) == sorted(flat, key=str)
