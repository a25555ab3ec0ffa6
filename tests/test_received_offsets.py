"""Copies told by ranges of offsets, against a plain set of offsets."""

from __future__ import annotations

import random

from eventide.session import new_work_dir
from eventide.streaming.tables import ReceivedOffsets


def test_copies_in_any_later_batch_with_gaps_and_shuffled_arrival(spark):
    pick = random.Random(8)
    offsets = [(t, p, o) for t in "ab" for p in (0, 1) for o in range(0, 20_000, 7) if pick.random() < 0.1]
    offsets += [("a", 0, o) for o in range(4_000, 4_300)]  # a dense stretch over the edge of a block
    pick.shuffle(offsets)
    seen = set()
    path = new_work_dir(spark, "test-received")
    for epoch in range(4):
        batch = offsets[epoch::4] + pick.choices(offsets, k=400)  # with copies of any time, some twice
        frame = spark.createDataFrame([(*key, f"body {key}") for key in batch], "topic string, partition_id long, offset_no long, body string")
        for _ in range(2):  # a micro-batch that is repeated gives the same
            fresh = ReceivedOffsets(path).take(frame, epoch)
            got = [(r.topic, r.partition_id, r.offset_no) for r in fresh.collect()]
            assert len(got) == len(set(got))
            assert set(got) == set(batch) - seen
            assert all(r.body == f"body {(r.topic, r.partition_id, r.offset_no)}" for r in fresh.collect())
        seen |= set(batch)
        ranges = ReceivedOffsets(path).ranges.latest(spark).collect()
        assert sorted((r.topic, r.partition_id, o) for r in ranges for o in range(r.first_offset, r.last_offset + 1)) == sorted(seen)
        assert len(ranges) == sum((t, p, o - 1) not in seen for t, p, o in seen)  # one for each stretch without a gap


def test_no_messages(spark):
    none = spark.createDataFrame([], "topic string, partition_id long, offset_no long")
    received = ReceivedOffsets(new_work_dir(spark, "test-received"))
    assert received.take(none, 0).count() == 0 and received.ranges.latest(spark).count() == 0


def test_first_batch_reads_its_messages_once(spark):
    folder = new_work_dir(spark, "test-received")
    keys = [("a", 0, 5), ("a", 0, 5), ("a", 0, 4_096), ("a", None, 5), ("a", None, 5), ("a", 0, None), ("a", 0, None)]
    spark.createDataFrame(keys, "topic string, partition_id long, offset_no long").write.parquet(f"{folder}/messages")
    fresh = ReceivedOffsets(f"{folder}/received").fresh(spark.read.parquet(f"{folder}/messages"), 0)
    # messages without an offset can't be told apart, so all of them stay
    assert sorted(map(tuple, fresh.collect()), key=str) == sorted([keys[0], keys[2], keys[3], keys[5], keys[6]], key=str)
    assert fresh._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
