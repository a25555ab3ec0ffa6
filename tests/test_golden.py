"""Hand-worked cases: out-of-order sums, hourly maxima, first-wins config and batch sizes.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from eventide.operators import batching, lateness, watermarks
from eventide.operators.parsing import parse_dated_items

BASE = dt.datetime(2020, 6, 1, tzinfo=dt.timezone.utc)


def _items(spark, rows):
    data = [("t", 0, seq, BASE + dt.timedelta(milliseconds=seq), i, n, ts) for seq, (i, n, ts) in enumerate(rows)]
    return spark.createDataFrame(data, "topic string, partition_id long, offset_no long, broker_time timestamp, id int, name string, ts long")


def test_out_of_order_sum_per_record_watermark(spark):
    rows = [(1, "a", 1000), (2, "b", 4000), (4, "c", 6000), (8, "d", 3000), (16, "e", 6999),
            (32, "f", 2000), (64, "g", 7000), (128, "h", 4500), (256, "i", 4600), (512, "j", 12000)]
    trace = watermarks.punctuated_trace(_items(spark, rows))
    late = {r.offset_no for r in trace.collect() if r.late}
    assert late == {5, 7, 8}
    sums = {r.window_start.replace(tzinfo=None): (r.sum_id, r.first_name, r.first_ts)
            for r in lateness.closed_window_sums(trace, 5000, 2000, floor_zero=True).collect()}
    epoch = dt.datetime(1970, 1, 1)
    assert sums == {epoch: (11, "a", 1000), epoch + dt.timedelta(seconds=5): (84, "c", 6000)}


def test_sum_keeps_64_bits_and_prints_32(spark):
    from eventide.operators.windows import tumbling_sum

    out = tumbling_sum(_items(spark, [(2147483647, "a", 10), (1, "b", 20)])).collect()[0]
    assert (out.sum_id, out.printed_sum) == (2147483648, -2147483648)


def _dated(spark, rows):
    bodies = [("t", 0, seq, BASE + dt.timedelta(seconds=seq),
               f'{{"id":{i},"name":"{n}","date":"{d}"}}'.encode()) for seq, (i, n, d) in enumerate(rows)]
    df = spark.createDataFrame(bodies, "topic string, partition_id long, offset_no long, broker_time timestamp, msg_value binary")
    return df


HOURLY = [(3, "a", "2020-06-01 10:00:45"), (7, "a", "2020-06-01 10:01:00"), (5, "b", "2020-06-01 10:59:59"),
          (9, "a", "2020-06-01 11:00:30"), (99, "a", "2020-06-01 09:40:00"), (2, "a", "2020-06-01 11:01:00"),
          (8, "a", "2020-06-01 12:30:00"), (4, "b", "2020-06-01 23:30:00")]


def test_hourly_maximum_24h(spark):
    good = parse_dated_items(_dated(spark, HOURLY)).filter("good")
    out = lateness.hourly_job_results(watermarks.rounded_trace(good)).collect()
    got = {(r.name, r.window_end.hour, r.max_id) for r in out}
    assert got == {("a", 11, 3), ("a", 12, 9), ("b", 12, 5), ("a", 13, 2), ("a", 14, 8)}


def test_hourly_lines_12h(spark):
    good = parse_dated_items(_dated(spark, HOURLY), clock="12h").filter("good")
    lines = sorted(r.line for r in lateness.hourly_job_results(watermarks.rounded_trace(good), clock="12h").collect())
    assert lines == sorted([
        "windEnd : 2020-06-01 11:00:00 maxId : 3", "windEnd : 2020-06-01 12:00:00 maxId : 9",
        "windEnd : 2020-06-01 12:00:00 maxId : 5", "windEnd : 2020-06-01 01:00:00 maxId : 2",
    ])


def test_batches_of_ten(spark):
    for n, sizes in [(0, []), (20, [10, 10]), (25, [10, 10, 5])]:
        data = [(0, i, BASE + dt.timedelta(seconds=i), f"r{i:02d}") for i in range(n)]
        df = spark.createDataFrame(data, "partition_id long, offset_no long, broker_time timestamp, value string")
        got = batching.number_batches(df).groupBy("batch_no").count().orderBy("batch_no").collect()
        assert [r["count"] for r in got] == sizes
