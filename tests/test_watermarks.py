"""Watermark traces, late data and the table forms of the windowed jobs, against brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import brute
from eventide.operators.watermarks import slowest_partition_trace
from eventide.plans import watermarks as W, windows


@pytest.fixture(scope="module")
def items(small_dir):
    return brute.good_item_rows(small_dir)


@pytest.fixture(scope="module")
def dated(small_dir):
    return brute.good_dated_rows(small_dir)


def _ms(t):
    return int(t.timestamp() * 1000)


def test_periodic_trace(spark, small_dir, items):
    want = {(r["partition_id"], r["offset_no"]): (r["wm"], r["ws"], r["late"]) for r in brute.periodic(items)}
    got = {(r.partition_id, r.offset_no): (r.watermark_before, r.window_start, r.late)
           for r in W.periodic_watermark_trace(spark, small_dir).collect()}
    assert got == want


def slowest_partition(rows, idle_ms, delay_ms=2000, period_ms=600):
    """Watermark per tick by going through every tick in turn."""
    waiting, own, last = sorted(rows, key=lambda r: r["bt"]), {}, {}
    reached, at, i = None, {}, 0
    for k in range(waiting[0]["bt"] // period_ms, waiting[-1]["bt"] // period_ms + 1):
        while i < len(waiting) and waiting[i]["bt"] // period_ms < k:
            r = waiting[i]
            p = r["partition_id"]
            own[p] = max(own.get(p, r["ts"]), r["ts"])
            last[p] = max(last.get(p, r["bt"]), r["bt"])
            i += 1
        active = [own[p] for p in own if last[p] > k * period_ms - idle_ms]
        if active:
            reached = max(min(active) - delay_ms, min(active) - delay_ms if reached is None else reached)
        at[k] = reached
    return at


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("idle_ms", [60_000, 500, 3_600_000])
def test_slowest_partition_trace(spark, request, which, idle_ms):
    folder = request.getfixturevalue(which)
    rows = brute.periodic(brute.good_item_rows(folder))
    at = slowest_partition(rows, idle_ms)
    want = {}
    for r in rows:
        wm = at[r["bt"] // 600]
        late = wm is not None and r["ws"] + 4999 <= wm
        assert r["late"] or not late
        want[r["partition_id"], r["offset_no"]] = (wm, r["ws"], late, r["late"] and not late)
    got = {(r.partition_id, r.offset_no): (r.watermark_before, r.window_start, r.late, r.saved)
           for r in W.partition_watermark_trace(spark, folder, idle_ms=idle_ms).collect()}
    assert got == want


def test_slowest_partition_of_no_records(spark):
    none = spark.createDataFrame([], "topic string, partition_id long, offset_no long, broker_time timestamp, ts long")
    assert slowest_partition_trace(none).count() == 0


def test_punctuated_trace(spark, small_dir, items):
    want = {(r["partition_id"], r["offset_no"]): (r["wm"], r["ws"], r["late"]) for r in brute.punctuated(items)}
    got = {(r.partition_id, r.offset_no): (r.watermark_before, r.window_start, r.late)
           for r in W.punctuated_watermark_trace(spark, small_dir).collect()}
    assert got == want


def test_rounded_trace(spark, small_dir, dated):
    want = {(r["partition_id"], r["offset_no"]): (r["wm"], r["ws"], r["late"]) for r in brute.rounded(dated)}
    got = {(r.partition_id, r.offset_no): (None if r.watermark_before is None else _ms(r.watermark_before),
                                           _ms(r.window_start), r.late)
           for r in W.rounded_watermark_trace(spark, small_dir).collect()}
    assert got == want


def test_closed_sums_periodic_and_punctuated(spark, small_dir, items):
    got = {_ms(r.window_start): (r.sum_id, r.printed_sum, r.first_name, r.first_ts)
           for r in W.out_of_order_sums(spark, small_dir).collect()}
    assert got == brute.closed_sums(brute.periodic(items))
    got = {_ms(r.window_start): (r.sum_id, r.printed_sum, r.first_name, r.first_ts)
           for r in W.five_second_sums_punctuated(spark, small_dir).collect()}
    assert got == brute.closed_sums(brute.punctuated(items), floor_zero=True)


def test_late_data_report_and_rate(spark, small_dir, items):
    trace = brute.periodic(items)
    final = max(r["ts"] for r in trace) - 2000
    want = {}
    for r in trace:
        k, l, ks, ls = want.get(r["ws"], (0, 0, 0, 0))
        want[r["ws"]] = (k + (not r["late"]), l + r["late"], ks + (0 if r["late"] else r["id"]), ls + (r["id"] if r["late"] else 0))
    got = {}
    for r in W.late_data_report(spark, small_dir).collect():
        ws = _ms(r.window_start)
        got[ws] = (r.kept, r.late, r.kept_sum, r.late_sum)
        assert r.closed == (final >= ws + 4999)
    assert got == want
    late = {(r["partition_id"], r["offset_no"]): r["wm"] - r["ts"] for r in trace if r["late"]}
    got_late = {(r.partition_id, r.offset_no): r.behind_ms for r in W.late_item_records(spark, small_dir).collect()}
    assert got_late == late
    rate = {}
    for r in trace:
        k = (r["bt"] - r["bt"] % brute.HOUR, r["partition_id"])
        n, l, mb = rate.get(k, (0, 0, None))
        if r["late"]:
            b = r["wm"] - r["ts"]
            mb = b if mb is None else max(mb, b)
        rate[k] = (n + 1, l + r["late"], mb)
    got_rate = {(_ms(r.hour), r.partition_id): (r.records, r.late, r.max_behind_ms)
                for r in W.late_rate_per_hour(spark, small_dir).collect()}
    assert got_rate == rate


def test_window_emit_times(spark, small_dir, items):
    trace = brute.periodic(items)
    emitted = sorted(brute.closed_sums(trace))
    tick_max = {}
    for r in trace:
        tick_max[r["tick"]] = max(tick_max.get(r["tick"], r["ts"]), r["ts"])
    want, best, pending = {}, None, list(emitted)
    for k in range(min(tick_max), max(tick_max) + 2):
        wm = None if best is None else best - 2000
        while pending and wm is not None and wm >= pending[0] + 5000 - 1:
            ws = pending.pop(0)
            want[ws] = (k * 600, k * 600 - (ws + 5000))
        if k in tick_max:
            best = tick_max[k] if best is None else max(best, tick_max[k])
    got = {_ms(r.window_start): (_ms(r.emit_time), r.emit_delay_ms) for r in W.window_emit_times(spark, small_dir).collect()}
    assert got == want


def test_watermark_progress(spark, small_dir, items):
    got = {_ms(r.minute): (r.records, r.watermark, r.skew_ms) for r in W.watermark_progress_per_minute(spark, small_dir).collect()}
    first = min(r["bt"] for r in items) // 60000 * 60000
    last = max(r["bt"] for r in items) // 60000 * 60000
    assert len(got) == (last - first) // 60000 + 1
    for m in range(first, last + 60000, 60000):
        rows = [r for r in items if r["bt"] < m + 60000]
        wm = max(r["ts"] for r in rows) - 2000
        n = sum(1 for r in items if m <= r["bt"] < m + 60000)
        assert got[m] == (n, wm, m + 60000 - wm)


@pytest.mark.parametrize("clock", ["24h", "12h"])
def test_hourly_job_table_form(spark, small_dir, clock):
    rows = brute.good_dated_rows(small_dir, clock)
    want = brute.hourly_job(brute.rounded(rows))
    fn = W.hourly_max_results if clock == "24h" else W.hourly_result_lines_12h
    got = {}
    for r in (fn(spark, small_dir, clock) if clock == "24h" else fn(spark, small_dir)).collect():
        got[(r.name, _ms(r.window_start))] = r.max_id
        end = dt.datetime.fromtimestamp(_ms(r.window_start) / 1000 + 3600, dt.timezone.utc)
        pattern = "%Y-%m-%d %H:%M:%S" if clock == "24h" else "%Y-%m-%d %I:%M:%S"
        assert r.line == f"windEnd : {end.strftime(pattern)} maxId : {r.max_id}"
    assert got == want


def test_hourly_max_by_name_counts_every_record(spark, small_dir, dated):
    want = {}
    for r in dated:
        k = (r["name"], r["rt"] - r["rt"] % brute.HOUR)
        want[k] = max(want.get(k, r["id"]), r["id"])
    got = {(r.name, _ms(r.window_start)): r.max_id for r in windows.hourly_max_by_name(spark, small_dir).collect()}
    assert got == want


def test_five_second_sums(spark, small_dir, items):
    want = {}
    for r in items:
        ws = r["ts"] - r["ts"] % 5000
        n, s, first = want.get(ws, (0, 0, r))
        want[ws] = (n + 1, s + r["id"], first)
    got = {_ms(r.window_start): (r.records, r.sum_id, r.printed_sum, r.first_name, r.first_ts)
           for r in windows.five_second_sums(spark, small_dir).collect()}
    assert got == {ws: (n, s, (s + 2**31) % 2**32 - 2**31, f["name"], f["ts"]) for ws, (n, s, f) in want.items()}


def test_hourly_late_impact(spark, small_dir, dated):
    trace = brute.rounded(dated)
    emitted = brute.hourly_job(trace)
    want = {}
    for r in trace:
        k = (r["name"], r["ws"])
        late, kept, allm = want.get(k, (0, None, None))
        if r["late"]:
            late += 1
        else:
            kept = r["id"] if kept is None else max(kept, r["id"])
        allm = r["id"] if allm is None else max(allm, r["id"])
        want[k] = (late, kept, allm)
    want = {k: (l, km, am, km is None or am > km, k in emitted) for k, (l, km, am) in want.items() if l > 0}
    got = {(r.name, _ms(r.window_start)): (r.late_records, r.kept_max, r.all_max, r.raised, r.emitted)
           for r in W.hourly_max_late_impact(spark, small_dir).collect()}
    assert got == want


def test_negative_delay_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        W.periodic_watermark_trace(spark, small_dir, delay_ms=-1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_dated_rate_per_hour(spark, request, which):
    folder = request.getfixturevalue(which)
    rate = {}
    for r in brute.rounded(brute.good_dated_rows(folder)):
        k = (r["bt"] - r["bt"] % brute.HOUR, r["partition_id"])
        n, l, mb = rate.get(k, (0, 0, None))
        if r["late"]:
            b = r["wm"] - r["rt"]
            mb = b if mb is None else max(mb, b)
        rate[k] = (n + 1, l + r["late"], mb)
    got = {}
    for r in W.late_dated_rate_per_hour(spark, folder).collect():
        got[(_ms(r.hour), r.partition_id)] = (r.records, r.late, r.max_behind_ms)
        assert r.late_share == r.late / r.records
    assert got == rate


def _brute_retries(folder, window_ms=5000):
    pdf = brute.unique_rows(pd.read_parquet(f"{folder}/item_stream.parquet"))
    pdf = pdf[pdf.msg_key.notna() & pdf.msg_value.notna()].sort_values("offset_no")
    last, out = {}, set()
    for r in pdf.itertuples():
        k = (r.partition_id, bytes(r.msg_key), bytes(r.msg_value))
        t = brute.ms(r.broker_time)
        if k in last and t - last[k] <= window_ms:
            out.add((r.partition_id, r.offset_no))
        last[k] = t
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_retry_window_sum_impact(spark, request, which):
    folder = request.getfixturevalue(which)
    retries = _brute_retries(folder)
    trace = brute.periodic(brute.good_item_rows(folder))
    sums = brute.closed_sums(trace)
    want = {}
    for r in trace:
        if not r["late"] and (r["partition_id"], r["offset_no"]) in retries and r["ws"] in sums:
            n, s = want.get(r["ws"], (0, 0))
            want[r["ws"]] = (n + 1, s + r["id"])
    want = {ws: (sums[ws][0], n, s, sums[ws][0] - s) for ws, (n, s) in want.items()}
    got = {_ms(r.window_start): (r.sum_id, r.retries, r.retry_sum, r.sum_without_retries)
           for r in W.retry_window_sum_impact(spark, folder).collect()}
    assert got == want and (which == "odd_dir" or len(want) > 0)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_late_records_by_name(spark, request, which):
    folder = request.getfixturevalue(which)
    items, dated = brute.good_item_rows(folder), brute.good_dated_rows(folder)
    want = {}
    for job, trace in (("five_second_sum", brute.periodic(items)), ("hourly_max", brute.rounded(dated))):
        for r in trace:
            n, l = want.get((job, r["name"]), (0, 0))
            want[(job, r["name"])] = (n + 1, l + r["late"])
    got = {}
    for r in W.late_records_by_name(spark, folder).collect():
        got[(r.job, r.name)] = (r.records, r.late)
        assert r.late_share == r.late / r.records
    assert got == want
