"""Quality checks and approximate summaries, against brute force and their error bounds."""

from __future__ import annotations

import unicodedata

import pandas as pd

import brute
from eventide.plans import feeds, sketches


def test_guard_and_future(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        pdf = brute.unique_rows(pd.read_parquet(f"{folder}/item_stream.parquet"))
        want = {(r.partition_id, r.offset_no) for r in pdf.itertuples()
                if r.msg_value is not None and "55" in brute.text(r.msg_value)}
        got = {(r.partition_id, r.offset_no) for r in feeds.guard_flagged_records(spark, folder).collect()}
        assert got == want
    rows = brute.good_item_rows(small_dir)
    want = {(r["partition_id"], r["offset_no"]): r["ts"] - r["bt"] for r in rows if r["ts"] > r["bt"]}
    got = {(r.partition_id, r.offset_no): r.ahead_ms for r in feeds.future_dated_records(spark, small_dir).collect()}
    assert got == want


def test_spelling_variants(spark, small_dir):
    names = [r["name"] for r in brute.good_item_rows(small_dir)] + [r["name"] for r in brute.good_dated_rows(small_dir)]
    groups = {}
    for n in names:
        if n is not None:
            groups.setdefault(unicodedata.normalize("NFC", n).strip().lower(), []).append(n)
    want = {c: (len(set(v)), len(v), sorted(set(v))) for c, v in groups.items() if len(set(v)) > 1}
    got = {r.canonical: (r.spellings, r.records, list(r.spelling_list)) for r in feeds.name_spelling_variants(spark, small_dir).collect()}
    assert got == want


def _rank_ok(values, q, v, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= q * n <= hi + tol * n


def test_quantiles_within_rank_error(spark, small_dir):
    rows = brute.good_item_rows(small_dir)
    lags = {}
    for r in rows:
        lags.setdefault(r["bt"] - r["bt"] % brute.HOUR, []).append(r["bt"] - r["ts"])
    for r in sketches.lag_quantiles_per_hour(spark, small_dir).collect():
        h = int(r.hour.timestamp() * 1000)
        assert r.records == len(lags[h]) and r.max_lag == max(lags[h])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(lags[h], q, v, 0.01)
    behind, best = {}, None
    for r in rows:
        b = 0 if best is None else max(0, best - r["ts"])
        behind.setdefault(r["bt"] - r["bt"] % brute.HOUR, []).append(b)
        best = r["ts"] if best is None else max(best, r["ts"])
    for r in sketches.out_of_orderness_quantiles(spark, small_dir).collect():
        h = int(r.hour.timestamp() * 1000)
        assert r.records == len(behind[h]) and r.max_behind == max(behind[h])
        for q, v in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(behind[h], q, v, 0.001)


def test_heavy_hitters_and_distinct(spark, small_dir):
    rows = brute.good_item_rows(small_dir)
    counts = {}
    for r in rows:
        if r["name"] is not None:
            counts[r["name"]] = counts.get(r["name"], 0) + 1
    n = sum(counts.values())
    got = {r.name: r.est_records for r in sketches.heavy_hitter_names_approx(spark, small_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
    per_hour = {}
    for r in rows:
        per_hour.setdefault(r["ts"] - r["ts"] % brute.HOUR, set()).add(r["name"])
    for r in sketches.approx_distinct_names_per_hour(spark, small_dir).collect():
        true = len(per_hour[int(r.hour.timestamp() * 1000)] - {None})
        assert abs(r.distinct_names - true) <= 0.05 * true


def test_device_upload_delay_within_rank_error(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        delays = {}
        for r in brute.good_item_rows(folder):
            delays.setdefault(r["name"], []).append(r["bt"] - r["ts"])
        got = {}
        for r in sketches.device_upload_delay(spark, folder).collect():
            got[r.name] = r
            v = delays[r.name]
            assert r.records == len(v) and r.max_delay_ms == max(v)
            assert _rank_ok(v, 0.5, r.p50_delay_ms, 1e-4) and _rank_ok(v, 0.99, r.p99_delay_ms, 1e-4)
        assert set(got) == set(delays)
