"""Topic and offset reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest

from eventide.plans import batches, topics

TABLES = ["item_stream", "dated_stream", "config_stream", "action_stream", "group_offsets"]
CASES = [
    ("replayed_message_report", topics.replayed_message_report, topics.REPLAYED_MESSAGES_SQL),
    ("latest_group_offsets", topics.latest_group_offsets, topics.LATEST_GROUP_OFFSETS_SQL),
    ("offset_gap_report", topics.offset_gap_report, topics.OFFSET_GAPS_SQL),
    ("producer_retry_duplicates", topics.producer_retry_duplicates, topics.PRODUCER_RETRIES_SQL),
    ("arrival_rate_per_minute", topics.arrival_rate_per_minute, topics.ARRIVAL_RATE_SQL),
    ("consumer_lag_per_partition", topics.consumer_lag_per_partition, topics.CONSUMER_LAG_SQL),
    ("batch_manifest", batches.batch_manifest, batches.BATCH_MANIFEST_SQL),
    ("final_partial_batches", batches.final_partial_batches, batches.FINAL_PARTIAL_BATCHES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1000)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    rows, cols = _duck(folder, sql)
    df = fn(spark, folder)
    assert sorted(df.columns) == sorted(cols)
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    want = sorted(tuple(_norm(v) for v in r) for r in rows)
    assert got == want
