"""Stream jobs over captured topics that are folders of files, and over topics without any message yet."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.streaming import queries

START = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("topic", pa.string()), ("partition_id", pa.int64()), ("offset_no", pa.int64()), ("broker_time", pa.timestamp("us", "UTC")),
                    ("time_type", pa.int32()), ("msg_key", pa.binary()), ("msg_value", pa.binary())])


def capture(tables, name, *files, first=0):
    """A topic table of one file per list of made-up bodies, which arrive a second apart."""
    folder = tables / f"{name}.parquet"
    folder.mkdir()
    at = first
    for k, bodies in enumerate(files):
        rows = []
        for body in bodies:
            rows.append(dict(zip(SCHEMA.names, (name, 0, at, START + dt.timedelta(seconds=at), 1, None, body.encode()), strict=True)))
            at += 1
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), folder / f"part-{k}.parquet")
    return str(tables)


def items(*seconds):
    return [f'{{"id": {s}, "name": "n{s}", "ts": {int(START.timestamp() + s) * 1000}}}' for s in seconds]


def test_live_config_join_reads_all_files_of_a_topic(spark, tmp_path):
    capture(tmp_path, "config_stream", ['{"id": "a", "name": "x"}'], ['{"id": "b", "name": "y"}'])
    tables = capture(tmp_path, "action_stream", ["one"], ["two"], first=10)
    rows = queries.config_join_live_stream(spark, tables).orderBy("offset_no").collect()
    assert [(r.action_value, r.config) for r in rows] == [("one", {"a": "x", "b": "y"}), ("two", {"a": "x", "b": "y"})]


def test_live_config_join_without_messages(spark, tmp_path):
    capture(tmp_path, "config_stream")
    found = queries.config_join_live_stream(spark, capture(tmp_path, "action_stream"))
    assert found.count() == 0 and found.columns[:4] == ["partition_id", "offset_no", "action_time", "action_value"]


def test_dated_records_land_from_all_files_of_a_topic(spark, tmp_path):
    body = '{{"id": {0}, "name": "n", "date": "2026-02-03 10:0{0}:00"}}'.format
    tables = capture(tmp_path, "dated_stream", [body(1)], [body(2), "broken"])
    rows = queries.ingest_dated_to_table(spark, tables).orderBy("offset_no").collect()
    assert [(r.offset_no, r.id, r.event_date) for r in rows] == [(0, 1, START.date()), (1, 2, START.date())]


@pytest.mark.parametrize("files", [[], [["broken"]]])
def test_dated_table_has_its_columns_without_good_records(spark, tmp_path, files):
    found = queries.ingest_dated_to_table(spark, capture(tmp_path, "dated_stream", *files))
    assert found.count() == 0
    assert found.dtypes == [("partition_id", "bigint"), ("offset_no", "bigint"), ("broker_time", "timestamp"), ("id", "int"),
                            ("name", "string"), ("event_time", "timestamp"), ("rounded_time", "timestamp"), ("event_date", "date")]


def test_item_records_land_from_all_files_of_a_topic(spark, tmp_path):
    rows = queries.ingest_items_to_table(spark, capture(tmp_path, "item_stream", items(1), items(2, 3))).collect()
    assert sorted((r.offset_no, r.id) for r in rows) == [(0, 1), (1, 2), (2, 3)]


def test_item_table_has_its_columns_without_good_records(spark, tmp_path):
    found = queries.ingest_items_to_table(spark, capture(tmp_path, "item_stream"))
    assert found.count() == 0
    assert found.dtypes == [("partition_id", "bigint"), ("offset_no", "bigint"), ("broker_time", "timestamp"), ("id", "int"),
                            ("name", "string"), ("ts", "bigint"), ("event_time", "timestamp"), ("event_date", "date")]


def test_native_window_sums_of_a_topic_in_files_and_of_an_empty_one(spark, tmp_path):
    sums = queries.native_watermark_window_sums(spark, capture(tmp_path, "item_stream", items(1, 2), items(6, 20)))
    assert sorted((r.records, r.sum_id) for r in sums.collect()) == [(1, 6), (2, 3)]
    (tmp_path / "none").mkdir()
    none = queries.native_watermark_window_sums(spark, capture(tmp_path / "none", "item_stream"))
    assert none.count() == 0 and none.columns == sums.columns


def test_two_phase_sink_of_a_topic_in_files_and_of_an_empty_one(spark, tmp_path):
    found = queries.two_phase_sink_job(spark, capture(tmp_path, "item_stream", ["a", "b"], ["c"]), size=2)
    assert sorted((r.batch_no, r["values"]) for r in found.collect()) == [(0, ["a", "b"]), (1, ["c"])]
    (tmp_path / "none").mkdir()
    none = queries.two_phase_sink_job(spark, capture(tmp_path / "none", "item_stream"))
    assert none.count() == 0 and none.columns == found.columns
