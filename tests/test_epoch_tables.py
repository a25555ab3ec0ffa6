"""Tables written per micro-batch keep their rows when old folders are merged."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from eventide.session import new_work_dir
from eventide.streaming.tables import EpochTable


@pytest.mark.parametrize("partition_by", [[], ["kind"]])
def test_old_folders_are_merged(spark, partition_by):
    path = new_work_dir(spark, "test-epochs")
    table, want = EpochTable(path, partition_by, merge_every=3), []

    def write(table, epoch, *values):
        rows = [(v, "even" if v % 2 == 0 else None) for v in values]
        table.write(spark.createDataFrame(rows, "value long, kind string"), epoch)
        want.extend((epoch, *r) for r in rows)

    def rows(**kwargs):
        return sorted(map(tuple, EpochTable(path, partition_by, merge_every=3).read(spark, **kwargs).select("epoch", "value", "kind").collect()), key=str)

    write(table, -1, 100)  # a correction besides the micro-batches
    for epoch in range(8):
        if epoch != 6:  # a merge that was left out is made up for by the next one
            write(table, epoch, epoch, 10 + epoch)
        assert rows() == sorted(want, key=str)
    write(table, 8)
    table = EpochTable(path, partition_by, merge_every=3)  # the job starts again
    for epoch in range(9, 16):
        write(table, epoch, epoch)
        table.write(spark.createDataFrame([(epoch, None if epoch % 2 else "even")], "value long, kind string"), epoch)  # repeated
        assert rows() == sorted(want, key=str)
    assert rows(before_epoch=5) == sorted((w for w in want if w[0] < 5), key=str)
    assert len(glob.glob(f"{path.removeprefix('file:')}/merged/up_to=*")) == 3
    # Folders of the first object were left as they are, as another one merged them; the second emptied its own.
    left = spark.read.parquet(f"{path}/batches").agg(F.sort_array(F.collect_set("span"))).first()[0]
    assert left == [-1, 0, 1, 2, 4, 5]


def test_few_files_for_each_value(spark):
    path = new_work_dir(spark, "test-epochs")
    table = EpochTable(path, ["day"], merge_every=1, gather=True)
    for epoch in range(3):
        table.write(spark.range(0, 600, 1, 8).select("id", (F.col("id") % 3).alias("day")), epoch)  # each of 8 tasks has all days
    for folder in ("batches/span=2", "merged/up_to=0"):
        files = glob.glob(f"{path.removeprefix('file:')}/{folder}/**/*.parquet", recursive=True)
        assert len(files) == 3
    assert table.read(spark).groupBy("epoch", "day").count().filter("count = 200").count() == 9


def test_nothing_written(spark):
    table = EpochTable(new_work_dir(spark, "test-epochs"))
    assert table.read(spark) is None
    table.write(spark.createDataFrame([], "value long"), 0)
    assert table.read(spark) is None
