"""Batches handed to a caller's writer in transactions, with attempts that fail."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventide.session import new_work_dir
from eventide.sources.topics import TOPIC_SCHEMA
from eventide.streaming.handoff import FolderWriter, TransactionalSinkJob

START = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)


def fails_once(folder, trap, at_commit):
    """A writer that stops at a batch, or at the commit, if a file named ``trap`` is there, and removes that file."""
    def stop_once():
        if os.path.exists(trap):
            os.remove(trap)
            raise RuntimeError("made-up failure")

    class FailsOnce(FolderWriter):  # defined here so that it travels to tasks with its code
        def write(self, transaction, batches):
            def checked():
                for i, batch in enumerate(batches):
                    if i == 3 and not at_commit:
                        stop_once()
                    yield batch
            return FolderWriter.write(self, transaction, checked())

        def commit(self, transaction, prepared):
            if at_commit:
                stop_once()
            FolderWriter.commit(self, transaction, prepared)

    return FailsOnce(folder, together=2)


def messages(spark, numbers):
    """Made-up messages; every seventh has no body and every eleventh holds the guarded text."""
    body = lambda i: None if i % 7 == 0 else bytearray(f"m{i} 55" if i % 11 == 0 else f"m{i * 1000}", "utf-8")
    return spark.createDataFrame([("t", 0, i, START + dt.timedelta(milliseconds=i), 1, None, body(i)) for i in numbers], TOPIC_SCHEMA)


@pytest.mark.parametrize("at_commit", [False, True])
def test_failed_attempts_leave_nothing_and_come_again(spark, tmp_path, at_commit):
    work, trap = new_work_dir(spark, "test-handoff"), str(tmp_path / "trap")
    target = str(tmp_path / "target")
    start = lambda: TransactionalSinkJob(work, fails_once(target, trap, at_commit), size=3)  # anew, as after a restart
    start().process(messages(spark, range(20)), 0)
    seen = start().writer.read(spark).count()
    open(trap, "w").close()
    with pytest.raises(Exception, match="made-up failure"):
        start().process(messages(spark, range(15, 50)), 1)
    assert start().writer.read(spark).count() == seen
    start().process(messages(spark, range(15, 50)), 1)
    start().close(spark)
    start().process(messages(spark, range(50, 60)), 2)  # goes on after a close
    start().close(spark)

    texts = [None if i % 7 == 0 else f"m{i * 1000}" for i in range(60) if i % 7 == 0 or i % 11 and "55" not in f"m{i * 1000}"]
    rows = start().writer.read(spark).orderBy("batch_no").collect()
    assert [(r.shard, r.batch_no, r["size"], r["values"]) for r in rows] == [
        (0, i // 3, len(texts[i:i + 3]), texts[i:i + 3]) for i in range(0, len(texts), 3)]
