"""Consumer groups that read topics from their committed positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions.timefmt import utc_instant
from eventide.session import checkpointed
from eventide.sources.offsets import POSITION_KEY, latest_positions
from eventide.sources.topics import unique_messages
from eventide.streaming.jobs import run
from eventide.streaming.tables import EpochTable, ReceivedOffsets

COMMIT_COLUMNS = [*POSITION_KEY, "committed_offset", "commit_time"]
OUTCOME = "group_id string, topic string, partition_id long, start_offset long, messages long, committed_offset long"


class ConsumerGroupJob:
    """Lands what each group has not read yet, then commits how far it got.

    One stream reads the topics for all groups. Its checkpoint tells what has been read, so a run goes on where
    the last one stopped, and a micro-batch that failed is repeated under its number and replaces
    what it had written. Committed positions only say where a group begins. Setting groups back
    therefore starts a new checkpoint, from which each group skips what lies before its position.

    ``history`` holds the commits made before; the job adds its own to tables below ``work_dir``.
    """

    def __init__(self, work_dir: str, history: DataFrame):
        self.work_dir = work_dir.rstrip("/")
        self.history = history.select(*COMMIT_COLUMNS)
        self.landed = EpochTable(f"{self.work_dir}/landed", partition_by=["resets"], merge_every=None)
        self.progress = EpochTable(f"{self.work_dir}/progress", partition_by=["resets"], merge_every=None)
        self.resets = EpochTable(f"{self.work_dir}/resets")

    def all_commits(self, own: Column | None = None) -> DataFrame:
        """Commit history with this job's resets and its own commits, or those of them for which ``own`` is true."""
        spark, commits = self.history.sparkSession, self.history
        resets, progress = self.resets.read(spark), self.progress.read(spark)
        if resets is not None:
            commits = commits.unionByName(resets.select(*COMMIT_COLUMNS))
        if progress is not None:
            made = progress.filter("messages > 0") if own is None else progress.filter("messages > 0").filter(own)
            commits = commits.unionByName(made.select(*COMMIT_COLUMNS))
        return commits

    def _resets_so_far(self) -> int:
        done = self.resets.read(self.history.sparkSession)
        return 0 if done is None else done.agg(F.max("epoch")).first()[0] + 1

    def run(self, stream: DataFrame) -> DataFrame:
        """Read the messages of ``stream`` to their end for every group and topic of the commit history.

        Returns group_id, topic, partition_id, start_offset (of the first message read, or null),
        messages (how many were read) and committed_offset for each partition that holds a message.
        """
        spark, resets = self.history.sparkSession, self._resets_so_far()
        progress = self.progress.read(spark)
        last = None if progress is None else progress.filter(F.col("resets") == resets).agg(F.max("epoch")).first()[0]
        query = run(stream, lambda batch, epoch: self.process(batch, epoch, resets), f"{self.work_dir}/checkpoint/{resets}")
        query.awaitTermination()

        progress = self.progress.read(spark)
        if progress is None:
            return spark.createDataFrame([], OUTCOME)
        now = (F.col("resets") == resets) & (F.col("epoch") > F.lit(-1 if last is None else last))
        return progress.groupBy(*POSITION_KEY).agg(
            F.min(F.when(now, F.col("start_offset"))).alias("start_offset"),
            F.coalesce(F.sum(F.when(now, F.col("messages"))), F.lit(0)).alias("messages"),
            F.max_by("committed_offset", F.struct("resets", "epoch")).alias("committed_offset"))

    def process(self, batch: DataFrame, epoch: int, resets: int = 0) -> None:
        """Land a micro-batch for every group that has yet to read it, then commit. ``resets`` were made before."""
        spark, number = batch.sparkSession, F.lit(resets)
        before_reset = F.col("resets") < resets
        commits = checkpointed(self.all_commits(before_reset | (F.col("epoch") < epoch)))
        readers = commits.select("group_id", "topic").distinct()
        begin = latest_positions(self.all_commits(before_reset)).select(*POSITION_KEY, F.col("committed_offset").alias("begin"))

        fresh = ReceivedOffsets(f"{self.work_dir}/state/received-{resets}").take(batch, epoch)
        unread = fresh.join(readers, "topic").join(begin, POSITION_KEY, "left").filter("begin IS NULL OR offset_no >= begin").drop("begin")
        self.landed.write(unread.withColumn("resets", number), epoch)
        fresh.unpersist()

        landed = self.landed.read(spark)
        now = unread if landed is None else landed.filter((F.col("resets") == resets) & (F.col("epoch") == epoch))  # no table: nothing was read
        read = now.groupBy(*POSITION_KEY).agg(
            F.min("offset_no").alias("start_offset"), F.count("*").alias("messages"), (F.max("offset_no") + 1).alias("end"))
        reached = latest_positions(commits).select(*POSITION_KEY, F.col("committed_offset").alias("reached"))
        held = batch.select("topic", "partition_id").distinct().join(readers, "topic")
        outcome = held.join(read, POSITION_KEY, "left").join(reached, POSITION_KEY, "left").select(
            *POSITION_KEY, "start_offset", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
            F.greatest("end", "reached").alias("committed_offset"))
        self.progress.write(self._later(outcome, commits).withColumn("resets", number), epoch)

    @staticmethod
    def _later(positions: DataFrame, commits: DataFrame) -> DataFrame:
        """Add a ``commit_time`` later than all earlier commits of the group."""
        last = commits.groupBy("group_id").agg(F.max("commit_time").alias("_last"))
        later = F.greatest(F.current_timestamp(), F.col("_last") + F.expr("INTERVAL 1 MILLISECOND"))
        return positions.join(last, "group_id").withColumn("commit_time", later).drop("_last")

    def reset_to_time(self, messages: DataFrame, to_time) -> DataFrame:
        """Set all groups to the first messages that arrived at ``to_time`` or later.

        Returns group_id, topic, partition_id, old_offset, new_offset, and how many of ``messages``
        will be read again or skipped, for each committed partition that holds a message. A
        partition without later messages is set to its end. Positions that change are committed.
        """
        commits = checkpointed(self.all_commits())
        arrived = unique_messages(messages.select("topic", "partition_id", "offset_no", "broker_time"))
        starts = arrived.groupBy("topic", "partition_id").agg(F.coalesce(
            F.min(F.when(F.col("broker_time") >= utc_instant(to_time), F.col("offset_no"))), F.max("offset_no") + 1).alias("new_offset"))
        moves = latest_positions(commits).select(*POSITION_KEY, F.col("committed_offset").alias("old_offset")).join(starts, ["topic", "partition_id"])
        passed = lambda begin, end: F.count_if((F.col("offset_no") >= F.col(begin)) & (F.col("offset_no") < F.col(end)))
        outcome = checkpointed(arrived.join(moves, ["topic", "partition_id"]).groupBy(*POSITION_KEY, "old_offset", "new_offset").agg(
            passed("new_offset", "old_offset").alias("reread"), passed("old_offset", "new_offset").alias("skipped")))
        moved = outcome.filter("old_offset != new_offset").withColumnRenamed("new_offset", "committed_offset")
        self.resets.write(self._later(moved, commits).select(*COMMIT_COLUMNS), self._resets_so_far())
        return outcome
