"""Restart-safe tables written from ``foreachBatch``.

Structured Streaming replays a micro-batch with the same batch id after a failure, and runs
batch ``k`` only after batch ``k - 1`` has committed. Three shapes of state build on that:

* :class:`EpochTable` - a large output appended per batch into its own ``epoch=<k>`` folder,
  overwritten when the batch is replayed, so a replay never duplicates rows. Old folders are merged. Reading can
  collapse rows to one per key (the latest epoch wins), which makes the table an upsert sink.
* :class:`SnapshotState` - small job state (watermarks, open windows, config entries, pending
  rows). Batch ``k`` reads version ``k - 1`` and writes version ``k`` whole, so a replayed
  batch recomputes the same version from the same input.
* :class:`ReceivedOffsets` - which messages earlier batches have had, to leave out copies.

Folders live below the job's work folder, which must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from eventide.operators.cumulative import running
from eventide.streaming.files import path_exists


class EpochTable:
    """An append-per-batch table with idempotent replays and optional upsert-on-read.

    A micro-batch adds a folder, so a long-running job would leave ever more of them for readers to list.
    Once as many as ``merge_every`` are behind it, their rows are written together into few files, and the
    folders are emptied if this object wrote all of them. Numbers must not start anew in a table that is
    merged; ``None`` leaves all folders as they are. Rows of negative numbers stay apart too.
    With ``gather``, rows that are equal in ``partition_by`` come together before they are written, so that the
    number of files follows from the amount of data, and not from that of tasks times that of values.
    A reader that started before a merge may have to read again.
    """

    def __init__(self, path: str, partition_by: Sequence[str] = (), merge_every: int | None = 256, gather: bool = False):
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.merge_every = merge_every
        self.gather = gather
        self._own_spans: dict[int, bool] = {}

    def _span(self, number: int) -> str:
        return f"{self.path}/batches/span={number}"

    def _gathered(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by) if self.gather else df

    def write(self, df: DataFrame, epoch: int) -> None:
        span = int(epoch) // self.merge_every if self.merge_every else 0
        if span not in self._own_spans:
            self._own_spans[span] = not path_exists(df.sparkSession, self._span(span))
        out = self._gathered(df).withColumn("epoch", F.lit(int(epoch)).cast("long"))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by, "epoch").parquet(self._span(span))
        if self.merge_every and epoch % self.merge_every == 0 and span > 1:
            self._merge(df.sparkSession, span - 2)  # one span of micro-batches stays in between, as the latest can be repeated

    def _merged_up_to(self, spark: SparkSession) -> int:
        """The last span whose rows are in the merged files, or -1."""
        done = f"{self.path}/merges"
        return spark.read.parquet(done).agg(F.max("up_to")).first()[0] if path_exists(spark, done) else -1

    def _merge(self, spark: SparkSession, last: int) -> None:
        before = self._merged_up_to(spark)
        if before < last and path_exists(spark, f"{self.path}/batches"):
            rows = spark.read.parquet(f"{self.path}/batches").filter(F.col("span").between(before + 1, last)).drop("span")
            self._gathered(rows).write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.path}/merged/up_to={last}")
            # Readers turn to the merged rows with this one file, which comes after all of them.
            spark.createDataFrame([(last,)], "up_to long").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/merges/at={last}")
        for span in [n for n in self._own_spans if 0 <= n <= last]:
            if self._own_spans.pop(span):
                nothing = spark.createDataFrame([], "nothing int, epoch long")
                nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("epoch").parquet(self._span(span))

    def read(self, spark: SparkSession, before_epoch: int | None = None) -> DataFrame | None:
        """All rows with the number of their micro-batch in ``epoch``; None if nothing was ever written."""
        merged, df = self._merged_up_to(spark), None
        if path_exists(spark, f"{self.path}/batches"):
            df = spark.read.parquet(f"{self.path}/batches").filter((F.col("span") < 0) | (F.col("span") > merged)).drop("span")
        if merged >= 0:
            together = spark.read.parquet(f"{self.path}/merged").filter(F.col("up_to") <= merged).drop("up_to")
            df = together if df is None else df.unionByName(together)
        if df is not None and before_epoch is not None:
            df = df.filter(F.col("epoch") < F.lit(int(before_epoch)))
        return df

    def current(self, spark: SparkSession, key: Sequence[str]) -> DataFrame | None:
        """One row per key: the row written by the latest epoch (upsert semantics)."""
        df = self.read(spark)
        if df is None:
            return None
        latest = F.max("epoch").over(Window.partitionBy(*key))
        return df.withColumn("_latest", latest).filter(F.col("epoch") == F.col("_latest")).drop("_latest").dropDuplicates(list(key))


class SnapshotState:
    """Small state rewritten whole once per batch, versioned by batch id."""

    def __init__(self, path: str, schema: StructType | str):
        self.path = path.rstrip("/")
        self.schema = schema

    def _version(self, epoch: int) -> str:
        return f"{self.path}/v={int(epoch):012d}"

    def previous(self, spark: SparkSession, epoch: int) -> DataFrame:
        """The state left by batch ``epoch - 1`` (empty before the first batch)."""
        if epoch > 0 and path_exists(spark, self._version(epoch - 1)):
            return spark.read.schema(self.schema).parquet(self._version(epoch - 1))
        if epoch > 0 and path_exists(spark, self.path):
            raise RuntimeError(f"state version {epoch - 1} is missing below {self.path}")
        return spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(self._version(epoch))

    def last_epoch(self, spark: SparkSession) -> int | None:
        """The batch that wrote the newest version."""
        return spark.read.parquet(self.path).agg(F.max("v")).first()[0] if path_exists(spark, self.path) else None

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest version, for reading after the stream has stopped."""
        top = self.last_epoch(spark)
        return spark.createDataFrame([], self.schema) if top is None else spark.read.schema(self.schema).parquet(self._version(int(top)))


class ReceivedOffsets:
    """The offsets received so far, as one range for each stretch without a gap.

    A message that comes again, in the same micro-batch or any later one, is told by its offset
    alone, so nothing that was landed is read. The state grows with the gaps in the topics and
    not with their messages.
    """

    RANGES = "topic string, partition_id long, first_offset long, last_offset long"
    PARTITION = ["topic", "partition_id"]
    #: Offsets are compared in blocks of so many, so that a partition spreads over tasks.
    BLOCK = 4096

    def __init__(self, path: str):
        self.ranges = SnapshotState(path, self.RANGES)

    def take(self, messages: DataFrame, epoch: int) -> DataFrame:
        """The messages of a micro-batch that come for the first time, persisted; they now count as received.

        ``messages`` has topic, partition_id, offset_no and any further columns.
        """
        fresh = self.fresh(messages, epoch).persist()
        self.add(fresh, epoch)
        return fresh

    def fresh(self, messages: DataFrame, epoch: int) -> DataFrame:
        """The messages of a micro-batch that come for the first time; :meth:`add` has to follow."""
        if epoch == 0:  # nothing came before, so only a copy in its own block can precede a message, and one pass is enough
            in_block = Window.partitionBy(*self.PARTITION, self._block("offset_no")).orderBy("offset_no")
            rows = messages.withColumn("_reached", F.lag("offset_no").over(in_block))
            return rows.filter("_reached IS NULL OR _reached < offset_no").select(*messages.columns)
        before = self.ranges.previous(messages.sparkSession, epoch)
        received = before.select(*self.PARTITION, F.col("first_offset").alias("offset_no"), F.col("last_offset").alias("_last"), F.lit(False).alias("_message"))
        rows = messages.withColumn("_last", F.col("offset_no")).withColumn("_message", F.lit(True)).unionByName(received, allowMissingColumns=True)
        rows = running(rows, "_last", "max", ["offset_no", "_message"], self._block("offset_no"), "_reached", partition=self.PARTITION)
        return rows.filter("_message AND (_reached IS NULL OR _reached < offset_no)").select(*messages.columns)

    def add(self, fresh: DataFrame, epoch: int) -> None:
        """Count the fresh messages of a micro-batch, or what was made of each of them, as received."""
        in_block = Window.partitionBy(*self.PARTITION, "_block").orderBy("offset_no")
        keys = fresh.select(*self.PARTITION, "offset_no", self._block("offset_no").alias("_block"))
        runs = keys.withColumn("_run", F.col("offset_no") - F.row_number().over(in_block)).groupBy(*self.PARTITION, "_block", "_run").agg(
            F.min("offset_no").alias("first_offset"), F.max("offset_no").alias("last_offset")).drop("_block", "_run").persist()
        runs.count()  # joining reads the runs several times at once, and each executor would go through the messages for itself
        self.ranges.write(self._joined(runs.unionByName(self.ranges.previous(fresh.sparkSession, epoch))), epoch)
        runs.unpersist()

    def _block(self, offset: str) -> Column:
        return F.floor(F.col(offset) / self.BLOCK)

    def _joined(self, ranges: DataFrame) -> DataFrame:
        """Ranges that follow each other without a gap become one."""
        d = running(ranges, "last_offset", "max", ["first_offset"], self._block("first_offset"), "_before", partition=self.PARTITION)
        begins = F.when(F.coalesce(F.col("first_offset") > F.col("_before") + 1, F.lit(True)), F.col("first_offset"))
        d = running(d, begins, "max", ["first_offset"], self._block("first_offset"), "_first", partition=self.PARTITION, exclusive=False)
        return d.groupBy(*self.PARTITION, F.col("_first").alias("first_offset")).agg(F.max("last_offset").alias("last_offset"))
