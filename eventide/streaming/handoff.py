"""Handing completed batches to a writer of the caller's own, in transactions.

:class:`BatchWriter` is what a caller implements. Tasks give it their batches and return what it has
prepared; only when all of them have succeeded is the whole transaction committed, in one step. An
attempt that fails is aborted, and the micro-batch is repeated under the same transaction number.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from eventide.streaming.jobs import BatchedSinkJob

BATCH_COLUMNS = "shard int, batch_no long, size int, values array<string>"


class BatchWriter:
    """Receives batches as lists of texts. A copy of it runs in each task, and one more commits.

    Transaction numbers only grow. One can be committed again after a restart, with the same
    batches, and then has to replace itself.
    """

    def write(self, transaction: int, batches: Iterator[tuple[int, int, list[str | None]]]) -> Any:
        """Take (shard, batch_no, texts), by ascending batch_no in each shard, and return what ``commit`` needs.

        Nothing may be visible yet. If this raises, it should leave nothing behind.
        """
        raise NotImplementedError

    def commit(self, transaction: int, prepared: list[Any]) -> None:
        """Make all that the tasks have prepared visible at once."""
        raise NotImplementedError

    def abort(self, transaction: int, prepared: list[Any]) -> None:
        """Drop what successful tasks have prepared, because another one failed."""
        raise NotImplementedError


@dataclass
class Prepared(WriterCommitMessage):
    part: Any


def hand_over(batches: DataFrame, writer: BatchWriter, transaction: int) -> None:
    """Give ``batches`` (shard, batch_no, values) to ``writer`` in one transaction."""

    class TransactionWriter(DataSourceWriter):
        def write(self, rows: Iterator) -> Prepared:
            return Prepared(writer.write(transaction, ((r["shard"], r["batch_no"], r["values"]) for r in rows)))

        def commit(self, messages: list) -> None:
            writer.commit(transaction, [m.part for m in messages if m is not None])

        def abort(self, messages: list) -> None:
            writer.abort(transaction, [m.part for m in messages if m is not None])

    class BatchTarget(DataSource):
        @classmethod
        def name(cls) -> str:
            return "eventide_batches"

        def writer(self, schema: Any, overwrite: bool) -> DataSourceWriter:
            return TransactionWriter()

    for session in (batches.sparkSession, SparkSession.active()):  # after a stream has run, they can differ
        session.dataSource.register(BatchTarget)
    ordered = batches.select("shard", "batch_no", "values").repartitionByRange("shard", "batch_no").sortWithinPartitions("shard", "batch_no")
    ordered.write.format(BatchTarget.name()).mode("append").save()


class FolderWriter(BatchWriter):
    """Writes batches to Parquet files in a shared folder; a list of files makes a transaction visible."""

    SCHEMA = pa.schema([("shard", pa.int32()), ("batch_no", pa.int64()), ("values", pa.list_(pa.string()))])

    def __init__(self, folder: str, together: int = 1_000):
        self.folder, self.together = folder.rstrip("/"), together

    def _at(self, name: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", f"{self.folder}/{name}"))

    def write(self, transaction: int, batches: Iterator[tuple[int, int, list[str | None]]]) -> str | None:
        name, file, waiting = f"{transaction}-{uuid.uuid4().hex}.parquet", None, []

        def put() -> None:
            file.write_table(pa.Table.from_pylist([dict(zip(self.SCHEMA.names, b, strict=True)) for b in waiting], self.SCHEMA))
            waiting.clear()

        try:
            for batch in batches:
                if file is None:
                    store, path = self._at("batches")
                    store.create_dir(path)
                    file = pq.ParquetWriter(f"{path}/{name}", self.SCHEMA, filesystem=store)
                waiting.append(batch)
                if len(waiting) == self.together:
                    put()
            if waiting:
                put()
        except BaseException:
            if file is not None:
                file.close()
                self.abort(transaction, [name])
            raise
        if file is None:
            return None
        file.close()
        return name

    def commit(self, transaction: int, prepared: list[str | None]) -> None:
        store, path = self._at("commits")
        store.create_dir(path)
        hidden = f"{path}/_{uuid.uuid4().hex}"  # readers skip names that begin with an underscore
        with store.open_output_stream(hidden) as file:
            file.write("".join(json.dumps({"transaction": transaction, "file": p}) + "\n" for p in prepared if p).encode())
        store.move(hidden, f"{path}/{transaction}.json")

    def abort(self, transaction: int, prepared: list[str | None]) -> None:
        for name in filter(None, prepared):
            store, path = self._at(f"batches/{name}")
            store.delete_file(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """All visible batches: shard, batch_no, size and values. A batch that was handed over again counts as it came last."""
        if any(store.get_file_info(path).type == fs.FileType.NotFound for store, path in map(self._at, ("commits", "batches"))):
            return spark.createDataFrame([], BATCH_COLUMNS)  # nothing was handed over yet
        commits = spark.read.schema("transaction long, file string").json(f"{self.folder}/commits")
        rows = spark.read.schema("shard int, batch_no long, values array<string>").parquet(f"{self.folder}/batches")
        seen = rows.withColumn("file", F.col("_metadata.file_name")).join(commits, "file")
        latest = seen.groupBy("shard", "batch_no").agg(F.max_by("values", "transaction").alias("values"))
        return latest.select("shard", "batch_no", F.size("values").alias("size"), "values")


class TransactionalSinkJob(BatchedSinkJob):
    """The batches of :class:`BatchedSinkJob`, each handed as one list of texts to the caller's ``writer``.

    A micro-batch is one transaction. If it fails before its commit, the writer is told to abort and
    the restarted job hands the same batches over again. The partial batch that :meth:`close` hands
    over comes again, complete, if the job goes on later.
    """

    def __init__(self, work_dir: str, writer: BatchWriter, **options: Any):
        super().__init__(work_dir, **options)
        self.writer = writer

    def deliver(self, rows: DataFrame, epoch: int, closing: bool = False) -> None:
        lists = rows.groupBy("shard", "batch_no").agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("values"))
        hand_over(lists.withColumn("values", F.col("values.value")), self.writer, 2 * epoch + closing)
