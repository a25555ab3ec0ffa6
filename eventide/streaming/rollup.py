"""Hourly totals and peaks of the 5-second sums, in the stream that computes these."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import HOUR_MS, epoch_ms, floor_ms, from_epoch_ms
from eventide.streaming.jobs import OutOfOrderSumJob, scalar
from eventide.streaming.tables import EpochTable, SnapshotState


class HourlyRollupJob(OutOfOrderSumJob):
    """5-second sums, and for each hour their number, total and peak once all its windows are closed.

    Sums are written to a table as they are emitted. Hours that are not over are kept in state as
    what the sums so far add up to, so no sum is read again by a later micro-batch.
    """

    HOURS = "hour long, windows long, total_id long, peak struct<sum_id: long, earlier: long>"

    def __init__(self, work_dir: str, **options):
        super().__init__(work_dir, **options)
        if HOUR_MS % self.window_ms:
            raise ValueError("windows must divide an hour")
        self.hours = SnapshotState(f"{self.work_dir}/state/hours", self.HOURS)
        self.hourly = EpochTable(f"{self.work_dir}/hourly")

    @staticmethod
    def _by_hour(sums: DataFrame) -> DataFrame:
        start = epoch_ms(F.col("window_start"))
        return sums.select(floor_ms(start, HOUR_MS).alias("hour"), "sum_id", (-start).alias("earlier")).groupBy("hour").agg(
            F.count("*").alias("windows"), F.sum("sum_id").alias("total_id"), F.max(F.struct("sum_id", "earlier")).alias("peak"))

    @staticmethod
    def _merged(hours: DataFrame) -> DataFrame:
        return hours.groupBy("hour").agg(F.sum("windows").alias("windows"), F.sum("total_id").alias("total_id"), F.max("peak").alias("peak"))

    def _over(self, largest: int | None) -> Column:
        return F.coalesce(F.col("hour") + HOUR_MS - 1 <= F.lit(largest).cast("long") - self.delay_ms, F.lit(False))

    @staticmethod
    def _rows(hours: DataFrame) -> DataFrame:
        return hours.select(from_epoch_ms(F.col("hour")).alias("hour_start"), from_epoch_ms(F.col("hour") + HOUR_MS).alias("hour_end"),
                            "windows", "total_id", F.col("peak.sum_id").alias("peak_id"), from_epoch_ms(-F.col("peak.earlier")).alias("peak_start"))

    def emit(self, sums: DataFrame, largest: int | None, epoch: int) -> None:
        super().emit(sums, largest, epoch)
        hours = self._merged(self.hours.previous(sums.sparkSession, epoch).unionByName(self._by_hour(sums))).persist()
        over = self._over(largest)
        self.hourly.write(self._rows(hours.filter(over)), epoch)
        self.hours.write(hours.filter(~over), epoch)
        hours.unpersist()

    def hourly_results(self, spark: SparkSession) -> DataFrame:
        """Hours that are over, with those that the end of the feed completes."""
        largest = scalar(self.tick_state.latest(spark).agg(F.max("_tmax").alias("m")), "m")
        last_sums = self._sums(self.open_state.latest(spark).filter(self._closed(largest)))
        hours = self._merged(self.hours.latest(spark).unionByName(self._by_hour(last_sums)))
        rest, out = self._rows(hours.filter(self._over(largest))), self.hourly.read(spark)
        return rest if out is None else out.select(*rest.columns).unionByName(rest)
