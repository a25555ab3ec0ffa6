"""Landing feeds into typed tables, and keeping result tables current from a stream.

* :class:`IngestJob` lands good records into a table partitioned by event date and bad ones
  into a quarantine table, once per message across capture copies and restarts.
* :class:`FirstWinsConfigTable` inserts config keys not yet present (insert-only merge).
* :class:`HourlyMaxResults` upserts hourly maxima per (name, window_start).
* :class:`UpsertSink` upserts rows on a key, so re-sent batches overwrite themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventide.functions.timefmt import HOUR_MS, MINUTE_MS, epoch_ms, floor_ms, from_epoch_ms
from eventide.operators import config as cfg
from eventide.operators.parsing import parse_config, parse_dated_items, parse_items
from eventide.operators.watermarks import arrival_block, exact_div
from eventide.plans.common import CONFIG_COLUMNS
from eventide.session import checkpointed
from eventide.sources.topics import MESSAGE_KEY, unique_messages
from eventide.streaming.jobs import QUARANTINE_COLUMNS
from eventide.streaming.tables import EpochTable, ReceivedOffsets, SnapshotState

ITEM_TABLE_COLUMNS = ["partition_id", "offset_no", "broker_time", "id", "name", "ts", "event_time", "event_date"]
DATED_TABLE_COLUMNS = ["partition_id", "offset_no", "broker_time", "id", "name", "event_time", "rounded_time", "event_date"]
REPAIRED_COLUMNS = ["partition_id", "offset_no", "broker_time", "id", "name", "event_time", "rounded_time", "original_date"]


class IngestJob:
    """Typed landing of one feed (``kind`` = ``"items"`` or ``"dated"``), exactly once per message.

    A message already received, in this or an earlier micro-batch (a capture copy delivered again), is
    skipped before it is parsed. The event date is that of the UTC day.
    """

    def __init__(self, work_dir: str, kind: str = "items"):
        if kind not in ("items", "dated"):
            raise ValueError("kind must be 'items' or 'dated'")
        self.work_dir = work_dir.rstrip("/")
        self.kind = kind
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.table = EpochTable(f"{self.work_dir}/table", partition_by=["event_date"], gather=True)
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")
        self.repaired = EpochTable(f"{self.work_dir}/repaired")

    def _with_date(self, parsed: DataFrame) -> DataFrame:
        day = exact_div(epoch_ms(F.col("event_time")), 86_400_000)
        in_calendar = day.between(-719_162, 2_932_896)  # years 1 to 9999, which any reader of dates knows
        return parsed.withColumn("event_date", F.when(in_calendar, F.date_from_unix_date(day.cast("int"))))

    def process(self, batch: DataFrame, epoch: int) -> None:
        fresh = self.received.fresh(batch.select(*MESSAGE_KEY, "broker_time", "msg_value"), epoch)
        parsed = self._with_date(parse_items(fresh) if self.kind == "items" else parse_dated_items(fresh))
        columns = ITEM_TABLE_COLUMNS if self.kind == "items" else DATED_TABLE_COLUMNS
        # Only what the two tables take is kept meanwhile: no raw bodies, and the text of bad records alone.
        parsed = parsed.withColumn("value", F.when(~F.col("good"), F.col("value"))).select(*dict.fromkeys([*QUARANTINE_COLUMNS, *columns, "good"])).persist()
        self.table.write(parsed.filter("good").select(*columns), epoch)
        self.quarantine.write(parsed.filter("NOT good").select(*QUARANTINE_COLUMNS), epoch)
        self.received.add(parsed, epoch)
        parsed.unpersist()

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Bad records that have not been repaired."""
        bad, repaired = self.quarantine.read(spark), self.repaired.read(spark)
        if bad is None:
            return spark.createDataFrame([], "topic string, partition_id long, offset_no long, broker_time timestamp, reason string, value string")
        bad = bad.select(*QUARANTINE_COLUMNS)
        return bad if repaired is None else bad.join(repaired.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")

    def repair_dates(self, spark: SparkSession) -> DataFrame:
        """Move quarantined records with a sound date in another form to the typed table.

        Returns all records repaired so far. Repairs are numbered downwards from -1, apart from the
        micro-batches. One that stopped before it was noted in the table of repaired records is done
        again under its number and replaces what it had written.
        """
        if self.kind != "dated":
            raise ValueError("only the hourly feed has dates to repair")
        before = self.repaired.read(spark)
        number = -1 if before is None else (before.agg(F.min("epoch")).first()[0] or 0) - 1
        bodies = self.quarantined(spark).filter("reason = 'bad_time'").select(*MESSAGE_KEY, "broker_time", F.col("value").cast("binary").alias("msg_value"))
        sound = checkpointed(self._with_date(parse_dated_items(bodies, other_forms=True).filter("good"))
                             .select("topic", *DATED_TABLE_COLUMNS, "original_date"))
        self.table.write(sound.select(*DATED_TABLE_COLUMNS), number)
        self.repaired.write(sound, number)
        repaired = self.repaired.read(spark)
        return (sound if repaired is None else repaired).select(*REPAIRED_COLUMNS)

    def results(self, spark: SparkSession) -> DataFrame:
        cols = ITEM_TABLE_COLUMNS if self.kind == "items" else DATED_TABLE_COLUMNS
        out = self.table.read(spark)
        if out is None:
            types = {"partition_id": "long", "offset_no": "long", "id": "int", "name": "string", "ts": "long", "event_date": "date"}
            return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'timestamp')}" for c in cols))
        return out.select(*cols)


class FirstWinsConfigTable:
    """Config table kept by insert-only merges: a key, once present, is never updated or deleted."""

    SCHEMA = StructType([
        StructField("config_id", StringType()), StructField("config_name", StringType()),
        StructField("first_offset", LongType()), StructField("first_time", TimestampType()),
    ])

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.state = SnapshotState(f"{self.work_dir}/table", self.SCHEMA)
        self.quarantine = EpochTable(f"{self.work_dir}/quarantine")

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        parsed = parse_config(batch.select(*MESSAGE_KEY, "broker_time", "msg_value")).persist()
        self.quarantine.write(unique_messages(parsed.filter(~F.col("good")).select(*QUARANTINE_COLUMNS)), epoch)
        good = unique_messages(parsed.filter(F.col("good")).select("topic", *CONFIG_COLUMNS))
        previous = self.state.previous(spark, epoch)
        fresh = cfg.first_wins(good).select(*self.SCHEMA.fieldNames()).join(previous.select("config_id"), "config_id", "left_anti")
        self.state.write(previous.unionByName(fresh), epoch)
        parsed.unpersist()

    def results(self, spark: SparkSession) -> DataFrame:
        return self.state.latest(spark)


class ConfigHistory:
    """Every setting that a config key has had, with the period in which it stood.

    Good records are landed once per message, by the hour in which they arrived, and each key's records of
    an hour are summed up as runs of the same name. A micro-batch sums up anew only the hours and keys that
    it touches. From the runs of all hours it then closes the standing version of these keys and adds
    their new ones. The outcome does not depend on how the feed was cut into micro-batches. Readers take the
    latest history of each key.
    """

    COLUMNS = ["config_id", "version", "config_name", "valid_from", "valid_to", "records"]

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.records = EpochTable(f"{self.work_dir}/records", partition_by=["hour"], gather=True)
        self.runs = EpochTable(f"{self.work_dir}/runs")
        self.history = EpochTable(f"{self.work_dir}/history")

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_value"), epoch)
        good = parse_config(fresh).filter("good").select("topic", *CONFIG_COLUMNS)
        self.records.write(good.withColumn("hour", arrival_block(HOUR_MS)), epoch)
        fresh.unpersist()
        landed = self.records.read(spark, before_epoch=epoch + 1)
        if landed is None:
            return
        touched = landed.filter(F.col("epoch") == epoch).select("config_id", "hour").distinct().persist()
        hours = [r.hour for r in touched.select("hour").distinct().collect()]  # folders to read, no more than the feed has hours
        again = checkpointed(landed.filter(F.col("hour").isin(hours)).join(touched, ["config_id", "hour"], "left_semi"))
        self.runs.write(cfg.runs(again.withColumn("records", F.lit(1)), ["config_id", "hour"], MINUTE_MS), epoch)
        summed = self.runs.read(spark, before_epoch=epoch + 1)
        if summed is not None:
            keys = touched.select("config_id").distinct()
            latest = checkpointed(self._latest(summed.join(keys, "config_id", "left_semi"), ["config_id", "hour"]))
            self.history.write(cfg.versions(latest), epoch)
        touched.unpersist()

    @staticmethod
    def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
        """The rows that the latest epoch wrote for each key."""
        return rows.join(rows.groupBy(*key).agg(F.max("epoch").alias("epoch")), [*key, "epoch"], "left_semi")

    def results(self, spark: SparkSession) -> DataFrame:
        rows = self.history.read(spark)
        if rows is None:
            return spark.createDataFrame([], "config_id string, version long, config_name string, valid_from timestamp, valid_to timestamp, records long")
        return self._latest(rows, ["config_id"]).select(*self.COLUMNS)


class HourlyMaxResults:
    """Hourly maxima per (name, window_start) kept current after every micro-batch, no lateness.

    A micro-batch writes its own maxima only; readers take the largest. ``set_at`` is the broker
    time of the earliest record whose id equals the maximum.
    """

    def __init__(self, work_dir: str):
        self.work_dir = work_dir.rstrip("/")
        self.maxima = EpochTable(f"{self.work_dir}/maxima")

    @staticmethod
    def _largest(rows: DataFrame) -> DataFrame:
        best = F.min(F.struct((-F.col("max_id")).alias("neg"), F.col("set_at").alias("at")))
        return rows.groupBy("name", "window_start").agg(best.alias("_b")).select(
            "name", "window_start", (-F.col("_b.neg")).alias("max_id"), F.col("_b.at").alias("set_at"))

    def process(self, batch: DataFrame, epoch: int) -> None:
        good = parse_dated_items(batch.select("broker_time", "msg_value")).filter(F.col("good"))
        hour = from_epoch_ms(floor_ms(epoch_ms(F.col("rounded_time")), HOUR_MS))
        self.maxima.write(self._largest(good.select(
            "name", hour.alias("window_start"), F.col("id").cast("long").alias("max_id"), F.col("broker_time").alias("set_at"))), epoch)

    def results(self, spark: SparkSession) -> DataFrame:
        rows = self.maxima.read(spark)
        if rows is None:
            rows = spark.createDataFrame([], "name string, window_start timestamp, max_id long, set_at timestamp")
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        return self._largest(rows).select("name", "window_start", end.alias("window_end"), "max_id", "set_at")


class UpsertSink:
    """A sink upserted on ``key``: rows re-sent in any later or replayed batch overwrite themselves."""

    def __init__(self, work_dir: str, key: Sequence[str]):
        self.work_dir = work_dir.rstrip("/")
        self.key = list(key)
        self.table = EpochTable(f"{self.work_dir}/sink")

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.table.write(batch, epoch)  # readers keep one row per key, so the batch needs no shuffle

    def results(self, spark: SparkSession) -> DataFrame | None:
        cur = self.table.current(spark, self.key)
        return None if cur is None else cur.drop("epoch")
