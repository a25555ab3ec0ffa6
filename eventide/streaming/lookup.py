"""Adding what dimension tables say about a user to the user's actions, as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.sources.topics import MESSAGE_KEY
from eventide.streaming.sessions import with_user
from eventide.streaming.tables import EpochTable, ReceivedOffsets

LOOKED_UP = ("partition_id long, offset_no long, action_time timestamp, user_id string, custkey long, segment string, "
             "nation string, region string")


class DimensionLookupJob:
    """Each user action once, with the customer, nation and region of its user where they are known.

    User ``u42`` is customer 42, whatever zeros are written before the number. The tables are read
    anew for each micro-batch, so changes to them show from the next one on. Customers, nations and
    regions each have one row per key.
    """

    def __init__(self, work_dir: str, customer: DataFrame, nation: DataFrame, region: DataFrame):
        self.work_dir = work_dir.rstrip("/")
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.output = EpochTable(f"{self.work_dir}/output")
        places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
            "n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region"))
        self.customers = customer.join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
            F.col("c_custkey").cast("long").alias("custkey"), F.col("c_mktsegment").alias("segment"), "nation", "region")

    def process(self, batch: DataFrame, epoch: int) -> None:
        fresh = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_key", "msg_value"), epoch)
        number = F.nullif(F.regexp_extract("user_id", r"^u([0-9]+)\z", 1), F.lit("")).try_cast("decimal(38,0)").try_cast("long")
        actions = with_user(fresh).select("partition_id", "offset_no", F.col("broker_time").alias("action_time"), "user_id", number.alias("_number"))
        found = actions.join(self.customers, F.col("_number") == F.col("custkey"), "left").drop("_number")
        self.output.write(found, epoch)
        fresh.unpersist()

    def results(self, spark: SparkSession) -> DataFrame:
        out = self.output.read(spark)
        return spark.createDataFrame([], LOOKED_UP) if out is None else out.drop("epoch")
