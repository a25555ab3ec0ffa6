"""How far the visits of users go from viewing a product to buying one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.functions.timefmt import HOUR_MS, MINUTE_MS, epoch_ms
from eventide.operators.cumulative import running
from eventide.operators.watermarks import arrival_block, exact_div
from eventide.session import checkpointed
from eventide.streaming.sessions import UserSessionsJob, with_act, with_user
from eventide.streaming.tables import EpochTable, SnapshotState

STEPS = "user_id string, broker_time timestamp, partition_id long, offset_no long, act string"
REACHED = "user_id string, session_start timestamp, viewed boolean, carted boolean, purchased boolean"
ORDER = ["broker_time", "partition_id", "offset_no"]


def steps_in_sessions(steps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``session_start`` to each step: the latest start of a session of its user up to then.

    Steps of earlier, finished sessions (copies that come late) are left out.
    """
    starts = sessions.select("user_id", "session_start", F.col("session_start").alias("broker_time"), F.lit(0).alias("_step"))
    rows = steps.withColumn("_step", F.lit(1)).unionByName(starts, allowMissingColumns=True)
    # A start comes before the steps of its own millisecond.
    rows = running(rows.withColumnRenamed("session_start", "_begins"), "_begins", "max", ["broker_time", "_step"],
                   arrival_block(HOUR_MS), "session_start", partition=["user_id"], exclusive=False)
    # Kept once, as the search for the telling steps reads it in several branches.
    return checkpointed(rows.filter("_step = 1 AND session_start IS NOT NULL").drop("_begins", "_step"))


def telling_steps(steps: DataFrame) -> DataFrame:
    """Per session, the steps that decide how far it went: its first view, the first cart after that and the last purchase.

    Returns ``user_id, session_start, view, cart, purchase``, each a struct of the step's place in
    arrival order, or null. With these alone in place of all earlier steps, later ones lead to the same result.
    """
    session = ["user_id", "session_start"]
    place = F.struct(*ORDER)
    views = F.when(F.col("act") == "view", place)
    d = running(steps, views, "min", ORDER, arrival_block(HOUR_MS), "_view", partition=session)
    return d.groupBy(*session).agg(
        F.min(views).alias("view"),
        F.min(F.when((F.col("act") == "cart") & F.col("_view").isNotNull(), place)).alias("cart"),
        F.max(F.when(F.col("act") == "purchase", place)).alias("purchase"))


class PurchaseFunnelJob(UserSessionsJob):
    """Sessions per day, and how many of them went on to a view, a cart and a purchase, in this order.

    Other actions may lie in between. Of an open session, no more than three steps are kept in state.
    """

    def __init__(self, work_dir: str, gap_ms: int = 30 * MINUTE_MS):
        super().__init__(work_dir, gap_ms)
        self.steps = SnapshotState(f"{self.work_dir}/state/steps", STEPS)
        self.reached = EpochTable(f"{self.work_dir}/reached")

    def read_actions(self, messages: DataFrame) -> DataFrame:
        return with_act(with_user(messages)).select("user_id", *ORDER, "act")

    def follow(self, actions: DataFrame, sessions: DataFrame, epoch: int) -> None:
        new = actions.filter("user_id IS NOT NULL AND act IN ('view', 'cart', 'purchase')")
        sessions = checkpointed(sessions)
        steps = steps_in_sessions(new.unionByName(self.steps.previous(actions.sparkSession, epoch)), sessions)
        told = sessions.join(telling_steps(steps), ["user_id", "session_start"], "left").persist()
        self.reached.write(self._reached(told.filter("over")), epoch)
        kept = F.explode(F.array(*[F.struct(F.col(act).alias("at"), F.lit(act).alias("act")) for act in ("view", "cart", "purchase")]))
        self.steps.write(told.filter("NOT over").select("user_id", kept.alias("s")).filter("s.at IS NOT NULL").select("user_id", "s.at.*", "s.act"), epoch)
        told.unpersist()

    @staticmethod
    def _reached(told: DataFrame) -> DataFrame:
        return told.select(
            "user_id", "session_start", F.col("view").isNotNull().alias("viewed"), F.col("cart").isNotNull().alias("carted"),
            F.coalesce(F.col("purchase") > F.col("cart"), F.lit(False)).alias("purchased"))

    def funnel(self, spark: SparkSession) -> DataFrame:
        """Per UTC day of a session's start: sessions, and those that viewed, carted and purchased; open ones count as they stand."""
        still_open = self.open.latest(spark)
        told = still_open.join(telling_steps(steps_in_sessions(self.steps.latest(spark), still_open)), ["user_id", "session_start"], "left")
        rows, finished = self._reached(told), self.reached.read(spark)
        if finished is not None:
            rows = rows.unionByName(finished.select(*rows.columns))
        day = F.date_from_unix_date(exact_div(epoch_ms(F.col("session_start")), 24 * HOUR_MS).cast("int"))
        return rows.groupBy(day.alias("day")).agg(
            F.count("*").alias("sessions"), *[F.count_if(c).alias(c) for c in ("viewed", "carted", "purchased")])
