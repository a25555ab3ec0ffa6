"""Grouping the actions of each user into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions import json_fields as J
from eventide.functions.text import utf8_text
from eventide.functions.timefmt import HOUR_MS, MINUTE_MS, epoch_ms
from eventide.operators.cumulative import running
from eventide.operators.parsing import once
from eventide.operators.watermarks import arrival_block
from eventide.sources.topics import MESSAGE_KEY
from eventide.streaming.tables import EpochTable, ReceivedOffsets, SnapshotState

SESSION = "user_id string, session_start timestamp, session_end timestamp, actions long"
#: ``uid=`` or ``act=`` in any case at the start of a text or after white space, up to the next white space.
UID_IN_TEXT = r"(?:^|\s)[uU][iI][dD]=(\S*)"
ACT_IN_TEXT = r"(?:^|\s)[aA][cC][tT]=(\S*)"


def _user_name(text: Column) -> Column:
    """Trimmed lower-case text, null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"^\s+|\s+\z", "")), F.lit(""))


def with_user(actions: DataFrame) -> DataFrame:
    """Add ``user_id``: the key of a message or, without one, the ``uid`` that its body names."""
    d = once(actions, {"_user": _user_name(utf8_text("msg_key")), "_body": utf8_text("msg_value")})
    d = once(d, {"_obj": F.when(F.col("_user").isNull(), J.json_object(F.col("_body")))})
    return d.withColumn("user_id", F.coalesce("_user", _user_name(_named_in_body("uid", UID_IN_TEXT)))).drop("_user", "_body", "_obj")


def with_act(actions: DataFrame) -> DataFrame:
    """Add ``act``: what the user did, in lower case, as the body names it; null or empty if it doesn't."""
    d = once(actions, {"_body": utf8_text("msg_value")})
    d = once(d, {"_obj": J.json_object(F.col("_body"))})
    return d.withColumn("act", F.lower(_named_in_body("act", ACT_IN_TEXT))).drop("_body", "_obj")


def _named_in_body(name: str, in_text: str) -> Column:
    """The text field ``name`` of a body that is a JSON object, or what ``in_text`` finds in any other."""
    value = J.field(F.col("_obj"), name)
    in_object = F.when(J.kind(value) == "STRING", F.variant_get(value, "$", "string"))
    return F.when(F.col("_obj").isNotNull(), in_object).otherwise(F.regexp_extract("_body", in_text, 1))


def join_sessions(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions from parts of them (same columns): those less than ``gap_ms`` apart become one.

    Parts that start in the same millisecond are added up first, and the parts of a user are
    ordered within hours, so a user with much of the feed is not ordered by one task at once.
    """
    parts = parts.groupBy("user_id", "session_start").agg(F.max("session_end").alias("session_end"), F.sum("actions").alias("actions"))
    hour = arrival_block(HOUR_MS, "session_start")
    d = running(parts, "session_end", "max", ["session_start"], hour, "_before", partition=["user_id"])
    idle = epoch_ms(F.col("session_start")) - epoch_ms(F.col("_before"))
    begins = F.when(F.coalesce(idle >= gap_ms, F.lit(True)), F.col("session_start"))
    d = running(d, begins, "max", ["session_start"], hour, "_start", partition=["user_id"], exclusive=False)
    return d.groupBy("user_id", F.col("_start").alias("session_start")).agg(
        F.max("session_end").alias("session_end"), F.sum("actions").alias("actions"))


class UserSessionsJob:
    """Sessions of each user, parted by at least ``gap_ms`` without an action.

    Sessions that may go on are kept in state; each one is appended to the output once the feed is
    ``gap_ms`` past its last action. Actions without a user belong to no session.
    """

    def __init__(self, work_dir: str, gap_ms: int = 30 * MINUTE_MS):
        if gap_ms <= 0:
            raise ValueError("the gap between sessions must be positive")
        self.work_dir, self.gap_ms = work_dir.rstrip("/"), gap_ms
        self.received = ReceivedOffsets(f"{self.work_dir}/state/received")
        self.output = EpochTable(f"{self.work_dir}/output")
        self.open = SnapshotState(f"{self.work_dir}/state/open", SESSION)

    def process(self, batch: DataFrame, epoch: int) -> None:
        fresh = self.received.take(batch.select(*MESSAGE_KEY, "broker_time", "msg_key", "msg_value"), epoch)
        actions = self.read_actions(fresh).persist()
        single = actions.filter("user_id IS NOT NULL").select(
            "user_id", F.col("broker_time").alias("session_start"), F.col("broker_time").alias("session_end"), F.lit(1).cast("long").alias("actions"))
        sessions = join_sessions(single.unionByName(self.open.previous(batch.sparkSession, epoch)), self.gap_ms).persist()
        now = actions.agg(F.max(epoch_ms("broker_time"))).first()[0]
        over = F.coalesce(epoch_ms("session_end") + self.gap_ms <= F.lit(now).cast("long"), F.lit(False))
        self.output.write(sessions.filter(over), epoch)
        self.open.write(sessions.filter(~over), epoch)
        self.follow(actions, sessions.withColumn("over", over), epoch)
        for d in (sessions, actions, fresh):
            d.unpersist()

    def read_actions(self, messages: DataFrame) -> DataFrame:
        """The columns of each action that the job uses, ``broker_time`` and ``user_id`` among them."""
        return with_user(messages).select("broker_time", "user_id")

    def follow(self, actions: DataFrame, sessions: DataFrame, epoch: int) -> None:
        """For jobs that look into sessions: called with the actions of a micro-batch and all sessions that were open in it."""

    def results(self, spark: SparkSession, at_close: bool = True) -> DataFrame:
        """Finished sessions; ``at_close`` adds those that the end of the feed leaves open."""
        rest = self.open.latest(spark) if at_close else spark.createDataFrame([], SESSION)
        out = self.output.read(spark)
        return rest if out is None else out.select(*rest.columns).unionByName(rest)
