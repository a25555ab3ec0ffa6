"""Data-quality checks on captured messages and typed records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from eventide.functions.text import utf8_text
from eventide.functions.timefmt import epoch_ms
from eventide.operators.parsing import LONG_MAX, LONG_MIN, fail_on, record_guard
from eventide.sources.topics import MESSAGE_KEY, unique_messages


def guard_flagged(messages: DataFrame, needle: str = "55") -> DataFrame:
    """Messages whose body text contains ``needle`` (case-sensitive, digits included).

    Null bodies never match; an empty needle matches every non-null body.
    """
    d = unique_messages(messages.select(*MESSAGE_KEY, "broker_time", "msg_value"))
    d = d.select("partition_id", "offset_no", "broker_time", utf8_text("msg_value").alias("value"))
    return d.filter(record_guard(d, needle))


def apply_guard(messages: DataFrame, needle: str = "55", on_match: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split text messages (with a ``value`` column) into (passed, flagged) before a sink.

    ``on_match="fail"`` makes the job fail at the first flagged message instead; then the
    flagged frame is empty.
    """
    flagged = record_guard(messages, needle)
    if on_match == "fail":
        checked = fail_on(messages, flagged, f"message body contains the guarded text {needle!r}")
        return checked, messages.limit(0)
    if on_match != "quarantine":
        raise ValueError("on_match must be 'quarantine' or 'fail'")
    return messages.filter(~flagged), messages.filter(flagged)


def future_dated(items: DataFrame, slack_ms: int = 0) -> DataFrame:
    """Good records with ``ts`` later than broker time plus ``slack_ms``."""
    ahead = F.coalesce(F.try_subtract(F.col("ts"), epoch_ms(F.col("broker_time"))), F.when(F.col("ts") < 0, LONG_MIN).otherwise(LONG_MAX))
    return items.filter(ahead > F.lit(slack_ms)).select(
        "partition_id", "offset_no", "broker_time", "name", "ts", ahead.alias("ahead_ms")
    )


@F.pandas_udf(StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """NFC normalisation, then surrounding white space trimmed, then lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def spelling_variants(records: DataFrame) -> DataFrame:
    """Canonical names with more than one exact spelling, over records with a ``name`` column.

    Records are first counted per exact name (partial aggregation keeps a hot name cheap), so
    the Python normaliser runs once per distinct name, not once per record.
    """
    per_name = records.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    canon = per_name.withColumn("canonical", canonical_name(F.col("name")))
    agg = canon.groupBy("canonical").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("records"),
        F.array_sort(F.collect_list("name")).alias("spelling_list"),
    )
    return agg.filter(F.col("spellings") > 1)
