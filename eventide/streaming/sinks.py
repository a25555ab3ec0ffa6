"""Printing sinks: show a stream's rows as they arrive, alongside the job that consumes them.

A job can print every result, and can also print every raw message it reads
before parsing it. On Spark both are a second ``writeStream`` over the same stream with its own
checkpoint; the format is a parameter so the same code prints to the console in a live job and
writes to a memory or Parquet sink where the rows must be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.text import utf8_text
from eventide.sources.topics import MESSAGE_KEY


def print_stream(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "console",
    trigger: dict | None = None,
    query_name: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start a query that appends every row of ``df`` to a printing (or any other) sink."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "console":
        w = w.option("truncate", "false")
    for k, v in options.items():
        w = w.option(k, v)
    if query_name is not None:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def raw_bodies(messages: DataFrame) -> DataFrame:
    """Each message's position and its body as text, as a raw echo prints it."""
    return messages.select(*MESSAGE_KEY, "broker_time", utf8_text("msg_value").alias("value"))


def tap_raw(
    messages: DataFrame,
    checkpoint: str,
    fmt: str = "console",
    trigger: dict | None = None,
    query_name: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Echo every raw message of a topic stream while other queries consume the same stream.

    The tap has its own checkpoint, so it fails, restarts and keeps its position independently
    of the job it runs beside.
    """
    return print_stream(raw_bodies(messages), checkpoint, fmt, trigger, query_name, **options)
