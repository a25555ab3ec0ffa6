"""Health of captured topics: gaps, producer retries, partition skew and arrival rates."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from eventide.functions.text import byte_length, utf8_text
from eventide.functions.timefmt import HOUR_MS, MINUTE_MS, epoch_ms, floor_ms, from_epoch_ms
from eventide.operators.cumulative import running
from eventide.operators.watermarks import arrival_block, exact_div
from eventide.sources.topics import MESSAGE_KEY, unique_messages

OFFSET_BLOCK = 65_536


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets inside each partition, with the times around them.

    The previous present offset of each message is a running maximum per partition, in
    blocks of offsets, so a large partition is not sorted by one task. Capture copies repeat an
    offset and so never open a gap; they need not be removed.
    """
    d = messages.select("topic", "partition_id", "offset_no", "broker_time")
    prev = F.struct(F.col("offset_no").alias("o"), F.col("broker_time").alias("t"))
    d = running(d, prev, "max", ["offset_no"], exact_div(F.col("offset_no"), OFFSET_BLOCK), "_prev",
                partition=["topic", "partition_id"])
    gaps = d.filter(F.col("_prev.o") < F.col("offset_no") - 1)
    return gaps.select(
        "topic", "partition_id",
        (F.col("_prev.o") + 1).alias("gap_start"),
        (F.col("offset_no") - 1).alias("gap_end"),
        (F.col("offset_no") - F.col("_prev.o") - 1).alias("missing"),
        F.col("_prev.t").alias("before_time"),
        F.col("broker_time").alias("after_time"),
    ).dropDuplicates(["topic", "partition_id", "gap_start"])


def producer_retries(messages: DataFrame, window_ms: int = 5000) -> DataFrame:
    """Messages repeating the key and body of an earlier message of the partition within ``window_ms``.

    Along the offsets of a partition broker time never falls, so the nearest earlier message
    with the same key and body is also the latest one; if it is too old, so is every other.
    The previous such message is a running maximum in blocks of offsets, so a key and body
    repeated on a large share of a partition is not ordered by one task. Keys and bodies are
    compared by their 256-bit digests, which are all that is shuffled.
    """
    d = unique_messages(
        messages.filter(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()).select(
            *MESSAGE_KEY, "broker_time", F.unhex(F.sha2("msg_key", 256)).alias("key"), F.unhex(F.sha2("msg_value", 256)).alias("body")
        )
    )
    prev = F.struct(F.col("offset_no").alias("o"), F.col("broker_time").alias("t"))
    d = running(d, prev, "max", ["offset_no"], exact_div(F.col("offset_no"), OFFSET_BLOCK), "_prev",
                partition=["topic", "partition_id", "key", "body"])
    delay = epoch_ms(F.col("broker_time")) - epoch_ms(F.col("_prev.t"))
    out = d.filter(F.col("_prev").isNotNull() & (delay <= window_ms))
    return out.select(*MESSAGE_KEY, "broker_time", F.col("_prev.o").alias("original_offset"), delay.alias("delay_ms"))


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per partition: load, bytes, key spread, the dominant key and the share of the topic."""
    d = unique_messages(messages.select(
        *MESSAGE_KEY, utf8_text("msg_key").alias("key"), byte_length("msg_value").alias("_bytes")
    ))
    per_key = d.groupBy("topic", "partition_id", "key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_bytes")
    )
    keyed = F.col("key").isNotNull()
    per_part = per_key.groupBy("topic", "partition_id").agg(
        F.sum("_n").alias("messages"),
        F.sum("_bytes").cast("long").alias("bytes"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(keyed, F.lit(1))).alias("distinct_keys"),
        F.min(F.when(keyed, F.struct((-F.col("_n")).alias("neg"), F.col("key").alias("key")))).alias("_top"),
    )
    totals = per_part.groupBy("topic").agg(F.sum("messages").alias("_all"))
    out = per_part.join(totals, "topic")
    return out.select(
        "topic", "partition_id", F.col("messages").cast("long").alias("messages"), "bytes",
        F.col("null_keys").cast("long").alias("null_keys"), F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("_top.key").alias("top_key"), (-F.col("_top.neg")).cast("long").alias("top_key_messages"),
        (F.col("messages") / F.col("_all")).cast("double").alias("share"),
    )


def arrival_rate(messages: DataFrame) -> DataFrame:
    """Messages and bytes per topic and broker-time minute."""
    d = unique_messages(messages.select(*MESSAGE_KEY, "broker_time", F.when(F.col("msg_value").isNotNull(), byte_length("msg_value")).alias("_bytes")))
    m = floor_ms(epoch_ms(F.col("broker_time")), MINUTE_MS)
    agg = d.groupBy("topic", m.alias("_m")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(F.col("_bytes").isNull(), F.lit(1))).alias("null_values"),
        F.coalesce(F.max("_bytes"), F.lit(0)).cast("long").alias("max_value_bytes"),
    )
    return agg.select("topic", from_epoch_ms(F.col("_m")).alias("minute"), "messages", "bytes", "null_values", "max_value_bytes")


def silences(records: DataFrame, feed_end: Column, min_silence_ms: int = HOUR_MS) -> DataFrame:
    """Stretches longer than ``min_silence_ms`` in which a name sent nothing, by broker time.

    ``records`` has name and broker_time; ``feed_end`` is when the whole feed ends, up to which a
    name can be silent still (``silent_to`` is null then). The record before each one is a running
    maximum in hourly blocks, so a name with much of the feed is not ordered by one task.
    """
    times = records.filter(F.col("name").isNotNull()).select("name", "broker_time").distinct()
    known = running(times, "broker_time", "max", ["broker_time"], arrival_block(HOUR_MS), "silent_from", partition=["name"])
    between = known.select("name", "silent_from", F.col("broker_time").alias("silent_to"), F.col("broker_time").alias("_until"))
    still = times.groupBy("name").agg(F.max("broker_time").alias("silent_from")).select(
        "name", "silent_from", F.lit(None).cast("timestamp").alias("silent_to"), feed_end.alias("_until"))
    length = epoch_ms(F.col("_until")) - epoch_ms(F.col("silent_from"))
    return between.unionByName(still).withColumn("silent_ms", length).filter(F.col("silent_ms") > min_silence_ms).drop("_until")


#: JSON types by what the parser below returns for them; an object comes as a tuple of its fields.
JSON_TYPES = {type(None): "null", bool: "boolean", int: "integer", float: "number", str: "string", tuple: "object", list: "array"}


def refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


#: Only the type of a whole number counts, so its length stands for it, however long it is.
DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_constant=refuse, parse_int=len)


@lru_cache(maxsize=10_000)
def distinct_fields(fields: tuple[tuple[str, type], ...]) -> tuple[tuple[str, str], ...]:
    """Fields by their names in valid Unicode and their JSON types, sorted, each once."""
    whole = lambda name: name.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return tuple(sorted({(whole(name), JSON_TYPES[kind]) for name, kind in fields}))


def shape_of(text: str) -> tuple[tuple[str, str], ...] | None:
    try:
        value = DECODER.decode(text)
    except (ValueError, RecursionError):
        return None
    return distinct_fields(tuple([(name, type(v)) for name, v in value])) if isinstance(value, tuple) else None


def fields_of(text: str) -> list[tuple[str, str]] | None:
    """Distinct (name, type) pairs of a JSON object's own fields, repeated ones included; else null."""
    shape = shape_of(text)
    return None if shape is None else list(shape)


@F.arrow_udf(T.ArrayType(T.StructType().add("field", "string").add("json_type", "string")))
def json_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The fields of each body. Most bodies share theirs with others, so each set of fields is built once per batch."""
    kind = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))
    for texts in batches:
        found: dict[tuple | None, int] = {}
        places = [found.setdefault(shape_of(t), len(found)) for t in texts.to_pylist()]
        sets = pa.array([None if x is None else [{"field": f, "json_type": k} for f, k in x] for x in found], kind)
        yield sets.take(pa.array(places, pa.int64()))


def topic_fields(messages: DataFrame) -> DataFrame:
    """Per topic, the fields and value types of its JSON objects, how common they are and since when.

    Messages with the same fields are added up first, so little is left to unfold.
    """
    bodies = messages.filter(F.ltrim(utf8_text("msg_value"), F.lit(" \t\r\n")).startswith("{"))
    bodies = unique_messages(bodies.select(*MESSAGE_KEY, "broker_time", "msg_value"))
    shapes = (bodies.select("topic", "broker_time", json_fields(utf8_text("msg_value")).alias("fields")).filter("fields IS NOT NULL")
              .groupBy("topic", "fields").agg(F.count("*").alias("n"), F.min("broker_time").alias("first"), F.max("broker_time").alias("last")))
    objects = shapes.groupBy("topic").agg(F.sum("n").alias("objects"))
    fields = shapes.select("topic", F.inline("fields"), "n", "first", "last").groupBy("topic", "field", "json_type").agg(
        F.sum("n").alias("messages"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))
    return fields.join(objects, "topic").select(
        "topic", "field", "json_type", "messages", (F.col("messages") / F.col("objects")).alias("share"), "first_time", "last_time")
