"""Typed records from raw topic messages, with a reason for every bad one.

Three message shapes are read:

* item feed:   ``{"id": INT, "name": STRING, "ts": BIGINT epoch ms}``
* hourly feed: ``{"id": INT, "name": STRING, "date": "y-M-d H:m:s"}`` (UTC wall clock)
* config feed: ``{"id": STRING or integer, "name": STRING}``

A bad record gets the first reason that applies, in this order: ``null_body``, ``not_json``
(empty, truncated, not one object, or a repeated field), ``missing_id``, ``bad_id``,
``missing_time``, ``bad_time``, ``bad_name``. The parse functions keep every input row (copies
included) and add typed columns, ``reason`` and ``good``; callers drop copies with
:func:`eventide.sources.topics.unique_messages` after selecting the columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.functions import json_fields as J
from eventide.functions.text import utf8_text
from eventide.functions.timefmt import date_from_parts, date_parts, epoch_ms, from_epoch_ms, round_up_to_hour_ms

REASONS = ["null_body", "not_json", "missing_id", "bad_id", "missing_time", "bad_time", "bad_name"]
LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807
# Date text with a T, a fraction of a second, or UTC spelled out; groups 1 and 2 are date and time.
OTHER_DATE_FORMS = r"^([0-9-]+)[ T]([0-9:]+)(?:\.[0-9]+)?(?:Z| UTC)?\z"


def once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The columns come out of a one-element generator, which the optimizer does not inline into
    later expressions or filters; without it, a filter on ``good`` would copy the whole JSON
    parse into its condition many times over.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _reason(raw: Column, checks: list[tuple[str, Column]]) -> Column:
    expr = F.when(raw.isNull(), F.lit("null_body")).when(F.col("_obj").isNull(), F.lit("not_json"))
    for name, failed in checks:
        expr = expr.when(failed, F.lit(name))
    return expr


def _fields(df: DataFrame, value_col: str, names: list[str], texts: list[str]) -> DataFrame:
    """Add each field's VARIANT value and type name and, for ``texts``, its number as written.

    Each step reads what the one before it computed, so nothing is parsed or looked up twice.
    """
    d = once(df, {"value": utf8_text(value_col)})
    d = once(d, {"_obj": J.json_object(F.col("value"))})
    d = once(d, {f"_{n}_v": J.field(F.col("_obj"), n) for n in names})
    d = once(d, {f"_{n}_k": J.kind(F.col(f"_{n}_v")) for n in names})
    return once(d, {f"_{n}_t": J.number_as_written(*_v(n), F.col("value"), n) for n in texts})


def _v(name: str) -> tuple[Column, Column]:
    return F.col(f"_{name}_v"), F.col(f"_{name}_k")


def _finish(df: DataFrame, source: DataFrame, value_col: str, checks, outputs: dict[str, Column]) -> DataFrame:
    d = df.withColumn("reason", _reason(F.col(value_col), checks)).withColumn("good", F.col("reason").isNull())
    g = F.col("good")
    return d.select(*source.columns, "value", *[F.when(g, c).alias(n) for n, c in outputs.items()], "reason", "good")


def parse_items(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``id INT, name STRING, ts BIGINT, event_time TIMESTAMP, reason, good`` and ``value`` text."""
    d = _fields(df, value_col, ["id", "ts", "name"], ["name"])
    (idv, idk), (tsv, tsk), (nv, nk) = _v("id"), _v("ts"), _v("name")
    d = once(d, {
        "_id": J.integer_field(idv, idk, J.INT_MIN, J.INT_MAX),
        "_id_missing": J.is_absent_or_null(idv, idk),
        "_ts": J.integer_field(tsv, tsk, None, None),
        "_ts_missing": J.is_absent_or_null(tsv, tsk),
        "_name": J.string_field(nv, nk, F.col("_name_t")),
        "_name_ok": J.string_field_ok(nv, nk),
    })
    checks = [
        ("missing_id", F.col("_id_missing")),
        ("bad_id", F.col("_id").isNull()),
        ("missing_time", F.col("_ts_missing")),
        ("bad_time", F.col("_ts").isNull()),
        ("bad_name", ~F.col("_name_ok")),
    ]
    return _finish(d, df, value_col, checks, {
        "id": F.col("_id").cast("int"),
        "name": F.col("_name"),
        "ts": F.col("_ts"),
        "event_time": from_epoch_ms(F.col("_ts")),
    })


def parse_dated_items(df: DataFrame, value_col: str = "msg_value", clock: str = "24h", other_forms: bool = False) -> DataFrame:
    """Add ``id, name, event_time, rounded_time, reason, good`` and ``value`` text.

    ``rounded_time`` moves a time with a minute above 0 to the next whole hour and leaves a time
    in minute 0 unchanged (10:00:45 stays, 10:01:00 becomes 11:00:00). With ``other_forms``, dates
    may also have a T between date and time, a fraction of a second, which is dropped, and Z or
    UTC at their end; ``original_date`` then holds the date as received.
    """
    d = _fields(df, value_col, ["id", "date", "name"], ["name"])
    (idv, idk), (dv, dk), (nv, nk) = _v("id"), _v("date"), _v("name")
    d = once(d, {"_date_written": F.when(dk == "STRING", F.variant_get(dv, "$", "string"))})
    plain = F.regexp_replace("_date_written", OTHER_DATE_FORMS, "$1 $2") if other_forms else F.col("_date_written")
    d = once(d, {"_date_text": plain})
    d = once(d, {"_date_parts": date_parts(F.col("_date_text"))})
    d = once(d, {
        "_id": J.integer_field(idv, idk, J.INT_MIN, J.INT_MAX),
        "_id_missing": J.is_absent_or_null(idv, idk),
        "_time": date_from_parts(F.col("_date_parts"), F.col("_date_text"), clock),
        "_time_missing": J.is_absent_or_null(dv, dk),
        "_name": J.string_field(nv, nk, F.col("_name_t")),
        "_name_ok": J.string_field_ok(nv, nk),
    })
    checks = [
        ("missing_id", F.col("_id_missing")),
        ("bad_id", F.col("_id").isNull()),
        ("missing_time", F.col("_time_missing")),
        ("bad_time", F.col("_time").isNull()),
        ("bad_name", ~F.col("_name_ok")),
    ]
    return _finish(d, df, value_col, checks, {
        "id": F.col("_id").cast("int"),
        "name": F.col("_name"),
        "event_time": F.col("_time"),
        "rounded_time": from_epoch_ms(round_up_to_hour_ms(epoch_ms(F.col("_time")))),
        **({"original_date": F.col("_date_written")} if other_forms else {}),
    })


def parse_config(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``config_id, config_name`` (both text), ``reason``, ``good`` and ``value`` text.

    A string key is kept exactly (spaces and leading zeros included); an integer key becomes
    its decimal text, so ``7`` and ``"7"`` are one key.
    """
    d = _fields(df, value_col, ["id", "name"], ["id", "name"])
    (idv, idk), (nv, nk) = _v("id"), _v("name")
    d = once(d, {
        "_key": J.key_field(idv, idk, F.col("_id_t")),
        "_id_missing": J.is_absent_or_null(idv, idk),
        "_name": J.string_field(nv, nk, F.col("_name_t")),
        "_name_ok": J.string_field_ok(nv, nk),
    })
    checks = [
        ("missing_id", F.col("_id_missing")),
        ("bad_id", F.col("_key").isNull()),
        ("bad_name", ~F.col("_name_ok")),
    ]
    return _finish(d, df, value_col, checks, {"config_id": F.col("_key"), "config_name": F.col("_name")})


def record_guard(df: DataFrame, needle: str = "55", text_col: str = "value") -> Column:
    """True for rows whose text contains ``needle`` (case-sensitive); null text never matches."""
    return F.coalesce(F.col(text_col).contains(F.lit(needle)), F.lit(False))


def fail_on(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the job when any row meets ``condition``.

    The check sits inside a filter so the optimizer cannot prune it away as an unused column.
    """
    return df.filter(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
