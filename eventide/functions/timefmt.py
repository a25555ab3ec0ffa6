"""Event-time helpers: strict date text, rounding up to the hour, result-line formatting.

All arithmetic is on epoch milliseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
#: Largest epoch milliseconds that fit a timestamp of 64-bit microseconds.
MOST_MS = (2**63 - 1) // 1000

# 'y-M-d H:m:s': 4-digit year, 1-2 digit month, day, hour, minute and second, single separators.
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(text: str | Column) -> Column:
    """The six numbers of 'y-M-d H:m:s' text as ``array<int>`` (null where a part is not a number)."""
    return F.transform(F.split(_col(text), "[- :]"), lambda p: p.try_cast("int"))


def date_from_parts(parts: str | Column, text: str | Column, clock: str = "24h") -> Column:
    """A UTC timestamp from :func:`date_parts` of ``text``, or null when it is not a real time.

    ``clock="24h"`` reads hours 0-23 as written. ``clock="12h"`` reproduces a 12-hour pattern
    without an AM/PM marker: hour 12 reads as hour 0 of the same day, other hours as written.
    The calendar check (month lengths, leap years) and the conversion are integer arithmetic,
    so no date parser runs per row. Pass ``parts`` as a column computed once per row: each
    part is read several times below.
    """
    if clock not in ("24h", "12h"):
        raise ValueError("clock must be '24h' or '12h'")
    p = _col(parts)
    y, mo, d, h, mi, s = [p[i] for i in range(6)]
    if clock == "12h":
        h = F.when(h == 12, F.lit(0)).otherwise(h)
    leap = (F.pmod(y, F.lit(4)) == 0) & ((F.pmod(y, F.lit(100)) != 0) | (F.pmod(y, F.lit(400)) == 0))
    month_days = F.when(mo == 2, F.when(leap, 29).otherwise(28)).when(mo.isin(4, 6, 9, 11), 30).otherwise(31)
    ok = _col(text).rlike(DATE_TEXT) & mo.between(1, 12) & (d >= 1) & (d <= month_days) & (h <= 23) & (mi <= 59) & (s <= 59)
    day = F.unix_date(F.make_date(y, mo, d)).cast("long")
    ms = day * 86_400_000 + h.cast("long") * HOUR_MS + mi.cast("long") * MINUTE_MS + s.cast("long") * 1000
    return F.when(ok, F.timestamp_millis(ms))


def parse_event_date(text: str | Column, clock: str = "24h") -> Column:
    """Date text to a UTC timestamp, or null when it is not a real 'y-M-d H:m:s' time.

    A single-expression form of :func:`date_parts` and :func:`date_from_parts`; on large inputs
    compute the parts as their own column first.
    """
    return date_from_parts(date_parts(text), text, clock)


def epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(_col(ts))


def from_epoch_ms(ms: str | Column) -> Column:
    """The instant of epoch milliseconds; null beyond what a timestamp can hold (about 290,000 years)."""
    return F.timestamp_millis(F.when(_col(ms).between(-MOST_MS, MOST_MS), _col(ms)))


def minus(ms: Column, delay_ms: int) -> Column:
    """``ms`` less a delay of 0 or more, but never below the smallest long."""
    return F.when(ms.isNotNull(), F.coalesce(F.try_subtract(ms, F.lit(delay_ms)), F.lit(-(2**63))))


def utc_instant(at: object) -> Column:
    """An instant given as a Column, a datetime or text; text is read as UTC, whatever the session's zone."""
    if isinstance(at, Column):
        return at
    return F.lit(f"{at} UTC" if isinstance(at, str) else at).cast("timestamp")


def round_up_to_hour_ms(ms: str | Column) -> Column:
    """If the minute is above 0, the next whole hour; otherwise unchanged, seconds kept."""
    m = _col(ms)
    into_hour = F.pmod(m, F.lit(HOUR_MS))
    return F.when(into_hour >= MINUTE_MS, m - into_hour + HOUR_MS).otherwise(m)


def round_up_to_hour(ts: str | Column) -> Column:
    return from_epoch_ms(round_up_to_hour_ms(epoch_ms(ts)))


def floor_ms(ms: str | Column, width_ms: int) -> Column:
    """Largest multiple of ``width_ms`` not above ``ms`` (epoch-aligned tumbling window start).

    Null for the few milliseconds whose window would start below the smallest long.
    """
    m = _col(ms)
    return F.try_subtract(m, F.pmod(m, F.lit(width_ms)))


def floor_ts(ts: str | Column, width_ms: int) -> Column:
    return from_epoch_ms(floor_ms(epoch_ms(ts), width_ms))


def utc_text(ts: str | Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    local = _col(ts).cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local), pattern)


def result_line(window_end: str | Column, max_id: str | Column, clock: str = "24h") -> Column:
    """``windEnd : <end> maxId : <n>``; ``clock="12h"`` prints the hour as 01-12 with no marker."""
    pattern = "yyyy-MM-dd HH:mm:ss" if clock == "24h" else "yyyy-MM-dd hh:mm:ss"
    return F.concat(
        F.lit("windEnd : "), utc_text(window_end, pattern), F.lit(" maxId : "), _col(max_id).cast("string")
    )


def wrap_int32(v: str | Column) -> Column:
    """A 64-bit sum wrapped to signed 32 bits (two's complement), as a 32-bit sum would print."""
    return (F.pmod(_col(v) + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")
