"""Plain-Python statements of the message rules, used as brute-force oracles on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

DIGITS = re.compile(r"-?[0-9]+")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


class Written(float):
    """A JSON fraction that remembers its text."""

    def __new__(cls, text):
        value = super().__new__(cls, text)
        value.text = text
        return value

    def __str__(self):
        return self.text


class Repeated(ValueError):
    pass


def _pairs(pairs):
    seen = {}
    for k, v in pairs:
        if k in seen:
            raise Repeated(k)
        seen[k] = v
    return seen


def _reject_constant(name):
    raise ValueError(name)


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def load_object(t):
    try:
        obj = json.loads(t, object_pairs_hook=_pairs, parse_constant=_reject_constant, parse_float=Written)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _int_value(v, lo, hi):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and DIGITS.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if lo <= n <= hi else None


def _name(obj):
    """(ok, value) for a text field."""
    if "name" not in obj or obj["name"] is None:
        return True, None
    v = obj["name"]
    if isinstance(v, str):
        return True, v
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return False, None
    return True, str(v)


def item(b):
    """(reason, id, name, ts) for an item-feed body."""
    if b is None:
        return "null_body", None, None, None
    obj = load_object(text(b))
    if obj is None:
        return "not_json", None, None, None
    if obj.get("id") is None:
        return "missing_id", None, None, None
    i = _int_value(obj["id"], -(2**31), 2**31 - 1)
    if i is None:
        return "bad_id", None, None, None
    if obj.get("ts") is None:
        return "missing_time", None, None, None
    ts = _int_value(obj["ts"], -(2**63), 2**63 - 1)
    if ts is None:
        return "bad_time", None, None, None
    ok, name = _name(obj)
    if not ok:
        return "bad_name", None, None, None
    return None, i, name, ts


def date_value(s, clock="24h"):
    if not isinstance(s, str):
        return None
    m = DATE.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(x) for x in m.groups())
    if clock == "12h" and h == 12:
        h = 0
    try:
        return dt.datetime(y, mo, d, h, mi, se, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def dated(b, clock="24h"):
    """(reason, id, name, event_time) for an hourly-feed body."""
    if b is None:
        return "null_body", None, None, None
    obj = load_object(text(b))
    if obj is None:
        return "not_json", None, None, None
    if obj.get("id") is None:
        return "missing_id", None, None, None
    i = _int_value(obj["id"], -(2**31), 2**31 - 1)
    if i is None:
        return "bad_id", None, None, None
    if obj.get("date") is None:
        return "missing_time", None, None, None
    t = date_value(obj["date"], clock)
    if t is None:
        return "bad_time", None, None, None
    ok, name = _name(obj)
    if not ok:
        return "bad_name", None, None, None
    return None, i, name, t


def round_up(t):
    if t.minute > 0:
        return t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    return t


def config(b):
    """(reason, config_id, config_name) for a config-feed body."""
    if b is None:
        return "null_body", None, None
    obj = load_object(text(b))
    if obj is None:
        return "not_json", None, None
    if obj.get("id") is None:
        return "missing_id", None, None
    v = obj["id"]
    if isinstance(v, str):
        key = v
    elif isinstance(v, int) and not isinstance(v, bool):
        key = str(v)
    else:
        return "bad_id", None, None
    ok, name = _name(obj)
    if not ok:
        return "bad_name", None, None
    return None, key, name


def unique_rows(pdf):
    """Copies of one message (equal topic, partition_id, offset_no) count once."""
    return pdf.drop_duplicates(subset=["topic", "partition_id", "offset_no"]).reset_index(drop=True)


# --- record loaders and plain-Python statements of the windowing rules ---------------------

import pandas as pd

HOUR = 3_600_000


def ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def good_item_rows(folder):
    """Good item records (copies once), sorted in arrival order."""
    pdf = unique_rows(pd.read_parquet(f"{folder}/item_stream.parquet"))
    out = []
    for r in pdf.itertuples():
        reason, i, name, ts = item(r.msg_value)
        if reason is None:
            out.append({"partition_id": r.partition_id, "offset_no": r.offset_no, "bt": ms(r.broker_time),
                        "id": i, "name": name, "ts": ts})
    out.sort(key=lambda d: (d["bt"], d["partition_id"], d["offset_no"]))
    return out


def good_dated_rows(folder, clock="24h"):
    pdf = unique_rows(pd.read_parquet(f"{folder}/dated_stream.parquet"))
    out = []
    for r in pdf.itertuples():
        reason, i, name, t = dated(r.msg_value, clock)
        if reason is None:
            rt = round_up(t)
            out.append({"partition_id": r.partition_id, "offset_no": r.offset_no, "bt": ms(r.broker_time),
                        "id": i, "name": name, "et": ms(t), "rt": ms(rt)})
    out.sort(key=lambda d: (d["bt"], d["partition_id"], d["offset_no"]))
    return out


def periodic(rows, delay=2000, period=600, width=5000):
    tick_max = {}
    for r in rows:
        t = r["bt"] // period
        tick_max[t] = max(tick_max.get(t, r["ts"]), r["ts"])
    before, best = {}, None
    for t in sorted(tick_max):
        before[t] = best
        best = tick_max[t] if best is None else max(best, tick_max[t])
    out = []
    for r in rows:
        b = before[r["bt"] // period]
        wm = None if b is None else b - delay
        ws = r["ts"] - r["ts"] % width
        out.append(dict(r, wm=wm, ws=ws, late=wm is not None and ws + width - 1 <= wm, tick=r["bt"] // period))
    return out


def punctuated(rows, delay=2000, width=5000):
    out, best = [], None
    for r in rows:
        wm = None if best is None else max(0, best - delay)
        ws = r["ts"] - r["ts"] % width
        out.append(dict(r, wm=wm, ws=ws, late=wm is not None and ws + width - 1 <= wm))
        best = r["ts"] if best is None else max(best, r["ts"])
    return out


def closed_sums(trace, delay=2000, width=5000, floor_zero=False):
    final = max(r["ts"] for r in trace) - delay
    if floor_zero:
        final = max(final, 0)
    wins = {}
    for r in trace:
        if not r["late"]:
            w = wins.setdefault(r["ws"], {"sum": 0, "first": r})
            w["sum"] += r["id"]
    out = {}
    for ws, w in wins.items():
        if final >= ws + width - 1:
            s = w["sum"]
            out[ws] = (s, (s + 2**31) % 2**32 - 2**31, w["first"]["name"], w["first"]["ts"])
    return out


def rounded(rows):
    out, best = [], None
    for r in rows:
        ws = r["rt"] - r["rt"] % HOUR
        out.append(dict(r, wm=best, ws=ws, late=best is not None and ws + HOUR - 1 <= best))
        best = r["rt"] if best is None else max(best, r["rt"])
    return out


def hourly_job(trace):
    final = max(r["rt"] for r in trace)
    kept = {}
    for r in trace:
        if not r["late"]:
            k = (r["name"], r["ws"])
            kept[k] = max(kept.get(k, r["id"]), r["id"])
    return {k: v for k, v in kept.items() if final >= k[1] + HOUR - 1}
