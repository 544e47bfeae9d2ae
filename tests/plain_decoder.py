"""A row-at-a-time Python decoder written straight from the coercion rules, for testing.

It is slow and single-machine on purpose: it states the expected result of
every message in the plainest possible way.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

KEYS = ("device_id", "timestamp", "temperature", "humidity", "record_id")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[Tt]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{0,9}))?)?"
    r"((?:[Zz]|[+-][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)(?:\[[^\]]+\])?)?"
)
JAVA_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)")
WS = " \t\n\r"


def _reject(_):
    raise ValueError("non-numeric constant")


def parse_object(text):
    i = 0
    while i < len(text) and text[i] in WS:
        i += 1
    if i >= len(text) or text[i] != "{":
        return None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(text, i)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def java_double(text: str):
    s = text.strip(WS)
    if not JAVA_DOUBLE.fullmatch(s):
        return None
    body = s.rstrip("fFdD") if not s.endswith(("NaN", "Infinity")) else s
    return float(body.replace("Infinity", "inf"))


def as_text(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return v


def as_double(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        d = java_double(v)
        return 0.0 if d is None else d
    return 0.0


def _trunc(x: float) -> int:
    if math.isnan(x) or math.isinf(x):
        return 0
    n = int(x)
    return n if LONG_MIN <= n <= LONG_MAX else 0


def as_long(v):
    if isinstance(v, bool):
        return 1 if v else 0
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else 0
    if isinstance(v, float):
        return _trunc(v)
    if isinstance(v, str):
        s = v.strip(WS)
        if re.fullmatch(r"[+-]?[0-9]+", s):
            n = int(s)
            return n if LONG_MIN <= n <= LONG_MAX else 0
        d = java_double(s)
        return 0 if d is None else _trunc(d)
    return 0


def as_timestamp(v):
    if not isinstance(v, str):
        return None
    m = TS.fullmatch(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    micros = int(((frac or "") + "000000")[:6])
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros)
    except ValueError:
        return None


def zone_suffix(v):
    m = TS.fullmatch(v) if isinstance(v, str) else None
    return (m.group(8) or "") if m else None


def decode(payload: bytes | None):
    """(reason, device_id, event_ts, temperature, humidity, record_id) for one payload."""
    text = None if payload is None else bytes(payload).decode("utf-8", "replace")
    doc = parse_object(text) if text is not None else None
    if doc is None:
        return ("malformed_json", None, None, None, None, None)
    for key in KEYS:
        if key not in doc:
            return (f"missing_{key}", None, None, None, None, None)
        if key == "timestamp" and as_timestamp(doc[key]) is None:
            return ("bad_timestamp", None, None, None, None, None)
    return (
        None,
        as_text(doc["device_id"]),
        as_timestamp(doc["timestamp"]),
        as_double(doc["temperature"]),
        as_double(doc["humidity"]),
        as_long(doc["record_id"]),
    )


def json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def decoded_topic(path: str):
    """One row per distinct message of a landed topic file, decoded, as a pandas frame."""
    import pandas as pd
    import pyarrow.parquet as pq

    rows = {}
    copies = {}
    for row in pq.read_table(path).to_pylist():
        key = (row["partition_no"], row["msg_offset"])
        rows[key] = row
        copies[key] = copies.get(key, 0) + 1
    out = []
    for key, row in rows.items():
        payload = row["value"]
        text = None if payload is None else bytes(payload).decode("utf-8", "replace")
        doc = parse_object(text) if text is not None else None
        reason, device_id, event_ts, temperature, humidity, record_id = decode(payload)
        broker = row["broker_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        rec = {
            "partition_no": key[0], "msg_offset": key[1], "broker_ts": broker, "reason": reason,
            "device_id": device_id, "event_ts": event_ts, "temperature": temperature, "humidity": humidity,
            "record_id": record_id, "n_copies": copies[key],
            "n_bytes": 0 if payload is None else len(payload),
            "zone_suffix": zone_suffix(doc.get("timestamp")) if doc else None,
            "json_keys": list(doc.keys()) if doc is not None else None,
        }
        for k in KEYS:
            rec[f"kind_{k}"] = json_kind(doc[k]) if doc is not None and k in doc else None
        out.append(rec)
    return pd.DataFrame(out)
