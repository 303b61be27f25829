"""Plain-Python reading of the wire format, used as an independent check of the Spark decoder."""

from __future__ import annotations

import json
import math

MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def _long(v, lo=-(2**63), hi=2**63 - 1):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if lo <= v <= hi else None


def _int(v):
    return _long(v, -(2**31), 2**31 - 1)


def parse(text):
    """The payload as a dict, or None when it is not one readable JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def coords(obj):
    coord = obj.get("coord") if obj else None
    if not isinstance(coord, list):
        return None, None
    vals = [_double(x) for x in coord]
    return (vals[0] if len(vals) > 0 else None), (vals[1] if len(vals) > 1 else None)


def measures(obj):
    """(pos, dt, temp, feels_like, humidity, pressure) per list element; [] when no readable list."""
    items = obj.get("list") if obj else None
    if not isinstance(items, list):
        return []
    out = []
    for pos, e in enumerate(items):
        if not isinstance(e, dict):
            out.append((pos, None, None, None, None, None))
            continue
        main = e.get("main") if isinstance(e.get("main"), dict) else {}
        out.append(
            (
                pos,
                _long(e.get("dt")),
                _double(main.get("temp")),
                _double(main.get("feels_like")),
                _int(main.get("humidity")),
                _int(main.get("pressure")),
            )
        )
    return out


def flat_rows(records):
    """Flat readings of (partition, offset, value-bytes) records, as the wire format defines them."""
    rows = []
    for partition, offset, value in records:
        text = None if value is None else bytes(value).decode("utf-8", errors="replace")
        obj = parse(text)
        lon, lat = coords(obj)
        for pos, dt, t, fl, h, p in measures(obj):
            rows.append((partition, offset, pos, dt, lon, lat, t, fl, h, p))
    return rows


def epoch_ok(dt):
    return dt is not None and MIN_EPOCH <= dt <= MAX_EPOCH


def norm(v):
    """Comparable form of a value: NaN as a string, floats rounded to 9 places."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def reasons(value):
    """Quarantine reasons of one payload, as the quarantine rules define them."""
    if value is None:
        return ["no_payload"]
    obj = parse(bytes(value).decode("utf-8", errors="replace"))
    if obj is None:
        return ["unreadable"]
    items = obj.get("list")
    if not isinstance(items, list) or not items:
        return ["no_readings"]
    out = []
    lon, lat = coords(obj)
    ms = measures(obj)
    if lon is None or lat is None:
        out.append("no_position")
    if any(not epoch_ok(dt) for _, dt, *_ in ms):
        out.append("no_time")
    if any(not isinstance(e, dict) for e in items) or any(all(v is None for v in m[2:]) for m in ms):
        out.append("no_measures")
    return out
