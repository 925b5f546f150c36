"""Plain-Python versions of response decoding and the keyed merge, written
row by row from the rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import re
from decimal import Decimal

NUMBER = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")

# name, path (keys; 0 means first array element), type, default when absent
FIELDS = [
    ("longitude", ["coord", "lon"], "double", None), ("latitude", ["coord", "lat"], "double", None),
    ("weather_id", ["weather", 0, "id"], "int", 0), ("weather_main", ["weather", 0, "main"], "string", ""),
    ("weather_description", ["weather", 0, "description"], "string", ""),
    ("weather_icon", ["weather", 0, "icon"], "string", ""), ("base", ["base"], "string", ""),
    ("temp", ["main", "temp"], "double", None), ("feels_like", ["main", "feels_like"], "double", None),
    ("temp_min", ["main", "temp_min"], "double", None), ("temp_max", ["main", "temp_max"], "double", None),
    ("pressure", ["main", "pressure"], "double", None), ("humidity", ["main", "humidity"], "double", None),
    ("sea_level", ["main", "sea_level"], "double", None), ("grnd_level", ["main", "grnd_level"], "double", None),
    ("visibility", ["visibility"], "double", None), ("wind_speed", ["wind", "speed"], "double", None),
    ("wind_deg", ["wind", "deg"], "double", None), ("wind_gust", ["wind", "gust"], "double", None),
    ("rain_1h", ["rain", "1h"], "double", 0.0), ("clouds_all", ["clouds", "all"], "double", None),
    ("dt", ["dt"], "bigint", None), ("sys_type", ["sys", "type"], "int", None),
    ("sys_id", ["sys", "id"], "bigint", None), ("country", ["sys", "country"], "string", ""),
    ("sunrise", ["sys", "sunrise"], "bigint", None), ("sunset", ["sys", "sunset"], "bigint", None),
    ("timezone", ["timezone"], "int", None), ("location_id", ["id"], "bigint", None),
    ("city_name", ["name"], "string", ""), ("cod", ["cod"], "int", 0),
]
MISSING = object()
LIMITS = {"int": 2**31, "bigint": 2**63}


def _reject_constant(name):
    raise ValueError(name)


def load(body):
    if body is None or not body.lstrip().startswith("{"):
        return None
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def lookup(doc, path):
    cur = doc
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or len(cur) <= p:
                return MISSING
        elif not isinstance(cur, dict) or p not in cur:
            return MISSING
        cur = cur[p]
    return cur


def convert(value, typ):
    """(ok, converted) for a present, non-null value."""
    if typ == "string":
        return (True, value) if isinstance(value, str) else (False, None)
    if isinstance(value, bool):
        return False, None
    if isinstance(value, str):
        if not NUMBER.match(value):
            return False, None
        num = Decimal(value)
    elif isinstance(value, (int, float)):
        num = Decimal(value) if isinstance(value, int) else Decimal(repr(value))
    else:
        return False, None
    if typ == "double":
        return True, float(value) if not isinstance(value, str) else float(value)
    if num != num.to_integral_value() or not (-LIMITS[typ] <= num < LIMITS[typ]):
        return False, None
    return True, int(num)


def decode(row):
    """('failed', kind) | ('rejected', reason) | ('ok', fields)."""
    status = row["http_status"]
    if status is None:
        return "failed", "transport"
    if not 200 <= status <= 399:
        return "failed", "status"
    doc = load(row["body"])
    if doc is None:
        return "failed", "decode"
    for s in ["coord", "main", "wind", "clouds", "sys"]:
        if not isinstance(doc.get(s), dict):
            return "rejected", "section"
    w = doc.get("weather")
    if not (isinstance(w, list) and w and isinstance(w[0], dict)):
        return "rejected", "section"
    if "rain" in doc and not isinstance(doc["rain"], dict):
        return "rejected", "section"
    out = {}
    bad = False
    for name, path, typ, default in FIELDS:
        v = lookup(doc, path)
        if v is MISSING:
            out[name] = default
        elif v is None:
            out[name] = None
        else:
            ok, conv = convert(v, typ)
            bad |= not ok
            out[name] = conv
    if bad:
        return "rejected", "type"
    if out["latitude"] is None or out["longitude"] is None or out["dt"] is None:
        return "rejected", "key"
    return "ok", out


def redact(text):
    if text is None:
        return None
    return re.sub(r"(appid=)[^&\s'\"()]*", r"\1***", text)


STORED = ["latitude", "longitude", "city_name", "dt", "temp", "feels_like", "temp_min", "temp_max",
          "pressure", "humidity", "visibility", "wind_speed", "wind_deg", "wind_gust", "rain_1h",
          "clouds_all", "country", "sunrise", "sunset", "timezone"]


def to_stored_units(fields, units):
    f = dict(fields)
    for c in ["temp", "feels_like", "temp_min", "temp_max"]:
        if f[c] is not None:
            if units == "metric":
                f[c] = f[c] + 273.15
            elif units == "imperial":
                f[c] = (f[c] - 32.0) * 5.0 / 9.0 + 273.15
    if units == "imperial":
        for c in ["wind_speed", "wind_gust"]:
            if f[c] is not None:
                f[c] = f[c] * 0.44704
    return f


def ingest(stored_rows, raw_rows, units_by_poll):
    """Apply parsed responses one by one in (requested_at, fetch_id) order."""
    table = {(r["latitude"] + 0.0, r["longitude"] + 0.0, r["dt"]): dict(r) for r in stored_rows}
    seen = {}
    for r in raw_rows:
        seen.setdefault(r["fetch_id"], r)
    parsed = []
    for r in seen.values():
        outcome, fields = decode(r)
        if outcome == "ok":
            parsed.append((r["requested_at"], r["fetch_id"], to_stored_units(fields, units_by_poll.get(r["poll_id"]))))
    for _, _, f in sorted(parsed, key=lambda t: (t[0], t[1])):
        key = (f["latitude"] + 0.0, f["longitude"] + 0.0, f["dt"])
        if key in table:
            row = table[key]
            for c in STORED:
                if c not in ("latitude", "longitude", "dt", "city_name"):
                    row[c] = f[c]
        else:
            table[key] = {c: f[c] for c in STORED}
    return list(table.values())
