"""Plain-Python versions of the wire rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ["delay", "gap", "direction", "vehicle", "temperature", "humidity", "precipitation", "rain",
          "snowfall", "windspeed", "incident", "latitude", "longitude", "timestamp"]
DOUBLES = {"delay", "gap", "temperature", "humidity", "precipitation", "rain", "snowfall", "windspeed",
           "latitude", "longitude"}
STRINGS = {"direction", "incident"}
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$")


class Pairs(list):
    pass


def as_text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def parse_object(text: str | None):
    """The (key, value) pairs of a text that is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        parsed = json.loads(text, object_pairs_hook=Pairs)
    except ValueError:
        return None
    return parsed if isinstance(parsed, Pairs) else None


def typed_value(name: str, v):
    """The value a field takes from a JSON value, or a rejection marker."""
    if v is None:
        return None
    if name == "vehicle":
        if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
            return v
        return REJECT
    if name in DOUBLES:
        if isinstance(v, bool):
            return REJECT
        if isinstance(v, (int, float)):
            return float(v)
        if v == "NaN":
            return math.nan
        return REJECT
    if name in STRINGS:
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    if name == "timestamp":
        if isinstance(v, int) and not isinstance(v, bool):
            return v * 1_000_000
        if isinstance(v, str) and _ISO.match(v):
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
        return REJECT
    raise KeyError(name)


REJECT = object()


def decode(value: bytes | None) -> dict:
    """Fields of one message; the timestamp as epoch microseconds."""
    pairs = parse_object(as_text(value))
    out = dict.fromkeys(FIELDS)
    if pairs is None:
        return out
    obj = dict(pairs)
    for n in FIELDS:
        if n in obj:
            t = typed_value(n, obj[n])
            out[n] = None if t is REJECT else t
    return out


def rejected_fields(value: bytes | None) -> set[str]:
    pairs = parse_object(as_text(value))
    if pairs is None:
        return set()
    obj = dict(pairs)
    return {n for n in FIELDS if n in obj and obj[n] is not None and typed_value(n, obj[n]) is REJECT}


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b
