"""Plain-Python versions of the record rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math
import re

MALFORMED = "Malformed JSON"
MISSING = "Missing required fields: name, email"
NOT_STRING = "email is not a string"

# Unicode White_Space characters plus the byte-order mark, written as escapes.
UNICODE_SPACE = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF])


class _Dup(ValueError):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Dup(k)
        out[k] = v
    return out


def _bad_constant(_):
    raise ValueError("non-standard constant")


def strict_json(text):
    """Parse standard JSON; None when malformed or a key repeats. Returns (ok, value)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return False, None


_MISSING = object()


def truthy(v) -> bool:
    if v is _MISSING or v is None or v is False:
        return False
    if isinstance(v, str):
        return v != ""
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    return True


def json_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v)


def classify(payload):
    """(error_message or None, name, email) for one intake payload."""
    ok, v = strict_json(payload)
    if not ok or not isinstance(v, dict):
        return MALFORMED, None, None
    name, email = v.get("name", _MISSING), v.get("email", _MISSING)
    if not truthy(name) or not truthy(email):
        return MISSING, None, None
    if not isinstance(email, str):
        return NOT_STRING, None, None
    return None, json_text(name), email.lower().strip(UNICODE_SPACE)


_NUM = re.compile(r"[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def lenient(text: str):
    s = text.lstrip(UNICODE_SPACE)
    m = _NUM.match(s)
    if not m:
        return None
    tok = m.group(0)
    if tok.lstrip("+-") == "Infinity":
        return -math.inf if tok.startswith("-") else math.inf
    return float(tok)


def is_integer(v) -> bool:
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())


def project(element):
    """(id, name, value, status) of one sync record, as the projection defines them."""
    if not isinstance(element, dict):
        return None, (None if element is None else None), None, "active"
    idv = element.get("id", _MISSING)
    if is_integer(idv):
        rid = str(int(idv))
    elif isinstance(idv, str):
        rid = idv
    else:
        rid = None
    name = element.get("name", _MISSING)
    name = None if name is _MISSING or name is None else json_text(name)
    val = element.get("value", _MISSING)
    if isinstance(val, bool) or val is _MISSING or val is None:
        value = None
    elif isinstance(val, (int, float)):
        value = float(val)
    elif isinstance(val, str):
        value = lenient(val)
    else:
        value = None
    status = element.get("status", _MISSING)
    status = json_text(status) if truthy(status) else "active"
    return rid, name, value, status


def reject_reason(element):
    if not isinstance(element, dict):
        return "not an object"
    idv = element.get("id", _MISSING)
    if idv is _MISSING or idv is None:
        return "missing id"
    if not is_integer(idv) and not isinstance(idv, str):
        return "invalid id"
    return None


def records(body, status):
    """(position, element) pairs of one response."""
    if status != 200:
        return []
    ok, v = strict_json(body)
    if not ok:
        return []
    if isinstance(v, list):
        return list(enumerate(v))
    return [(0, v)]
