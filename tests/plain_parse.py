"""A plain-Python statement of the parse rules, for brute-force checks on small tables."""

from __future__ import annotations

import json

from pacekeeper.schema import ACTIVITY_COLUMNS, PAYLOAD_COLUMNS


class Pairs(list):
    """A JSON object as its key/value pairs, in order, repeats kept (what compact text keeps)."""


def _refuse(_):
    raise ValueError("not JSON")


def loads(text):
    return json.loads(text, object_pairs_hook=Pairs, parse_constant=_refuse)


def strict_object(text):
    """The top-level pairs of a well-formed JSON object, else None."""
    if text is None:
        return None
    try:
        v = loads(text)
    except ValueError:
        return None
    return v if isinstance(v, Pairs) else None


def _freeze(v):
    if isinstance(v, Pairs):
        return ("obj", tuple((k, _freeze(x)) for k, x in v))
    if isinstance(v, list):
        return ("arr", tuple(_freeze(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v)) if isinstance(v, float) else ("int", v)
    return ("str", v)


_TYPES = {n: type(t).__name__ for n, t in ACTIVITY_COLUMNS}


def parse_value(column, v):
    """The value a payload column holds after parsing, as a comparable token (None for null)."""
    kind = _TYPES[column]
    if v is None:
        return None
    if kind == "IntegerType":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if kind == "BooleanType":
        return v if isinstance(v, bool) else None
    return _freeze(v)


def parse_record(pairs):
    """The 63 payload columns of a document.  A repeated key keeps its last value
    that reads as the column's type (JSON null included); a later value of the
    wrong type leaves the earlier one in place."""
    last, parsed = {}, {}
    for k, v in pairs:
        last[k] = v
        if k in _TYPES:
            p = parse_value(k, v)
            if v is None or p is not None:
                parsed[k] = p
    return tuple(parsed.get(c) for c in PAYLOAD_COLUMNS), last
