"""Brute-force, single-process versions of the loader's rules, used to check the Spark jobs
on small inputs. They follow the documented rules directly, record by record."""

from __future__ import annotations

import json
from decimal import Decimal


class Reject(Exception):
    pass


def _no_dup_keys(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise Reject("duplicate key")
        out[k] = v
    return out


def decode(payload: bytes) -> str:
    return payload.decode("utf-8", "replace")


def parse(text: str):
    """(reason, events): reason is None for an accepted record."""
    if text is None or text.strip() == "":
        return "empty", []
    try:
        doc = json.loads(text, object_pairs_hook=_no_dup_keys)
    except (ValueError, Reject):
        return "invalid_json", []
    if isinstance(doc, dict):
        return None, [doc]
    if isinstance(doc, list) and doc and all(isinstance(e, dict) for e in doc):
        return None, list(doc)
    return "not_object", []


def _strip_nulls(v):
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    return v


def text_of(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        digits = format(Decimal(repr(v)), "f")
        return digits if "." in digits else digits + ".0"
    return _compact(_strip_nulls(v))


def _compact(v) -> str:
    """Compact JSON with keys in order and numbers without exponents."""
    if isinstance(v, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v[k])}" for k in sorted(v)) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_compact, v)) + "]"
    return json.dumps(v, ensure_ascii=False) if v is None or isinstance(v, str) else text_of(v)


def kind_of(v) -> str:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, list):
        return "array"
    return "object"


def leaves(value, path):
    """(path, value) of every non-null leaf under ``value``."""
    if isinstance(value, dict):
        for k, v in value.items():
            yield from leaves(v, path + [k])
    elif value is not None:
        yield path, value


def flatten_event(event: dict, roots, drop=("_metadata",)):
    """(path, value) cells of one event: chosen roots flattened, others whole."""
    lowered = None if roots is None else {r.lower() for r in roots}
    for k, v in event.items():
        if k in drop or v is None or v == {}:
            continue
        if isinstance(v, dict) and (lowered is None or k.lower() in lowered):
            yield from leaves(v, [k])
        else:
            yield [k], v


def column_name(path) -> str:
    return "_".join(p.replace(".", "_") for p in path)


def record_cells(text: str, roots, ref: str):
    """(reason, cells) of one record, cells as (event_ref, path, column_name, value)."""
    reason, events = parse(text)
    if reason:
        return reason, []
    cells = []
    for i, ev in enumerate(events):
        by_upper = {}
        evc = list(flatten_event(ev, roots))
        for path, v in evc:
            by_upper.setdefault(column_name(path).upper(), set()).add(tuple(path))
        if any(len(p) > 1 for p in by_upper.values()):
            return "name_collision", []
        cells += [(f"{ref}/{i}", path, column_name(path), v) for path, v in evc]
    return None, cells
