"""Small per-record helpers for JSON trees whose shape is only known at run time.

They run inside ``mapInPandas`` tasks on Arrow batches; Spark partitions the
records and does the grouping, joining and diffing around them.
"""

from __future__ import annotations

import json
import re

SEP = "\x1f"  # joins the steps of a field path; '[]' marks "any list element"


def kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "bool"
    if isinstance(value, (int, float)):
        return "num"
    if isinstance(value, str):
        return "str"
    if isinstance(value, list):
        return "arr"
    return "obj"


def field_kinds(value, path: str = "", out: set | None = None) -> set:
    """Every (field path, JSON kind) pair below ``value``."""
    out = set() if out is None else out
    if isinstance(value, dict):
        for k, v in value.items():
            p = f"{path}{SEP}{k}"
            out.add((p, kind(v)))
            field_kinds(v, p, out)
    elif isinstance(value, list):
        p = f"{path}{SEP}[]"
        for v in value:
            out.add((p, kind(v)))
            field_kinds(v, p, out)
    return out


def quote_literals(value, null_paths: frozenset | set, path: str = ""):
    """true/false become "true"/"false" everywhere; null becomes "null" at the given paths."""
    if isinstance(value, dict):
        return {k: _quote_leaf(v, null_paths, f"{path}{SEP}{k}") for k, v in value.items()}
    if isinstance(value, list):
        return [_quote_leaf(v, null_paths, f"{path}{SEP}[]") for v in value]
    return value


def _quote_leaf(v, null_paths, p):
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null" if p in null_paths else None
    return quote_literals(v, null_paths, p)


def canonical(value) -> str:
    """Comparable text of a record: true/false/null as text, keys sorted, integral numbers as ints."""
    def norm(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        if v is None:
            return "null"
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v
    return whole_characters(json.dumps(norm(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def compact(value) -> str:
    return whole_characters(json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def whole_characters(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 cannot hold, written as their JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def loads(text):
    """Parse JSON text; None when it is not JSON."""
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None
