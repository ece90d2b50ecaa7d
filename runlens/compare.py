"""Order-insensitive comparison of query results, used to check jobs against references."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter


def normalize_value(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return normalize_value(v.tolist(), digits)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize_value(v) for v in r) for r in rows)


def diff(left_rows, right_rows, limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description of the difference."""
    a, b = as_multiset(left_rows), as_multiset(right_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} vs {sum(b.values())} rows; "
            f"only left: {only_a}; only right: {only_b}")
