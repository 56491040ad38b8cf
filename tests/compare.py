"""Comparing Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):  # a struct, which the other engine returns as a dictionary
        return v.asDict()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(left, right, limit: int = 5):
    """Differences between two row lists compared as multisets; empty when equal."""
    a, b = normalise(left), normalise(right)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
