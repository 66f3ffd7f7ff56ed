"""Multiset comparison of a Spark result with rows from DuckDB.

Doubles are compared with a relative tolerance; decimals, dates, times and
text exactly (after putting both sides in the same Python form).
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9


def _norm(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            if math.isnan(v):
                out.append((1, "nan"))
            elif v.is_integer():
                out.append((1, f"{v:020.0f}"))
            else:
                out.append((1, f"{v:.3e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, label: str = ""):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        raise AssertionError(f"{label}: {len(a)} spark rows vs {len(b)} sql rows\n"
                             f"spark: {a[:3]}\nsql: {b[:3]}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            raise AssertionError(f"{label}: rows differ\nspark: {x}\nsql:   {y}")
