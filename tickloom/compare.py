"""Compare a Spark result with a reference result row for row (used by the test suites)."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", repr(round(x, 6)) if isinstance(x, float)
                  else repr(x)) for x in row)


def rows_of(records, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in records], key=_key)


def same(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, ref_rows, columns, limit=5):
    """Empty list when equal; otherwise a few differing rows from each side."""
    left = rows_of(spark_rows, columns)
    right = rows_of(ref_rows, columns)
    if len(left) == len(right) and all(same(x, y) for lr, rr in zip(left, right) for x, y in zip(lr, rr)):
        return []
    lset = {repr(r) for r in left}
    rset = {repr(r) for r in right}
    only_l = [r for r in left if repr(r) not in rset][:limit]
    only_r = [r for r in right if repr(r) not in lset][:limit]
    return [f"rows {len(left)} vs {len(right)}", f"only spark: {only_l}", f"only reference: {only_r}"]
