"""Row-multiset comparison of Spark and DuckDB results, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        else:
            out.append((1, v))
    return tuple(out)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9):
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_), \
                    f"row {i} col {j}: {x!r} vs {y!r}\n{a}\n{b}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} vs {y!r}\n{a}\n{b}"
