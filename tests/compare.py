"""Row-set comparison with float tolerance, for checks against result SQL."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple("" if v is None else (f"{round(v, 6):.6f}" if isinstance(v, float) and not math.isnan(v)
                                       else str(v)) for v in row)


def same_value(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if hasattr(a, "as_integer_ratio") and hasattr(b, "as_integer_ratio"):
        return float(a) == float(b)
    return a == b


def assert_same_rows(actual, expected, tol=1e-9):
    actual = sorted((tuple(r) for r in actual), key=_key)
    expected = sorted((tuple(r) for r in expected), key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            assert same_value(x, y, tol), f"row {a} != {e}"
