"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__ in ("int", "float") and float(v) or v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=lambda r: _key([_norm(v) for v in r]))
        right = sorted(right, key=lambda r: _key([_norm(v) for v in r]))
    for a, b in zip(left, right):
        assert len(a) == len(b), f"width {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
