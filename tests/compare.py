"""Comparing query results: keyed rows, doubles within a relative tolerance, NaN equal to NaN."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd

REL_TOL = 1e-12


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        a, b = float(a), float(b)
        if a == b:
            return True
        if math.isinf(a) or math.isinf(b):
            return False
        return abs(a - b) <= REL_TOL * max(abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                     cols: list[str] | None = None) -> None:
    """Assert equal row sets; rows are matched by ``keys`` (or by full order after sorting)."""
    cols = cols or list(expected.columns)
    assert set(cols) <= set(actual.columns), f"missing columns {set(cols) - set(actual.columns)}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if keys:
        exp = {tuple(_norm(v) for v in k): r for k, r in zip(rows_of(expected, keys), rows_of(expected, cols))}
        assert len(exp) == len(expected), "expected keys are not unique"
        bad = []
        for k, r in zip(rows_of(actual, keys), rows_of(actual, cols)):
            e = exp.get(k)
            if e is None or not all(_same(x, y) for x, y in zip(r, e)):
                bad.append((k, r, e))
        assert not bad, f"{len(bad)} mismatched rows, e.g. {bad[:3]}"
    else:
        a = sorted(rows_of(actual, cols), key=repr)
        e = sorted(rows_of(expected, cols), key=repr)
        bad = [(x, y) for x, y in zip(a, e) if not all(_same(p, q) for p, q in zip(x, y))]
        assert not bad, f"{len(bad)} mismatched rows, e.g. {bad[:3]}"
