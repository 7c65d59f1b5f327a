"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def rows_of(df: pd.DataFrame, columns):
    out = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_=1e-9, limit=5):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(expected.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:limit]}"
