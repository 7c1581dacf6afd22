"""Order-insensitive comparison of result frames from Spark and DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np
import pandas as pd


def _cell(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "None"
        if float(v).is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{float(v):.9g}"
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        return str(ts.date()) if ts.time() == datetime.time() else str(ts)
    return str(v)


def canonical(df: pd.DataFrame, columns: list[str], ordered: bool = False) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object)] for c in columns})
    if not ordered:
        out = out.sort_values(columns)
    return out.reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame,
                     order_by: list[str] | None = None) -> None:
    """Same multiset of rows; doubles to 9 significant digits. With ``order_by``, the rows
    must also come in the same sequence of those columns (ties may come in any order)."""
    columns = list(actual.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected frame lacks {missing}"
    if order_by:
        seq_a = canonical(actual, order_by, ordered=True)
        seq_b = canonical(expected, order_by, ordered=True)
        assert seq_a.equals(seq_b), "rows come in a different order"
    a = canonical(actual, columns)
    b = canonical(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} rows differ, first:\n{a[diff].head(3)}\n{b[diff].head(3)}"
