"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in list(v))
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        v = float(v)
        if math.isinf(v):
            return v
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, digits: int = 9) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a, b = rows(spark_pdf, digits), rows(duck_pdf, digits)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only Spark: {only_a}; only DuckDB: {only_b}")
