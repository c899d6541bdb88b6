"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _canon(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    return v


def canonical_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return out


def _key(row, idx):
    return tuple("" if row[i] is None else str(row[i]) for i in idx)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str] | None, rel: float = 1e-9):
    """Same columns (by name), same row count, equal rows after sorting by ``keys`` (all columns if None)."""
    assert sorted(spark_pdf.columns) == sorted(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    cols = list(spark_pdf.columns)
    a = canonical_rows(spark_pdf, cols)
    b = canonical_rows(duck_pdf, cols)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    a.sort(key=lambda r: _key(r, idx))
    b.sort(key=lambda r: _key(r, idx))
    bad = []
    for ra, rb in zip(a, b):
        for i, c in enumerate(cols):
            if not _close(ra[i], rb[i], rel):
                bad.append((c, [ra[j] for j in idx], ra[i], rb[i]))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
