"""Comparison helpers: run reference SQL on DuckDB and compare with a Spark result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

INPUTS = ("stock_monthly", "security_names", "filings", "positions", "manager_class_lines")


def duck_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both hold the same rows (as multisets, floats within ``rel``), else a short report."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return f"columns missing from the expected rows: {missing}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: spark {len(spark_pdf)} vs expected {len(duck_pdf)}"
    a, b = _rows(spark_pdf, cols), _rows(duck_pdf, cols)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"row {i} differs:\n spark    {x}\n expected {y}"
    return None
