"""Comparison of a Spark result with a DuckDB result, as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("listings", "fetches", "raw_bars")


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if type(v).__name__ == "datetime" and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False, tol: float = 1e-6) -> str | None:
    """None when equal; else a short description of the first difference."""
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a = rows_of(spark_pdf, cols)
    b = rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if not _close(u, v, tol):
                return f"row {i} column {c}: spark {u!r} vs duckdb {v!r}\n  spark {x}\n  duck  {y}"
    return None
