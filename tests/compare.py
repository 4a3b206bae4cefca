"""Compare a Spark result with a DuckDB reference query, row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("announcements", "daily_bars", "deliveries")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(
    result: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    abs_: float = 1e-12,
    ordered: bool = False,
) -> None:
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    got = result.toPandas() if isinstance(result, DataFrame) else result
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        # Sort on the exact (non-float) columns first so float noise cannot reorder rows.
        exact = [i for i, c in enumerate(cols) if not pd.api.types.is_float_dtype(expected[c])]
        def key(r):
            return _sort_key(tuple(r[i] for i in exact)) + _sort_key(r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{rb}"
