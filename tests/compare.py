"""Comparison of a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["meal_lines", "food_catalog", "food_types", "diners", "meal_payloads", "food_pages", "landing_files", "reviewed_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x):
    if hasattr(x, "isoformat"):
        return str(_as_datetime(x))
    if isinstance(x, float) and x == int(x):
        return str(int(x))
    return str(x)


def mismatches(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}")
        return problems
    if len(spark_df) != len(duck_df):
        problems.append(f"row count {len(spark_df)} vs {len(duck_df)}")
        return problems
    a, b = rows_of(spark_df), rows_of(duck_df)
    for ra, rb in zip(a, b):
        if not _row_close(ra, rb, rel):
            problems.append(f"{ra} != {rb}")
            if len(problems) > 5:
                break
    return problems


def _close(x, y, rel):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        return _as_datetime(x) == _as_datetime(y)
    return x == y


def _as_datetime(x):
    import datetime as dt
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    if isinstance(x, dt.date):
        return dt.datetime(x.year, x.month, x.day)
    return x


def _row_close(ra, rb, rel):
    return len(ra) == len(rb) and all(_close(x, y, rel) for x, y in zip(ra, rb))
