"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["snapshot_files", "listing_rows", "result_pages", "score_requests",
                  "model_specs", "parity_cases"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duckdb_over(folder).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == v.minute == v.second == 0 else v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    rows_got = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    rows_exp = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in (key or cols)]

    def sort_key(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in idx))

    rows_got.sort(key=sort_key)
    rows_exp.sort(key=sort_key)
    for g, e in zip(rows_got, rows_exp):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
