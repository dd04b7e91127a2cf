"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns):
    return [tuple(_norm(v) for v in row) for row in df[list(columns)].astype(object).itertuples(index=False)]


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_matches(spark_df, tables_dir: str, sql: str, key=None, rel=1e-9):
    """Rows of the Spark result equal the SQL result (as multisets, floats to ``rel``)."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    sort_key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    if key:
        idx = [cols.index(k) for k in key]
        sort_key = lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx)
    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for rg, rw in zip(g, w):
        for c, x, y in zip(cols, rg, rw):
            assert _same(x, y, rel=rel), f"column {c}: {x!r} != {y!r}\nspark {rg}\nsql   {rw}"
