"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in re.findall(r"\b([a-z_]+)\b", sql):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        import numpy as np
        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return _norm(float(v))
        if isinstance(v, np.bool_):
            return bool(v)
    except ImportError:
        pass
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in pdf.to_dict("records")]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same(df, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    got = spark_rows(df)
    cols = list(df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = rows(got, cols), rows(expected, cols)
    if a != b:
        extra = [r for r in a if r not in set(b)][:5]
        missing = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}")
