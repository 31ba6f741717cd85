"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(tables_dir):
        if file.endswith(".parquet"):
            name = file[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{tables_dir}/{file}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return repr(x)


def _key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_matches_sql(df, sql: str, tables_dir: str, check_names: bool = True):
    cols, expected = duckdb_rows(sql, tables_dir)
    got = df.collect()
    if check_names:
        assert list(df.columns) == cols, (df.columns, cols)
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"
