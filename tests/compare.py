"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, *, check_names: bool = True,
                     rel: float = 1e-6) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    got_rows = spark_df.collect()
    got_names = spark_df.columns
    if check_names:
        assert got_names == names, f"columns differ: {got_names} vs {names}"
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        assert _same(g, e, rel), f"row differs:\n spark  {g}\n duckdb {e}"
