"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-4 * max(1.0, abs(a), abs(b))
    return str(a) == str(b)


def diff(spark_rows: list[dict], duck_rows: list[dict], cols: list[str]) -> str | None:
    """None if the two row multisets agree on ``cols`` (doubles to 1e-4 relative), else a message."""
    a = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(r[c]) for c in cols) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            return f"first differing row: {x} vs {y}"
    return None


def check_query(spark, query, sql: str, data_dir: str) -> None:
    df = query(spark, data_dir)
    cols = df.columns
    got = [r.asDict() for r in df.collect()]
    res = duck_over(data_dir).execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in cols if c not in names]
    assert not missing, f"statement lacks {missing}"
    msg = diff(got, want, cols)
    assert msg is None, msg
