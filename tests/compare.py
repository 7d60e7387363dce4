"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["user_records", "product_catalog", "category_map", "label_names", "enriched_orders"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return repr(tuple(round(x, 9) if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def diff(df, con, sql: str) -> str | None:
    """None when ``df`` and the SQL agree on column names and rows, else a description."""
    names, expected = duck_rows(con, sql)
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    if len(got) != len(expected):
        return f"row counts differ: {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        if not _close(g, e):
            return f"first difference:\n  spark  {g}\n  duckdb {e}"
    return None
