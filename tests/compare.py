"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import contextlib
import io
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "services",
    "service_endpoints",
    "name_patterns",
    "authentication_rules",
    "impersonation_rules",
    "device_rules",
    "db_roles",
    "role_members",
    "properties",
    "collection_members",
    "entitlement_changes",
    "api_requests",
    "documents",
    "embeddings",
)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df: DataFrame, base: str, sql: str) -> int:
    """Assert equal column names and equal rows as multisets; return the row count."""
    cols, expected = duckdb_rows(base, sql)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    e, g = normalized(expected), normalized(got)
    if e != g:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(
            f"{len(g)} rows, expected {len(e)}; missing e.g. {missing}; unexpected e.g. {extra}"
        )
    return len(g)


def plan_text(df: DataFrame) -> str:
    """The physical plan as ``explain`` prints it."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()
