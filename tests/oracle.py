"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "pickups", "country_stats", "feedback", "app_registry", "warehouses", "name_globs", "book_texts",
    "questions", "chat_turns", "app_logs",
]


def duck(root: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of(df, places=6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def assert_same(df, root: str, sql: str, places: int = 6, check_columns: bool = True):
    """Multiset equality of rows, floats rounded to ``places``."""
    cols, expected = duck(root, sql)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = Counter(rows_of(df, places))
    want = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
