"""Helpers of the tests: stored tables, DuckDB over them, comparison of rows."""

import math
import os
from decimal import Decimal

import duckdb


def build_session(*args, **kwargs):
    from reelrank.session import build_session as build
    return build(*args, **kwargs)


TABLES = ("movie_catalog", "user_ratings", "rating_events", "landed_lines", "search_requests", "club_ratings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A folder of stored tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, sql: str, tables: str, ordered: bool = False):
    """The Spark result and the result SQL give the same bag (or sequence) of rows."""
    got = [tuple(r) for r in df.collect()]
    want = duck(tables).execute(sql).fetchall()
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
    else:
        g, w = normalized_rows(got), normalized_rows(want)
        assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
        assert g == w
