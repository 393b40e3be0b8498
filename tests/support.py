"""Shared helpers for the tests: data folders, DuckDB statements and frame
comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb




def data_dir(sf: str = "0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    return con


class Rows:
    """Column names and row tuples, with NULL kept apart from NaN."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)

    def column(self, name):
        i = self.columns.index(name)
        return [r[i] for r in self.rows]

    def dicts(self):
        return [dict(zip(self.columns, r)) for r in self.rows]


def duck_rows(folder: str, sql: str) -> Rows:
    con = duck_connection(folder)
    cur = con.execute(sql)
    return Rows([d[0] for d in cur.description], cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_match(actual: Rows, expected: Rows, key: list[str] | None = None,
                 rel: float = 1e-9, abs_: float = 1e-9, columns: list[str] | None = None):
    """Compare two tables as multisets of rows (sorted by ``key`` or all columns)."""
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    ia = [actual.columns.index(c) for c in columns]
    ie = [expected.columns.index(c) for c in columns]
    a = [tuple(_norm(r[i]) for i in ia) for r in actual.rows]
    e = [tuple(_norm(r[i]) for i in ie) for r in expected.rows]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    idx = [columns.index(k) for k in (key or columns)]

    def sort_key(row):
        return tuple((x is None, str(type(x)), x if x is not None else 0)
                     for x in (row[i] for i in idx))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _same(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\nrow {ra}\nexpected {re_}"
