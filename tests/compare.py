"""Run reference SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "reelyard", "plans", "sql")


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duck(location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, con, sql: str, tolerance: dict | None = None) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if tolerance:
        idx = [cols.index(c) for c in tolerance]

        def key(r):
            return tuple(x for i, x in enumerate(r) if i not in idx)
        got_by, exp_by = sorted(got, key=lambda r: repr(key(r))), sorted(expected, key=lambda r: repr(key(r)))
        assert len(got_by) == len(exp_by), f"{len(got_by)} rows vs {len(exp_by)}"
        for g, e in zip(got_by, exp_by):
            assert key(g) == key(e), f"row differs:\n spark {g}\n duck  {e}"
            for i, c in zip(idx, tolerance):
                if g[i] is None or e[i] is None:
                    assert g[i] == e[i]
                else:
                    assert abs(decimal.Decimal(str(g[i])) - decimal.Decimal(str(e[i]))) <= decimal.Decimal(
                        str(tolerance[c])), f"{c}: {g} vs {e}"
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)}; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
