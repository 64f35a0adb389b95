"""Compare a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

LANDED_TABLES = ("invoice_lines", "country_currency", "fx_replies", "load_runs")


def duck(root: str, tables=LANDED_TABLES):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", format(v, ".9g"))
    if isinstance(v, int):
        return ("dec", str(Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_matches(df, con, sql: str, max_show: int = 8):
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(rel.fetchall())
    if got != want:
        extra = list((got - want).items())[:max_show]
        missing = list((want - got).items())[:max_show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
