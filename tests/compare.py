"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    got_names = spark_df.columns
    assert got_names == names, (got_names, names)
    got = normalise(tuple(r) for r in spark_df.collect())
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, mismatches[:5]
