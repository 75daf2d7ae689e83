"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("trips", "trip_resend", "trip_lines", "code_lists")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 6) -> None:
    """Same columns in the same order and the same multiset of rows (floats to ``digits`` places)."""
    got_cols = spark_df.columns
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp_cols, exp_rows = duckdb_rows(source_dir, sql)
    exp = normalise(exp_rows, digits)
    assert [c.lower() for c in got_cols] == [c.lower() for c in exp_cols], (got_cols, exp_cols)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
