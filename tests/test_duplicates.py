"""Duplicate finding against a brute-force count of identical rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import types as T

from farebox.operators import duplicate_groups

SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
    ]
)

T0 = dt.datetime(2017, 11, 1, 8, 0)

# Made-up rows: a large group of copies, NULLs in every position, both signed
# zeros (equal when grouped), NaN, unique rows and rows differing only by NULL placement.
ROWS = (
    [(1, 2.5, "a", T0)] * 40
    + [(None, None, None, None)] * 3
    + [(2, 0.0, "b", T0), (2, -0.0, "b", T0)]
    + [(3, float("nan"), "c", None)] * 2
    + [(4, None, "d", T0), (None, 4.0, "d", T0)]
    + [(i, float(i), str(i), T0 + dt.timedelta(minutes=i)) for i in range(10, 60)]
    + [(5, 1.0, None, T0), (5, 1.0, None, T0), (5, 1.0, "", T0)]
)


def _key(v):
    # NaN != NaN in Python; group it under one marker as Spark does.
    return "nan" if isinstance(v, float) and v != v else (0.0 if v == 0 else v)


def brute_force(rows):
    counts = Counter(tuple(_key(v) for v in r) for r in rows)
    return sorted(((k, n) for k, n in counts.items() if n > 1), key=repr)


def result(df):
    return sorted(((tuple(_key(v) for v in r[:4]), r[4]) for r in df.collect()), key=repr)


def test_duplicates_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    got = duplicate_groups(df, ["k", "x", "s", "t"], "copies")
    assert got.columns == ["k", "x", "s", "t", "copies"]
    assert result(got) == brute_force(ROWS)


def test_no_duplicates_gives_no_rows(spark):
    df = spark.createDataFrame([(i, float(i), "x", T0) for i in range(20)], SCHEMA)
    assert duplicate_groups(df).count() == 0
