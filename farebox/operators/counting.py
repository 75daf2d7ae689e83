"""Counting operators.

Every operator here is a scan followed by a hash aggregate. Spark plans a
partial aggregate before the shuffle, so a key that holds a large share of the
rows (one vendor, one zone, one group of copies) is collapsed inside each task
and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import any_true


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, by: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; NULL is a key of its own."""
    return df.groupBy(*_keys(by)).agg(F.count(F.lit(1)).alias(name))


def violations(
    df: DataFrame, predicate: Column, by: str | Sequence[str] = "vendorid", name: str = "n"
) -> DataFrame:
    """Rows for which ``predicate`` is TRUE, counted per key and sorted by key.

    A key without such rows is absent rather than zero; a NULL predicate never counts.
    """
    keys = _keys(by)
    return count_by(df.where(predicate), keys, name).orderBy(*keys)


def check_counts(
    df: DataFrame,
    checks: Mapping[str, Column],
    by: str | Sequence[str] = "vendorid",
    *,
    any_name: str | None = None,
    check_column: str = "check_name",
) -> DataFrame:
    """Evaluate many boolean checks in one scan and count, per key, the rows where each is TRUE.

    Returns the long form ``by..., check_column, n, total`` with one row per key
    and check, zero counts included; ``total`` is the key's row count. With
    ``any_name``, an extra check that is TRUE when any other one is TRUE is added.
    """
    keys = _keys(by)
    named = dict(checks)
    if any_name is not None:
        named[any_name] = any_true(list(checks.values()))
    aggs = [F.count_if(p).alias(f"__c{i}") for i, p in enumerate(named.values())]
    wide = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), *aggs)
    pairs = [F.struct(F.lit(name).alias("k"), F.col(f"__c{i}").alias("v"))
             for i, name in enumerate(named)]
    return wide.select(
        *keys, "total", F.inline(F.array(*pairs))
    ).select(*keys, F.col("k").alias(check_column), F.col("v").alias("n"), "total")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column in one scan: ``column_name, n_null, n_rows`` in column order."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = [
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_null"))
        for i, c in enumerate(cols)
    ]
    return (
        wide.select("__rows", F.inline(F.array(*pairs)))
        .orderBy("pos")
        .select("column_name", "n_null", F.col("__rows").alias("n_rows"))
    )


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """Groups of rows equal in ``columns`` (NULL equals NULL) that occur more than once.

    A huge group of copies collapses inside each task before the shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    to_text: Mapping[str, Callable[[Column], Column]] | None = None,
    *,
    keep: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rows per distinct value of several columns, in long form ``column_name, value, n``.

    The scan is pre-aggregated on the tuple of (optionally masked) columns, so
    only the distinct combinations are exploded and re-counted. ``keep`` masks a
    column to NULL where its expression is not TRUE; masked NULLs are dropped
    from the result while genuine NULLs are kept unless ``keep`` is given for
    that column. ``to_text`` turns each value into its text form (default: cast).
    """
    to_text = dict(to_text or {})
    keep = dict(keep or {})
    masked = []
    for i, c in enumerate(columns):
        v = F.col(c)
        if c in keep:
            v = F.when(keep[c], v)
        masked.append(v.alias(f"__v{i}"))
    combos = df.groupBy(*masked).agg(F.count(F.lit(1)).alias("__n"))
    pairs = []
    for i, c in enumerate(columns):
        v = F.col(f"__v{i}")
        text = to_text[c](v) if c in to_text else v.cast("string")
        pairs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                text.alias("value"),
                (v.isNull() & F.lit(c in keep)).alias("__masked"),
            )
        )
    long = combos.select("__n", F.inline(F.array(*pairs))).where(~F.col("__masked"))
    return long.groupBy("column_name", "value").agg(F.sum("__n").cast("bigint").alias("n"))


def out_of_list_values(
    df: DataFrame,
    allowed: Mapping[str, Sequence],
    to_text: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Each non-NULL value outside its column's allowed list, with its row count."""
    keep = {c: ~F.col(c).isin(list(vals)) for c, vals in allowed.items()}
    return value_counts(df, list(allowed), to_text, keep=keep)
