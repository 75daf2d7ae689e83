"""Column expressions.

All helpers return plain ``Column`` objects built from ``pyspark.sql.functions``,
so they stay inside whole-stage code generation and are pushed down where the
source allows it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(text: str) -> Column:
    """A wall-clock timestamp literal (``TIMESTAMP_NTZ``), independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def in_half_open(c: ColumnOrName, start: str, end: str) -> Column:
    """``start <= c < end`` for timestamps; NULL when ``c`` is NULL."""
    c = _col(c)
    return (c >= ts(start)) & (c < ts(end))


def not_in(c: ColumnOrName, values: Iterable) -> Column:
    """``c NOT IN (values)`` with SQL semantics: NULL (never true) when ``c`` is NULL."""
    return ~_col(c).isin(list(values))


def is_true(p: Column) -> Column:
    """TRUE only when ``p`` is TRUE; NULL becomes FALSE."""
    return F.coalesce(p, F.lit(False))


def any_true(preds: Sequence[Column]) -> Column:
    """OR of several predicates: TRUE when at least one is TRUE."""
    return functools.reduce(lambda a, b: a | b, preds)


def flag(p: Column) -> Column:
    """1 when ``p`` is TRUE, else 0 (``CASE WHEN p THEN 1 ELSE 0 END``)."""
    return F.when(p, F.lit(1)).otherwise(F.lit(0))


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals (Spark's ``round``, not ``bround``)."""
    return F.round(_col(c), scale)


def wall_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end`` for zone-less timestamps.

    ``unix_timestamp`` of a ``TIMESTAMP_NTZ`` ignores the session time zone, so a
    trip across a daylight-saving change keeps its clock duration.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def wall_micros(c: ColumnOrName) -> Column:
    """Microseconds since 1970 on the wall clock, for zone-less timestamps."""
    fraction = (F.date_part(F.lit("SECOND"), _col(c)) * 1_000_000).cast("long") % 1_000_000
    return F.unix_timestamp(_col(c)) * 1_000_000 + fraction


def speed_mph(
    distance: ColumnOrName = "trip_distance",
    pickup: ColumnOrName = "tpep_pickup_datetime",
    dropoff: ColumnOrName = "tpep_dropoff_datetime",
) -> Column:
    """Trip speed in miles per hour: distance / (wall-clock seconds / 3600).

    A zero duration gives NULL rather than an error.
    """
    hours = wall_seconds(pickup, dropoff) / F.lit(3600)
    return F.try_divide(_col(distance).cast("double"), hours)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pearson correlation as an aggregate that is NULL instead of failing.

    ``corr`` raises a division error under ANSI mode when a column is constant;
    the co-moment form below returns NULL for a constant column, a single row or
    no rows. Only rows where both values are present take part.
    """
    x, y = _col(x), _col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def band(c: ColumnOrName, edges: Sequence[float]) -> Column:
    """Label half-open bands ``[e0-e1)``, ..., and ``>=eN`` for the last edge.

    Values below the first edge and NULLs get a NULL label (no ELSE branch).
    """
    c = _col(c)

    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)

    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        label = F.lit(f"[{fmt(lo)}-{fmt(hi)})")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    last = edges[-1]
    cond = c >= F.lit(last)
    label = F.lit(f">={fmt(last)}")
    return F.when(cond, label) if expr is None else expr.when(cond, label)


def double_text(c: ColumnOrName) -> Column:
    """A double as its shortest round-trip decimal text with at least one decimal.

    ``CAST(double AS STRING)`` already gives the shortest digits but switches to
    scientific notation outside [1e-3, 1e7); those values are re-spelled in
    plain decimal through a wide decimal cast.
    """
    c = _col(c)
    s = c.cast("string")
    plain = F.regexp_replace(
        c.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?)0+$", "$1"
    )
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    sci = s.contains("E") & ~F.isnan(c)
    return F.when(sci & plain.isNotNull(), plain).otherwise(s)
