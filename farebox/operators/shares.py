"""Shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import round_half_up


def group_shares(
    df: DataFrame,
    by: str | Sequence[str],
    *,
    count_name: str = "n",
    pct_name: str = "pct",
    total_name: str | None = None,
    scale: int | None = 2,
) -> DataFrame:
    """Rows per key and their percentage of all rows.

    The input is aggregated first; the grand total is then a window over the
    grouped rows only (one row per key), never over the detail rows, so the
    single-partition step handles a handful of rows whatever the input size.
    The total comes from the data, never from a constant.
    """
    keys = [by] if isinstance(by, str) else list(by)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    pct = F.lit(100.0) * F.col(count_name) / total
    out = grouped.select(
        *keys,
        count_name,
        *([total.alias(total_name)] if total_name else []),
        (round_half_up(pct, scale) if scale is not None else pct).alias(pct_name),
    )
    return out
