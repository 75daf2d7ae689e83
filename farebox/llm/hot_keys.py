"""Joins whose keys may each stand for a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import BROADCAST_BYTES
from farebox.operators.joins import estimated_bytes

#: At most this many keys can each hold more than this fraction of all rows, so their table has a known bound.
HOT_KEYS = 10_000


def join_hot(rows: DataFrame, keyed: DataFrame, key: str, count: str, how: str = "inner", *, hot_keys: int = HOT_KEYS) -> DataFrame:
    """Join ``rows`` (``inner`` or ``left``) with ``keyed``, which has one row for each ``key``.

    ``count`` names the column of ``keyed`` that tells how many of ``rows`` have
    the key; it isn't returned. Keys with more than one in ``hot_keys`` of all
    rows are sent to every task, and the rows that have them stay where they
    are. No other key is large enough to slow down the task that receives it.
    ``keyed`` is read several times and should be a stored table.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    hot = F.col(count) * hot_keys > total
    often = F.broadcast(keyed.where(hot).drop(count))
    rare = rows.join(often.select(key), key, "left_anti").join(keyed.where(~hot).drop(count), key, how)
    return rows.join(often, key).unionByName(rare)


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, count: str, how: str = "inner", *, most: int = BROADCAST_BYTES, **options) -> DataFrame:
    """As ``join_hot``, but all of ``keyed`` is sent to every task where it measures at most ``most`` bytes."""
    if estimated_bytes(keyed) <= most:
        return rows.join(F.broadcast(keyed.drop(count)), key, how)
    return join_hot(rows, keyed, key, count, how, **options)
