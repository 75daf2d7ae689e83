"""Small document tables for the tests, with the rows that real tables surprise with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: Sequence[str | None], langs: Sequence[str | None] = (), sources: Sequence[str | None] = ()) -> DataFrame:
    """Texts numbered from 0, dealt over a few tasks."""
    pick = lambda values, i: values[i % len(values)] if values else None
    rows = [(i, t, pick(langs, i), pick(sources, i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def reached(ids: Sequence[int], links: Sequence[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that each id reaches over the links, itself included."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least
