"""Comparing all rows that share a bucket, with buckets of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import sized, store

#: Rows of a bucket that one group takes at once; a larger bucket is dealt to several groups.
BLOCK_ROWS = 1024

#: Gets a group's rows and which of their pairs are to be compared here; gives result rows.
Compare = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def compare_in_buckets(
    rows: DataFrame, bucket: Sequence[str], id_col: str, compare: Compare, schema: str, *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Let ``compare`` see every pair of rows that agree in the ``bucket`` columns exactly once.

    A bucket of more than ``block_rows`` rows is cut into blocks by a hash of
    ``id_col``, and each pair of blocks becomes a group of its own, so one
    frequent bucket spreads over many tasks, each with bounded memory.
    Buckets of one row are dropped. The ``bucket`` columns hold no nulls.
    """
    sizes = store(rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > block_rows))
    blocks = F.coalesce(F.ceil(F.col("_rows") / block_rows), F.lit(1))
    dealt = rows.join(sized(sizes), list(bucket), "left").withColumn("_blocks", blocks).drop("_rows")
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64(id_col), "_blocks"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    dealt = dealt.withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")})
    keys = [*bucket, "_low", "_high"]
    dealt = dealt.drop("_other", "_blocks").repartition(*keys).sortWithinPartitions(*keys)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in groups(batches, keys):
            found = []
            for begin, end in zip(starts, starts[1:]):
                if end - begin > 1:
                    group = batch.slice(begin, end - begin)
                    own = group.column("_own").to_numpy()
                    if group.column("_low")[0].as_py() == group.column("_high")[0].as_py():
                        pairs = ~np.eye(len(own), dtype=bool)
                    else:
                        pairs = own[:, None] != own[None, :]
                    if (result := compare(group, pairs)).num_rows:
                        found.append(result)
            if found:
                yield pa.concat_batches(found)

    return dealt.mapInArrow(compared, schema)


def groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Sorted rows in batches that end with a group, and where their groups begin and end."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([held, batch]) if held is not None else batch
        changes = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            changes |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        if len(starts) > 1:
            yield rows, starts
        held = rows.slice(starts[-1])
    if held is not None:
        yield held, [0, held.num_rows]


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row that each row reaches."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, root[None, :], len(root)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least
