"""Joins against a side that is usually small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    ShortType,
    StringType,
)

from farebox.sources.workspace import ensure_checkpoint_dir

# A broadcast side is sent whole to every executor and held there as a hash table.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead of a broadcast hash relation (row header, key and pointer), in bytes.
ROW_OVERHEAD_BYTES = 32


def _fixed_width(t: DataType) -> int | None:
    """Bytes of one value of a fixed-width type; ``None`` for types measured per value."""
    if isinstance(t, (BooleanType, ByteType)):
        return 1
    if isinstance(t, ShortType):
        return 2
    if isinstance(t, (IntegerType, FloatType, DateType)):
        return 4
    if isinstance(t, DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, (StringType, BinaryType)) or t.typeName() in ("array", "map", "struct", "variant"):
        return None
    return 8


def estimated_bytes(df: DataFrame) -> int:
    """Size of ``df`` as broadcast rows, from one aggregate over it.

    Fixed-width columns count at their width; strings and binaries at their
    actual length plus an offset word, so long file names are not undercounted;
    nested values at the length of their JSON text.
    """
    fixed = ROW_OVERHEAD_BYTES
    varying = []
    for field in df.schema.fields:
        width = _fixed_width(field.dataType)
        if width is not None:
            fixed += width
            continue
        fixed += 8
        value = F.col(field.name)
        if not isinstance(field.dataType, (StringType, BinaryType)):
            value = F.to_json(F.struct(value))
        varying.append(F.coalesce(F.sum(F.octet_length(value)), F.lit(0)))
    row = df.agg(F.count(F.lit(1)), *varying).first()
    return int(row[0]) * fixed + sum(int(v) for v in row[1:])


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    *,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after measuring it.

    ``small`` is typically an aggregate of ``big`` (one row per delivered file,
    say) whose size no promise bounds. It is checkpointed once under the
    cluster's checkpoint folder, so it is computed a single time, survives lost
    executors and is measured from the stored copy. At or under
    ``max_broadcast_bytes`` it is broadcast and ``big`` is never shuffled; above
    the bound the join is left to the planner (a shuffled sort-merge join, with
    adaptive execution splitting skewed keys).
    """
    small, fits = stored_and_measured(small, max_broadcast_bytes)
    if fits:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def stored_and_measured(
    small: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Checkpoint ``small`` under the cluster's checkpoint folder and say whether it fits a broadcast.

    The stored copy is computed once, survives lost executors and is what gets
    measured, so the size check never recomputes the plan behind it.
    """
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    return small, estimated_bytes(small) <= max_broadcast_bytes
