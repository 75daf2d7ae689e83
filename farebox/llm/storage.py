"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.joins import estimated_bytes

#: Removes a job's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Largest join side that is sent whole to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; one under the warehouse when it is unset."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def _written(df: DataFrame, **options: str) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, **options)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return path, spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and return the stored table.

    This cuts the lineage: later jobs read files that outlive any executor, and
    the planner knows their size. What was shuffled for it is no longer needed
    then and goes at once. The files stay until the cluster clears its
    checkpoint folder, since results may read them at any later time.
    """
    return _written(df)[1]


@contextmanager
def short_lived() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a ``store`` for tables that are read within the block only; their files go when it ends."""
    made: list[tuple[str, DataFrame]] = []

    def keep(df: DataFrame) -> DataFrame:
        made.append(_written(df, compression="zstd"))
        return made[-1][1]

    yield keep
    for path, stored in made:
        # An empty table takes the place of the files, wherever the shared folder is.
        stored.sparkSession.range(0, 0, 1, 1).write.mode("overwrite").parquet(path)


def sized(stored: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table as a join side: broadcast when it measures at most ``most`` bytes.

    A larger table joins as the planner chooses, with a shuffle.
    """
    return F.broadcast(stored) if estimated_bytes(stored) <= most else stored


def unused(df: DataFrame, name: str) -> str:
    """A name for a helper column that ``df`` does not have yet."""
    held = {c.lower() for c in df.columns}
    while name in held:
        name += "_"
    return name
