"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of ``source_dir`` as Parquet, with its declared schema when it has one.

    The scan is lazy: later filters and projections are pushed into the Parquet
    reader (``PushedFilters``, a pruned ``ReadSchema``).
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
