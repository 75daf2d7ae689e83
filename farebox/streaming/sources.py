"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import TABLE_SCHEMAS


def stream_table(
    spark: SparkSession, folder: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` that land in ``folder``.

    Files named ``<name>*.parquet``, and all files in folders of such a name,
    are picked up as they appear; each is read once, in arrival order, with the
    declared schema.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
