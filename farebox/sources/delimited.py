"""Delimited text files read into the line layout ``file_name, line_no, line, delivered_at``.

Skipping a file's leading lines needs line numbers per *file*, but Spark
splits large files across tasks. Lines are numbered without moving them:

1. the lines are scanned once and stored with the
   ``monotonically_increasing_id()`` of their scan task, in which the lines of
   one split are consecutive; later steps read this copy, so they agree even if
   files would be split differently by then;
2. a small aggregate gives, per (file, split), its line count and first id;
3. a window over those few rows gives each split's offset within its file;
4. the offsets are joined back (size-checked broadcast) and
   ``line_no = offset + (id - first id) + 1``.

Only one row per split is shuffled, so this holds for files of any size,
and the leading lines are skipped per file, never per split or per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators import join_small
from farebox.plans.files import parse_trip_lines
from farebox.sources.workspace import ensure_checkpoint_dir


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their file, 1-based line number and file time.

    ``delivered_at`` is the file's modification time as wall-clock time of the session.
    """
    scanned = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.monotonically_increasing_id().alias("__id"),
    )
    ensure_checkpoint_dir(spark)
    scanned = scanned.checkpoint()
    splits = scanned.groupBy("file_name", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")
    )
    before = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "__block", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    numbered = join_small(scanned, offsets, ["file_name", "__block"])
    return numbered.select(
        "file_name",
        (F.col("__offset") + (F.col("__id") - F.col("__first")) + 1).cast("bigint").alias("line_no"),
        "line",
        "delivered_at",
    )


def read_trip_csv(spark: SparkSession, path: str, leading_lines: int = 2) -> DataFrame:
    """Typed raw trips from comma-separated files, skipping ``leading_lines`` lines of each file.

    No quoting, ``\\N`` or an empty field for NULL, NULL for a field that does
    not parse, missing trailing fields NULL and surplus fields ignored.
    """
    return parse_trip_lines(read_lines(spark, path), leading_lines)
