"""Tables fed by delivered files, where a newer delivery of a file replaces the older one's rows.

The table is append-only: the exactly-once file sink adds every delivered line
with its file, its delivery time and its parsed columns, and no batch reads
what is stored. Which delivery of a file counts is decided when the table is
read. So a delivery can be spread over any number of micro-batches, and
deliveries can arrive in any order. Leading and empty lines are stored too,
marked as no data, so a newer delivery without data still replaces the older.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from farebox.plans.checks import DEFAULT, PICKUP, StudyParams
from farebox.plans.files import latest_lines, parsed_columns, split_lines
from farebox.schema import TRIP_COLUMNS, TRIP_TYPES

#: What lateness counts need of every trip.
LATENESS_COLUMNS = (PICKUP, "vendorid")


def delivered_schema(columns: Sequence[str] = TRIP_COLUMNS) -> StructType:
    own = [("file_name", StringType()), ("delivered_at", TimestampNTZType()), ("line_no", LongType()), ("is_data", BooleanType())]
    return StructType([StructField(name, kind) for name, kind in [*own, *((c, TRIP_TYPES[c]) for c in columns)]])


def delivered_rows(lines: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Every line with the given trip columns; ``is_data`` is false for leading and empty lines."""
    parsed = dict(zip(TRIP_COLUMNS, parsed_columns()))
    return split_lines(lines).select("file_name", "delivered_at", "line_no", "is_data", *(parsed[c] for c in columns))


def start_delivery_load(
    line_stream: DataFrame, table_path: str, checkpoint: str, *, columns: Sequence[str] = TRIP_COLUMNS, available_now: bool = True
) -> StreamingQuery:
    """Append delivered lines to the table at ``table_path`` as they arrive."""
    writer = (
        delivered_rows(line_stream, columns)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def current_rows(spark: SparkSession, table_path: str, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Stored data rows of each file's latest delivery."""
    stored = spark.read.schema(delivered_schema(columns)).parquet(table_path)
    return latest_lines(stored).where("is_data")


def lateness_totals(
    spark: SparkSession, table_path: str, params: StudyParams = DEFAULT, grace_days: int = 7
) -> DataFrame:
    """On-time and late trips per month and vendor over each file's latest delivery.

    A trip is late when its delivery arrives more than ``grace_days`` after the
    first instant of the month following its pickup month. Only pickups inside
    the study period count. Event time is the pickup; arrival time is the delivery.
    """
    return lateness(current_rows(spark, table_path, LATENESS_COLUMNS), params, grace_days)


def lateness(rows: DataFrame, params: StudyParams = DEFAULT, grace_days: int = 7) -> DataFrame:
    """On-time and late trips per month and vendor of rows with a pickup, a vendor and a delivery time."""
    pickup = F.col(PICKUP)
    in_period = (pickup >= F.lit(params.period_start).cast("timestamp_ntz")) & (
        pickup < F.lit(params.period_end).cast("timestamp_ntz")
    )
    deadline = F.date_add(F.add_months(F.trunc(pickup, "month"), 1), grace_days).cast("timestamp_ntz")
    late = F.col("delivered_at") > deadline
    return (
        rows.where(in_period)
        .groupBy(F.month(pickup).alias("mnth"), "vendorid")
        .agg(F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"))
        .orderBy("mnth", "vendorid")
    )
