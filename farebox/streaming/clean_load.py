"""Clean raw trips as they stream in and append them to the partitioned clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farebox.plans.checks import DEFAULT, StudyParams
from farebox.plans.cleaning import clean_trips, rejected_trips
from farebox.schema import PARTITION_COLUMNS


def start_clean_load(
    raw_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    params: StudyParams = DEFAULT,
    fmt: str = "orc",
    available_now: bool = True,
) -> StreamingQuery:
    """Append the clean rows of ``raw_stream`` to files partitioned by month then vendor.

    The file sink commits each micro-batch in its own log next to the data,
    and readers of ``table_path`` only see committed files, so a restart from
    the checkpoint never writes a row twice. No state is kept: each row is
    kept or dropped on its own.
    """
    writer = (
        clean_trips(raw_stream, params)
        .writeStream.format(fmt)
        .option("compression", "snappy")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def start_reject_quarantine(
    raw_stream: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    params: StudyParams = DEFAULT,
    fmt: str = "orc",
    available_now: bool = True,
) -> StreamingQuery:
    """Append the rows the load drops, with their first failed rule, to a quarantine table."""
    writer = (
        rejected_trips(raw_stream, params)
        .writeStream.format(fmt)
        .option("compression", "snappy")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)
