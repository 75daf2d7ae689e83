"""Running aggregates over streaming trips: audit counts and hourly pickups.

Both keep their state in the checkpoint and run in complete mode: the state
holds one row per key (per vendor, per pickup hour of the study period), and
each micro-batch stores the full current answer as one file of its own.
Readers take the answer of the latest batch, so there is one at any time. A
replayed batch replaces its own answer, so the sink is exactly once. No watermark is set, so rows that arrive days late still update their
window instead of being dropped; the state stays bounded because cleaned
pickups all fall inside the study period.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.plans.checks import DEFAULT, PICKUP, StudyParams, audit_checks
from farebox.plans.cleaning import clean_trips
from farebox.sources.workspace import join_path


BATCH = "batch"


def _store_each_batch(path: str, finish: Callable[[DataFrame], DataFrame], fmt: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, not coalesce, which would make one task aggregate and hold the state of all partitions.
        finish(batch).repartition(1).write.mode("overwrite").format(fmt).save(join_path(path, f"{BATCH}={batch_id}"))

    return write


def current_result(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The answer that the latest finished batch stored under ``path``."""
    answers = spark.read.format(fmt).load(path)
    latest = answers.agg(F.max(BATCH)).first()[0]
    return answers.where(F.col(BATCH) == latest).drop(BATCH)


def audit_state(raw_stream: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per vendor: rows and the number of rows failing each audit check (wide form)."""
    checks = audit_checks(params)
    return raw_stream.groupBy("vendorid").agg(
        *[F.count_if(p).alias(name) for name, p in checks.items()]
    )


def audit_long(wide: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Wide per-vendor counts to ``check_name, vendorid, n`` rows with ``n > 0``."""
    names = list(audit_checks(params))
    pairs = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n")) for n in names]
    return (
        wide.select("vendorid", F.inline(F.array(*pairs)))
        .where(F.col("n") > 0)
        .select("check_name", "vendorid", "n")
    )


def start_audit_counts(
    raw_stream: DataFrame, result_path: str, checkpoint: str, *, params: StudyParams = DEFAULT,
    fmt: str = "parquet", available_now: bool = True,
) -> StreamingQuery:
    """Keep per-vendor audit counts current in ``result_path`` while raw trips stream in."""
    writer = (
        audit_state(raw_stream, params)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_store_each_batch(result_path, lambda b: audit_long(b, params), fmt))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_state(raw_stream: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Clean trips per wall-clock pickup hour: trips and fare sum."""
    clean = clean_trips(raw_stream, params)
    return clean.groupBy(F.window(PICKUP, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum")
    )


def start_hourly_pickups(
    raw_stream: DataFrame, result_path: str, checkpoint: str, *, params: StudyParams = DEFAULT,
    fmt: str = "parquet", available_now: bool = True,
) -> StreamingQuery:
    """Keep hourly counts and fare sums of clean trips current, whatever order rows arrive in."""
    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("w.start").alias("hour_start"), "trips", "fare_sum")

    writer = (
        hourly_state(raw_stream, params)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_store_each_batch(result_path, finish, fmt))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
