"""Streaming jobs give the batch answer whatever the batching, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from farebox import queries
from farebox.plans import audit, files
from farebox.plans.cleaning import clean_trips
from farebox.schema import CLEAN_SCHEMA, TABLE_SCHEMAS, TRIP_COLUMNS
from farebox.sources import read_table
from farebox.sources.workspace import lasting_checkpoint_dir
from farebox.streaming import aggregates, clean_load, deliveries
from farebox.streaming.sources import stream_table
from tests.conftest import data_dir
from tests.oracle import normalise


def land_trip_parts(src: str, folder: str, parts: int) -> list[str]:
    """Split the trips table into ``parts`` files, newest pickups first (out of time order)."""
    table = pq.read_table(os.path.join(src, "trips.parquet"))
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    names = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        name = os.path.join(folder, f"trips_{parts - k:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), name)
        names.append(name)
    return names


def same(df_a, df_b):
    return normalise([tuple(r) for r in df_a.collect()]) == normalise([tuple(r) for r in df_b.collect()])


@pytest.fixture(scope="module")
def landing(scratch):
    return os.path.join(scratch, "landing_trips")


def test_clean_load_and_aggregates_survive_restart(spark, scratch, landing):
    src = data_dir("sf0.001")
    staged = os.path.join(scratch, "staged_trips")
    names = land_trip_parts(src, staged, 4)
    os.makedirs(landing, exist_ok=True)
    out = os.path.join(scratch, "stream_out")
    runs = [names[:2], names[2:]]  # stop after two files, restart with the rest landed
    for batch in runs:
        for name in batch:
            os.link(name, os.path.join(landing, os.path.basename(name)))
        stream = stream_table(spark, landing, "trips", max_files_per_trigger=1)
        clean_load.start_clean_load(stream, f"{out}/clean", f"{out}/ck_clean").awaitTermination()
        aggregates.start_audit_counts(stream, f"{out}/audit", f"{out}/ck_audit").awaitTermination()
        aggregates.start_hourly_pickups(stream, f"{out}/hourly", f"{out}/ck_hourly").awaitTermination()

    raw = read_table(spark, src, "trips")
    assert same(spark.read.schema(CLEAN_SCHEMA).orc(f"{out}/clean"), clean_trips(raw))
    assert same(aggregates.current_result(spark, f"{out}/audit"), audit.audit_raw_trips(raw))
    hourly = clean_trips(raw).groupBy(F.window("tpep_pickup_datetime", "1 hour").start.alias("hour_start")).agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fare_sum"))
    assert same(aggregates.current_result(spark, f"{out}/hourly"), hourly)


def test_deliveries_spread_over_many_batches(spark, scratch):
    """Lines dealt at random over files, so every delivery comes in parts and in any order."""
    src = data_dir("sf0.001")
    table = pq.read_table(os.path.join(src, "trip_lines.parquet"))
    part = np.random.default_rng(1).integers(0, 8, table.num_rows)
    landing, out = os.path.join(scratch, "landing_lines"), os.path.join(scratch, "delivery_out")
    os.makedirs(landing)
    for chunk in (range(5), range(5, 8)):  # stop after five files, restart with the rest landed
        for i in chunk:
            pq.write_table(table.filter(pa.array(part == i)), os.path.join(landing, f"trip_lines_{i}.parquet"))
        stream = stream_table(spark, landing, "trip_lines", max_files_per_trigger=1)
        deliveries.start_delivery_load(stream, f"{out}/raw", f"{out}/ck_raw").awaitTermination()
        deliveries.start_delivery_load(stream, f"{out}/late", f"{out}/ck_late", columns=deliveries.LATENESS_COLUMNS).awaitTermination()
    lines = read_table(spark, src, "trip_lines")
    assert same(deliveries.current_rows(spark, f"{out}/raw").select(*TRIP_COLUMNS), files.parse_trip_lines(lines))
    parsed = files.data_lines(lines).select("delivered_at", *files.parsed_columns())
    assert same(deliveries.lateness_totals(spark, f"{out}/late"), deliveries.lateness(parsed))


def test_a_newer_delivery_without_data_replaces_the_older(spark, scratch):
    """Made-up deliveries: the second holds a header only."""
    at = [dt.datetime(2017, 12, day) for day in (1, 2)]
    rows = [("a.csv", n, line, at[0]) for n, line in enumerate(["h", "", "1", "2"], 1)] + [("a.csv", 1, "h", at[1])]
    landing, out = os.path.join(scratch, "landing_empty"), os.path.join(scratch, "empty_out")
    spark.createDataFrame(rows, TABLE_SCHEMAS["trip_lines"]).write.parquet(f"{landing}/trip_lines.parquet")
    deliveries.start_delivery_load(stream_table(spark, landing, "trip_lines"), f"{out}/t", f"{out}/ck").awaitTermination()
    assert deliveries.current_rows(spark, f"{out}/t").count() == 0


STREAMS = {
    queries.stream_clean_load: lambda s, d: queries.clean_trips(s, d),
    queries.stream_audit_counts: lambda s, d: queries.audit_raw_trips(s, d),
    queries.stream_ingest_trip_files: lambda s, d: files.parse_trip_lines(queries.trip_lines(s, d)),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda f: f.__name__)
def test_table_folders_are_read_and_new_files_added_after_a_restart(spark, scratch, monkeypatch, stream):
    """Without a checkpoint folder named by the cluster, as in a new application."""
    folder = os.path.join(scratch, f"folders_{stream.__name__}")
    monkeypatch.setattr("farebox.sources.workspace.lasting_checkpoint_dir", lambda s: os.path.join(scratch, "lasting"))
    for name in ("sf0.001", "odd"):
        for table in ("trips", "trip_lines"):
            spark.read.parquet(os.path.join(data_dir(name), f"{table}.parquet")).write.mode("append").parquet(f"{folder}/{table}.parquet")
        assert same(stream(spark, folder), STREAMS[stream](spark, folder))


def test_the_lasting_checkpoint_folder_is_the_same_for_every_application(spark):
    class Unnamed:
        """A session whose cluster names no checkpoint folder."""

        class conf:
            get = staticmethod(lambda key, default=None: {"spark.sql.warehouse.dir": "/shared/wh"}.get(key, default))

    assert lasting_checkpoint_dir(Unnamed) == "/shared/wh/_checkpoints"
    assert lasting_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_each_batch_is_worked_out_in_as_many_tasks_as_it_has_partitions(spark, scratch):
    """Only the answer's few rows meet in one task, which writes them as one file."""
    def task(batch):
        own = F.udf(lambda _: TaskContext.get().partitionId(), "int")
        return batch.select("id", own("id").alias("task"))

    out = os.path.join(scratch, "batch_tasks")
    aggregates._store_each_batch(out, task, "parquet")(spark.range(0, 80, 1, 4), 0)
    stored = aggregates.current_result(spark, out)
    assert stored.count() == 80 and stored.select("task").distinct().count() == 4
    assert len(stored.inputFiles()) == 1
