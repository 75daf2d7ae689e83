"""Overlaps, chains, quantiles and duration estimates against plain Python, over made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farebox import queries
from farebox.operators import binned_quantiles, chains, hourly_overlap
from farebox.plans.fleet import trip_duration_estimates
from tests.conftest import data_dir

START = dt.datetime(2017, 11, 5, 0, 0)
rng = random.Random(11)


def test_overlap_of_spans_counted_instant_by_instant(spark):
    spans = [(rng.randrange(0, 200), rng.randrange(1, 90)) for _ in range(60)] + [(60, 60), (120, 60), (0, 1), (400, 1500)]
    spans = [(a, a + n) for a, n in spans]
    told = [(START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=b)) for a, b in spans]
    found = hourly_overlap(spark.createDataFrame(told, "a timestamp_ntz, b timestamp_ntz"), "a", "b").collect()
    running = [sum(a <= minute < b for a, b in spans) for minute in range(2000)]
    hours = {START + dt.timedelta(hours=h): running[60 * h : 60 * h + 60] for h in range(33)}
    assert {r.hour_start: (r.peak, round(r.mean, 9)) for r in found} == {h: (max(n), round(sum(n) / 60, 9)) for h, n in hours.items() if max(n)}
    assert len(found) == sum(max(n) > 0 for n in hours.values())


def test_chains_cross_hours_and_pair_off_best(spark):
    events = [(key, START + dt.timedelta(seconds=rng.randrange(0, 30_000), microseconds=rng.choice([0, 1, 999_999]))) for key in (1, 2, None) for _ in range(90)]
    events += [(3, START), (3, START + dt.timedelta(minutes=10)), (4, START), (4, START + dt.timedelta(minutes=10, microseconds=1))]
    found = chains(spark.createDataFrame(events, "k int, t timestamp_ntz").repartition(5), ["k"], "t", 600_000_000).collect()
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        best = [0, 0]  # most pairs among the first i events
        for i in range(1, len(times)):
            paired = best[i - 1] + 1 if times[i] - times[i - 1] <= dt.timedelta(minutes=10) else 0
            best.append(max(best[i], paired))
        assert sum(r.n // 2 for r in found if r.k == key) == best[-1]
        assert sum(r.n for r in found if r.k == key) == len(times)


@pytest.mark.parametrize("width", [0.001, 3.0, 1e9])
def test_quantiles_do_not_depend_on_the_bins(spark, width):
    rows = [(k, rng.choice([rng.gauss(0, 50), 1.5])) for k in (1, 2, None) for _ in range(rng.randrange(50, 90))] + [(5, 2.0), (6, None)]
    found = binned_quantiles(spark.createDataFrame(rows, "k int, v double"), "v", {"low": 0.25, "high": 0.75}, ["k"], width=width)
    expected = {}
    for key in (1, 2, None, 5):
        values = sorted(v for k, v in rows if k == key)
        at = lambda q: next(v for i, v in enumerate(values, 1) if i >= q * len(values))
        expected[key] = (at(0.25), at(0.75))
    assert {r.k: (r.low, r.high) for r in found.collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_duration_estimates_beat_one_median(spark, scale):
    duration = F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime")
    trips = queries.clean_trips(spark, data_dir(scale))
    november = trips.where("mnth = 11").agg(F.median(duration)).first()[0]
    found = queries.trip_duration_estimates(spark, data_dir(scale))
    off = lambda value: F.median(F.abs(value - F.col("duration_s")))
    rows, least, error, plain = found.agg(F.count("estimated_s"), F.min("estimated_s"), off(F.col("estimated_s")), off(F.lit(november))).first()
    assert rows == trips.where("mnth = 12").count() and least > 0
    assert error <= 0.6 * plain


def test_durations_without_earlier_trips_or_distance(spark):
    trips = queries.clean_trips(spark, data_dir("sf0.001")).where("mnth = 12")
    assert trip_duration_estimates(trips).count() == 0
    still = trip_duration_estimates(trips.withColumn("trip_distance", F.lit(0.0)), learn_month=12)
    assert still.where("estimated_s is null or estimated_s < 1").count() == 0 < still.count()
