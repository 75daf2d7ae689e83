"""Reversals and lasting changes of quality against plain Python, over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from farebox.plans import reversals
from farebox.plans.quality_shifts import best_runs, vendor_quality_shifts
from farebox.schema import TRIP_SCHEMA

START = dt.datetime(2017, 11, 1, 8)


def trip(pay, total, vendor=1, day=0, tip=0.0, flag="N"):
    start = START + dt.timedelta(days=day)
    return (vendor, start, start + dt.timedelta(minutes=9), 1, 0.0, 1, flag, 7, None, pay, float(total), 0.0, None, tip, 0.0, 0.0, float(total))


def test_equal_records_pair_off_by_payment_type(spark, monkeypatch):
    monkeypatch.setattr(reversals, "COPIES", 2)  # so that repeats take several steps
    minus = [trip(4, -5)] * 3 + [trip(None, -5), trip(2, -5, tip=-0.0)] + [trip(3, -6)] + [trip(3, -5, flag=None)]
    plus = [trip(1, 5)] * 2 + [trip(None, 5), trip(2, 5)] + [trip(1, 6, vendor=None)] + [trip(9, 5, flag=None)] * 2 + [trip(1, 0)]
    found = reversals.reversed_trips(spark.createDataFrame(minus + plus, TRIP_SCHEMA).repartition(4))
    assert found.columns == [*TRIP_SCHEMA.names, "cancels", "cancelled_payment_type"]
    got = sorted(((r.total_amount, r.store_and_fwd_flag, r.payment_type, r.cancels, r.cancelled_payment_type) for r in found.collect()), key=str)
    five = [(2, True, 1), (4, True, 1), (4, True, 2), (4, True, None), (None, False, None)]
    assert got == sorted([(-5.0, "N", *p) for p in five] + [(-6.0, "N", 3, False, None), (-5.0, None, 3, True, 9)], key=str)
    assert reversals.reversed_trips(spark.createDataFrame(plus, TRIP_SCHEMA)).count() == 0


def test_runs_cost_least():
    rng = random.Random(5)
    for days in (1, 6, 13, 14, 22, 40):
        trips = np.array([rng.randrange(1, 60) for _ in range(days)])
        failed = np.array([rng.randrange(0, n // (1 + 2 * (i > days // 2)) + 1) for i, n in enumerate(trips)])

        def cost(a, b):
            n, k = int(trips[a:b].sum()), int(failed[a:b].sum())
            return math.log(trips.sum()) - sum(x * math.log(x / n) for x in (k, n - k) if x)

        @cache
        def least(end):
            return 0 if end == 0 else min((least(a) + cost(a, end) for a in range(end - 6) if a == 0 or a >= 7), default=math.inf)

        runs = best_runs(trips, failed)
        assert [a for a, _ in runs] == [0, *(b for _, b in runs[:-1])] and runs[-1][1] == days
        if days >= 7:
            assert math.isclose(sum(cost(a, b) for a, b in runs), least(days)) and all(b - a >= 7 for a, b in runs)
        else:
            assert runs == [(0, days)]


def test_a_lasting_change_of_one_vendor(spark):
    # Vendor 2 fails more often from day 20 on; the one without an id only has five days.
    rows = [trip(1, -1 if i < (5 if v == 2 and day >= 20 else 1) else 9, vendor=v, day=day) for v in (1, 2) for day in range(40) for i in range(10)]
    rows += [trip(1, 9, vendor=None, day=day) for day in range(5)] + [trip(1, 9, day=-1)]
    found = vendor_quality_shifts(spark.createDataFrame(rows, TRIP_SCHEMA).withColumn("mta_tax", F.lit(0.5))).collect()
    day = lambda n: (START + dt.timedelta(days=n)).date()
    assert [tuple(r) for r in found] == [
        (None, day(0), day(4), 5, 0, 0.0), (1, day(0), day(39), 400, 40, 10.0), (2, day(0), day(19), 200, 20, 10.0), (2, day(20), day(39), 200, 100, 50.0)
    ]
