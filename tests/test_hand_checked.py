"""Six hand-checkable trips whose analysis results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import analysis
from farebox.plans.cleaning import clean_trips
from farebox.schema import TRIP_SCHEMA


def _trip(vendor, pickup, dropoff, passengers, miles, payment, fare, extra, tip, total):
    ts = dt.datetime.fromisoformat
    return (vendor, ts(pickup), ts(dropoff), passengers, float(miles), 1, "N", 1, 1, payment,
            float(fare), float(extra), 0.5, float(tip), 0.0, 0.3, float(total))


# Made-up trips. Row 2 spans the daylight-saving change of 5 November, row 3
# a month end and row 6 the year end; all six pass every load rule.
ROWS = [
    _trip(1, "2017-11-01 00:00:00", "2017-11-01 00:30:00", 1, 5, 2, 10, 0, 0, 10.8),
    _trip(2, "2017-11-05 00:50:00", "2017-11-05 02:10:00", 2, 8, 1, 20, 0.5, 5, 26.3),
    _trip(1, "2017-11-30 23:45:00", "2017-12-01 00:15:00", 1, 4, 1, 12, 0.5, 4, 17.3),
    _trip(2, "2017-12-25 00:00:00", "2017-12-25 00:15:00", 1, 5, 1, 15, 0, 10, 25.8),
    _trip(1, "2017-12-26 00:00:00", "2017-12-26 00:20:00", 3, 3, 1, 9, 1, 15, 25.8),
    _trip(2, "2017-12-31 23:45:00", "2018-01-01 00:15:00", 1, 8, 1, 24, 0, 20, 44.8),
]


@pytest.fixture(scope="module")
def clean(spark):
    return clean_trips(spark.createDataFrame(ROWS, TRIP_SCHEMA))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_all_six_pass_cleaning(clean):
    assert clean.count() == 6


def test_monthly_avg_fare(clean):
    assert rows(analysis.monthly_avg_fare(clean)) == [(11, 18.13, 14.0), (12, 32.13, 16.0)]


def test_passenger_share(clean):
    assert rows(analysis.passenger_share(clean)) == [(1, 66.67), (2, 16.67), (3, 16.67)]


def test_payment_share(clean):
    assert rows(analysis.payment_share(clean)) == [(1, 83.33), (2, 16.67)]


def test_tip_mean_and_quartiles(clean):
    assert rows(analysis.avg_tip(clean)) == [(9.0,)]
    assert rows(analysis.tip_quartiles(clean)) == [(4.0, 5.0, 15.0)]


def test_extra_share_is_share_of_all_trips(clean):
    assert sorted(rows(analysis.extra_charge_share(clean))) == [(0, 50.0), (1, 50.0)]


def test_correlation(clean):
    assert rows(analysis.passenger_tip_corr(clean)) == [(0.26,)]


def test_solo_vs_group(clean):
    assert rows(analysis.solo_vs_group_tip(clean)) == [(0, 10.0), (1, 8.5)]


def test_tip_bands(clean):
    got = rows(analysis.tip_bands(clean))
    assert got[0] == ("[0-5)", 2, 6, 33.33)
    assert sorted(got[1:]) == sorted(
        [("[5-10)", 1, 6, 16.67), ("[10-15)", 1, 6, 16.67), ("[15-20)", 1, 6, 16.67), (">=20", 1, 6, 16.67)]
    )


def test_monthly_speed_is_mean_of_ratios_on_wall_clock(clean):
    # total miles over total hours would give 7.29 for November
    assert rows(analysis.monthly_avg_speed(clean)) == [(12, 15.0), (11, 8.0)]


def test_special_days(clean):
    assert rows(analysis.special_day_speed(clean)) == [(20.0, 16.0, 15.0)]


def test_holiday_speed(clean):
    assert rows(analysis.holiday_speed(clean)) == [(1, 18.0), (0, 8.25)]


def test_speed_uplift(clean):
    got = {(c, g): (m, d) for c, g, m, d in rows(analysis.speed_uplift(clean))}
    assert got[("month", 11)] == (8.0, 0.0)
    assert got[("month", 12)] == (15.0, 7.0)
    assert got[("holiday", 0)] == (8.25, 0.0)
    assert got[("holiday", 1)] == (18.0, 9.75)
