"""Every audit check and load rule at its limits, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.functions import is_true
from farebox.plans.checks import audit_checks, load_rules
from farebox.plans.cleaning import clean_trips
from farebox.schema import TRIP_SCHEMA

#: A made-up trip that no check flags and every rule keeps.
GOOD = {
    "vendorid": 1, "tpep_pickup_datetime": "2017-11-15 10:00:00", "tpep_dropoff_datetime": "2017-11-15 10:20:00", "passenger_count": 1,
    "trip_distance": 2.5, "ratecodeid": 1, "store_and_fwd_flag": "N", "pulocationid": 10, "dolocationid": 20, "payment_type": 1,
    "fare_amount": 12.0, "extra": 0.5, "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 14.3,
}
P, D = "tpep_pickup_datetime", "tpep_dropoff_datetime"
#: What is changed, the audit checks that then count the trip, and the load rules that then fail.
CASES = [
    ({}, "", ""),
    ({P: "2017-11-01 00:00:00", D: "2017-11-01 00:00:01"}, "", ""),
    ({P: "2017-10-31 23:59:59"}, "pickup_out_of_period", "pickup_in_period"),
    ({P: "2017-12-31 23:59:59", D: "2018-01-01 00:10:00"}, "dropoff_out_of_period", ""),
    ({P: "2018-01-01 00:00:00", D: "2018-01-01 00:10:00"}, "pickup_out_of_period dropoff_out_of_period", "pickup_in_period"),
    ({P: "2017-12-31 23:00:00", D: "2017-12-31 23:59:59"}, "", ""),
    ({P: "2017-12-31 23:00:00", D: "2018-01-01 00:00:00"}, "dropoff_out_of_period", ""),
    ({P: "2017-12-31 23:00:00", D: "2018-01-01 23:59:59"}, "dropoff_out_of_period", ""),
    ({P: "2017-12-31 23:00:00", D: "2018-01-02 00:00:00"}, "dropoff_out_of_period", "dropoff_in_window"),
    ({P: "2017-11-01 00:00:00", D: "2017-10-31 23:59:59"}, "dropoff_out_of_period", "dropoff_in_window dropoff_after_pickup"),
    ({P: None}, "", "pickup_in_period dropoff_after_pickup"),
    ({D: "2017-11-15 10:00:01"}, "", ""),
    ({D: "2017-11-15 10:00:00"}, "", "dropoff_after_pickup"),
    ({"passenger_count": 0}, "zero_passengers", "passengers_not_zero"),
    ({"passenger_count": -1}, "", ""),
    ({"passenger_count": None}, "", "passengers_not_zero"),
    ({"trip_distance": 0.0}, "zero_distance", ""),
    ({"trip_distance": 0.01}, "", ""),
    ({"trip_distance": -0.01}, "negative_distance", "distance_not_negative"),
    *(({"ratecodeid": code}, "", "") for code in range(2, 7)),
    *(({"ratecodeid": code}, "invalid_rate_code", "rate_code_valid") for code in (0, 7, 99)),
    ({"ratecodeid": None}, "", "rate_code_valid"),
    ({"store_and_fwd_flag": "Y"}, "", ""),
    *(({"store_and_fwd_flag": flag}, "invalid_store_flag", "") for flag in ("y", "N ", "")),
    *(({"payment_type": kind, "tip_amount": 0.0}, "", "") for kind in range(1, 7)),
    *(({"payment_type": kind, "tip_amount": 0.0}, "invalid_payment_type", "") for kind in (0, 7)),
    ({"fare_amount": 0.0}, "zero_fare", ""),
    ({"fare_amount": 0.01}, "", ""),
    ({"fare_amount": -0.01}, "negative_fare", "fare_not_negative"),
    *(({"extra": x}, "", "") for x in (0.0, 1.0)),
    *(({"extra": x}, "invalid_extra", "extra_valid") for x in (-0.5, 0.3, 0.8, 4.5)),
    ({"mta_tax": 0.0}, "", ""),
    *(({"mta_tax": x}, "invalid_mta_tax", "mta_tax_valid") for x in (-0.5, 0.3, 1.0, 3.0)),
    ({"improvement_surcharge": 0.0}, "", ""),
    *(({"improvement_surcharge": x}, "invalid_surcharge", "surcharge_valid") for x in (-0.3, 0.5, 1.0)),
    ({"tip_amount": 0.0}, "", ""),
    ({"tip_amount": -0.01}, "", "tip_matches_payment"),
    ({"payment_type": 2, "tip_amount": 0.01}, "tip_without_card", "tip_matches_payment"),
    ({"payment_type": 2, "tip_amount": -0.01}, "", "tip_matches_payment"),
    ({"payment_type": None}, "", "tip_matches_payment"),
    ({"tolls_amount": 0.01}, "", ""),
    ({"tolls_amount": -0.01}, "negative_tolls", "tolls_not_negative"),
    ({"total_amount": 0.01}, "", ""),
    ({"total_amount": 0.0}, "", "total_positive"),
    ({"total_amount": -0.01}, "negative_total", "total_positive"),
]


@pytest.fixture(scope="module")
def trips(spark):
    def row(change):
        values = {**GOOD, **change}
        return tuple(dt.datetime.fromisoformat(values[c]) if c in (P, D) and values[c] else values[c] for c in TRIP_SCHEMA.names)

    return spark.createDataFrame([row(change) for change, _, _ in CASES], TRIP_SCHEMA).coalesce(1)


@pytest.mark.parametrize("kind", ["audit", "load"])
def test_limits(trips, kind):
    if kind == "audit":
        flags = [is_true(p).alias(name) for name, p in audit_checks().items()]
    else:
        flags = [(~is_true(p)).alias(name) for name, p in load_rules().items()]
    found = [{name for name, hit in r.asDict().items() if hit} for r in trips.select(*flags).collect()]
    wanted = [set((checks if kind == "audit" else rules).split()) for _, checks, rules in CASES]
    wrong = [(change, f, w) for (change, _, _), f, w in zip(CASES, found, wanted) if f != w]
    assert not wrong
    assert set().union(*wanted) == {f for f in (audit_checks() if kind == "audit" else load_rules())}


def test_the_load_keeps_what_no_rule_rejects(trips):
    assert clean_trips(trips).count() == sum(not rules for _, _, rules in CASES)
