"""Study parameters, the audit checks and the load rules.

Audit checks and load rules are two separate lists on purpose: some audited
problems are not enforced (store-and-forward flag, payment type), and some
enforced rules have no audit (duration, negative tips, zero totals). The
dropoff audit ends on 1 January while the load accepts dropoffs until
2 January, so a trip crossing New Year is flagged but kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions import flag, in_half_open, is_true, not_in


@dataclass(frozen=True)
class StudyParams:
    """Literal values of the study; defaults are those of the November-December 2017 study."""

    # Pickups must fall in [period_start, period_end).
    period_start: str = "2017-11-01 00:00:00"
    period_end: str = "2018-01-01 00:00:00"
    # The load accepts dropoffs up to one day after the period.
    dropoff_end: str = "2018-01-02 00:00:00"
    # Documented codes of the coded columns.
    vendor_ids: tuple[int, ...] = (1, 2)
    rate_codes: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    store_flags: tuple[str, ...] = ("Y", "N")
    payment_types: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    # Allowed amounts of the fixed surcharges, in dollars.
    extra_values: tuple[float, ...] = (0.0, 0.5, 1.0)
    mta_tax_values: tuple[float, ...] = (0.0, 0.5)
    surcharge_values: tuple[float, ...] = (0.0, 0.3)
    # Payment type that carries tips (credit card).
    card_payment: int = 1
    # Rate code of trips between Manhattan and JFK airport, and their flat fare in dollars.
    airport_rate_code: int = 2
    airport_flat_fare: float = 52.0
    # Tip band edges in dollars: [0-5), [5-10), [10-15), [15-20), >=20.
    tip_band_edges: tuple[float, ...] = (0.0, 5.0, 10.0, 15.0, 20.0)
    # Holiday windows: Christmas Day and New Year's Eve, as [start, end) pairs.
    holidays: tuple[tuple[str, str], ...] = field(
        default=(
            ("2017-12-25 00:00:00", "2017-12-26 00:00:00"),
            ("2017-12-31 00:00:00", "2018-01-01 00:00:00"),
        )
    )


DEFAULT = StudyParams()

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def audit_checks(p: StudyParams = DEFAULT) -> dict[str, Column]:
    """The sixteen audit predicates over raw trips, in report order.

    A row counts for a check only when the predicate is TRUE; a NULL tested
    value never counts (``NULL NOT IN (...)`` is NULL).
    """
    pay = F.col("payment_type")
    return {
        "pickup_out_of_period": ~in_half_open(PICKUP, p.period_start, p.period_end),
        "dropoff_out_of_period": ~in_half_open(DROPOFF, p.period_start, p.period_end),
        "zero_passengers": F.col("passenger_count") == 0,
        "negative_distance": F.col("trip_distance") < 0,
        "zero_distance": F.col("trip_distance") == 0,
        "invalid_rate_code": not_in("ratecodeid", p.rate_codes),
        "invalid_store_flag": not_in("store_and_fwd_flag", p.store_flags),
        "invalid_payment_type": not_in("payment_type", p.payment_types),
        "negative_fare": F.col("fare_amount") < 0,
        "zero_fare": F.col("fare_amount") == 0,
        "invalid_extra": not_in("extra", p.extra_values),
        "invalid_mta_tax": not_in("mta_tax", p.mta_tax_values),
        "invalid_surcharge": not_in("improvement_surcharge", p.surcharge_values),
        "tip_without_card": (pay != p.card_payment) & (F.col("tip_amount") > 0),
        "negative_tolls": F.col("tolls_amount") < 0,
        "negative_total": F.col("total_amount") < 0,
    }


def load_rules(p: StudyParams = DEFAULT) -> dict[str, Column]:
    """The thirteen load rules, in evaluation order. A row is kept when all are TRUE."""
    pay = F.col("payment_type")
    tip = F.col("tip_amount")
    return {
        "pickup_in_period": in_half_open(PICKUP, p.period_start, p.period_end),
        "dropoff_in_window": in_half_open(DROPOFF, p.period_start, p.dropoff_end),
        "dropoff_after_pickup": F.col(DROPOFF) > F.col(PICKUP),
        "passengers_not_zero": F.col("passenger_count") != 0,
        "distance_not_negative": F.col("trip_distance") >= 0,
        "rate_code_valid": F.col("ratecodeid").isin(list(p.rate_codes)),
        "fare_not_negative": F.col("fare_amount") >= 0,
        "extra_valid": F.col("extra").isin(list(p.extra_values)),
        "mta_tax_valid": F.col("mta_tax").isin(list(p.mta_tax_values)),
        "tip_matches_payment": ((pay == p.card_payment) & (tip >= 0)) | ((pay != p.card_payment) & (tip == 0)),
        "tolls_not_negative": F.col("tolls_amount") >= 0,
        "surcharge_valid": F.col("improvement_surcharge").isin(list(p.surcharge_values)),
        "total_positive": F.col("total_amount") > 0,
    }


def passes_all(p: StudyParams = DEFAULT) -> Column:
    """TRUE when every load rule is TRUE (a NULL anywhere rejects the row)."""
    rules = list(load_rules(p).values())
    out = rules[0]
    for r in rules[1:]:
        out = out & r
    return out


def first_failed_rule(p: StudyParams = DEFAULT) -> Column:
    """Name of the first load rule that is not TRUE, NULL when all pass."""
    expr = None
    for name, rule in load_rules(p).items():
        failed = ~is_true(rule)
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def first_failed_position(p: StudyParams = DEFAULT) -> Column:
    """Position (from 0) of the first load rule that is not TRUE, NULL when all pass."""
    expr = None
    for i, rule in enumerate(load_rules(p).values()):
        failed = ~is_true(rule)
        expr = F.when(failed, F.lit(i)) if expr is None else expr.when(failed, F.lit(i))
    return expr


def failed_rule_count(p: StudyParams = DEFAULT) -> Column:
    """How many load rules are not TRUE for the row."""
    total = None
    for rule in load_rules(p).values():
        f = flag(~is_true(rule))
        total = f if total is None else total + f
    return total


def holiday(p: StudyParams = DEFAULT) -> Column:
    """TRUE when the pickup falls in one of the holiday windows."""
    conds = [is_true(in_half_open(PICKUP, a, b)) for a, b in p.holidays]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
