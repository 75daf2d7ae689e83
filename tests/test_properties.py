"""Properties that hold on any input: accounting, idempotence, shares, agreement and partition independence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.plans import analysis, audit, cleaning
from farebox.plans.checks import audit_checks
from farebox.schema import TRIP_COLUMNS
from farebox.sources import read_table
from tests.conftest import data_dir
from tests.oracle import normalise

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def raw(spark, request):
    return read_table(spark, data_dir(request.param), "trips")


def collect(df):
    return normalise([tuple(r) for r in df.collect()])


def test_clean_plus_rejected_is_raw(raw):
    rec = {r["vendorid"]: r for r in cleaning.reconciliation(raw).collect()}
    assert all(r["raw_n"] == r["clean_n"] + r["rejected_n"] for r in rec.values())
    assert cleaning.clean_trips(raw).count() + cleaning.rejected_trips(raw).count() == raw.count()
    summary = cleaning.rejection_summary(raw).collect()
    assert sum(r["n_first_failed"] for r in summary) == cleaning.rejected_trips(raw).count()
    assert all(r["n_failed"] >= r["n_first_failed"] for r in summary)


def test_cleaning_is_idempotent(raw):
    once = cleaning.clean_trips(raw)
    again = cleaning.clean_trips(once.select(*TRIP_COLUMNS))
    assert collect(again) == collect(once)


def test_shares_sum_to_100(raw):
    clean = cleaning.clean_trips(raw)
    for df, col in [
        (analysis.passenger_share(clean), "percentage_count"),
        (analysis.payment_share(clean), "percentage_count"),
        (analysis.extra_charge_share(clean), "percentage_record"),
        (analysis.tip_bands(clean), "tip_segment_fraction"),
    ]:
        vals = [r[col] for r in df.collect()]
        assert abs(sum(vals) - 100.0) <= 0.01 * len(vals) + 1e-9


def test_scorecard_agrees_with_single_checks(raw):
    card = {(r["vendorid"], r["check_name"]): r["n"] for r in audit.vendor_scorecard(raw).collect()}
    for name in audit_checks():
        single = {r["vendorid"]: r["n"] for r in audit.check_by_vendor(raw, name).collect()}
        for (v, c), n in card.items():
            if c == name:
                assert single.get(v, 0) == n


def test_results_do_not_depend_on_partitioning(raw):
    shuffled = raw.repartition(7, F.rand(seed=3))
    for fn in (audit.audit_raw_trips, audit.invalid_values, audit.time_coverage, cleaning.rejection_summary):
        assert collect(fn(shuffled)) == collect(fn(raw))
    clean_a, clean_b = cleaning.clean_trips(raw), cleaning.clean_trips(shuffled)
    for fn in (analysis.monthly_avg_fare, analysis.tip_bands, analysis.speed_uplift):
        assert collect(fn(clean_b)) == collect(fn(clean_a))


def _rank_ok(values: np.ndarray, v: float, q: float, tol: float = 0.001) -> bool:
    n = len(values)
    below = np.sum(values < v) / n
    at_most = np.sum(values <= v) / n
    return v in values and below <= q + tol and at_most >= q - tol


def test_quantiles_are_occurring_values_within_rank_tolerance(raw):
    clean = cleaning.clean_trips(raw)
    tips = np.array([r[0] for r in clean.select("tip_amount").collect()])
    row = analysis.tip_quartiles(clean).collect()[0]
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert _rank_ok(tips, row[name], q)
    fares = {m: np.array([r[0] for r in clean.where(F.col("mnth") == m).select("fare_amount").collect()]) for m in (11, 12)}
    for r in analysis.fare_quantiles_by_month(clean).collect():
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(fares[r["mnth"]], r[name], q)


def test_mean_vs_median_matches_numpy(raw):
    clean = cleaning.clean_trips(raw)
    tips = np.array([r[0] for r in clean.select("tip_amount").collect()])
    row = analysis.tip_mean_vs_median(clean).collect()[0]
    assert row["mean"] == pytest.approx(tips.mean())
    assert row["mean_minus_median"] == pytest.approx(row["mean"] - row["p50"])
    dev = tips - tips.mean()
    skew = np.mean(dev ** 3) / np.mean(dev ** 2) ** 1.5
    assert row["skew"] == pytest.approx(skew, rel=1e-6)


def test_linear_fit_matches_least_squares(raw):
    clean = cleaning.clean_trips(raw).where("payment_type = 1")
    data = np.array([tuple(r) for r in clean.select("fare_amount", "passenger_count", "tip_amount").collect()], float)
    X = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1]])
    beta, *_ = np.linalg.lstsq(X, data[:, 2], rcond=None)
    resid = data[:, 2] - X @ beta
    r2 = 1 - resid @ resid / np.sum((data[:, 2] - data[:, 2].mean()) ** 2)
    row = analysis.tip_linear_fit(cleaning.clean_trips(raw)).collect()[0]
    assert (row["intercept"], row["coef_fare"], row["coef_passengers"]) == pytest.approx(tuple(beta), rel=1e-6, abs=1e-9)
    assert row["r2"] == pytest.approx(r2, rel=1e-6)
    assert row["n"] == len(data)


def test_raw_preview_rows_come_from_input(raw):
    preview = raw.sparkSession.createDataFrame(audit.raw_preview(raw).collect(), raw.schema)
    assert preview.count() == min(10, raw.count())
    assert preview.exceptAll(raw).count() == 0


def test_degenerate_statistics(spark):
    from farebox.schema import TRIP_SCHEMA
    import datetime as dt

    empty = cleaning.clean_trips(spark.createDataFrame([], TRIP_SCHEMA))
    assert analysis.passenger_tip_corr(empty).collect()[0][0] is None
    assert tuple(analysis.tip_linear_fit(empty).collect()[0])[:4] == (None, None, None, None)
    # Made-up trips with a constant party size: correlation and the fit's
    # passenger coefficient are undefined, not errors.
    t = dt.datetime(2017, 11, 3, 10, 0)
    rows = [(1, t, t + dt.timedelta(minutes=10), 2, 1.0, 1, "N", 1, 1, 1, 5.0 + k, 0.0, 0.5, 1.0 + k, 0.0, 0.3, 6.8 + 2 * k)
            for k in range(3)]
    clean = cleaning.clean_trips(spark.createDataFrame(rows, TRIP_SCHEMA))
    assert analysis.passenger_tip_corr(clean).collect()[0][0] is None
    fit = analysis.tip_linear_fit(clean).collect()[0]
    assert fit["coef_fare"] is None and fit["r2"] == pytest.approx(1.0)
    assert analysis.tip_mean_vs_median(clean.limit(1)).collect()[0]["skew"] is None


def test_null_sweep(spark):
    """A valid row with one column set to NULL is kept only for vendor, flag and the two zones."""
    import datetime as dt
    from farebox.schema import TRIP_SCHEMA

    t = dt.datetime(2017, 11, 3, 10, 0)
    base = [1, t, t + dt.timedelta(minutes=10), 1, 1.0, 1, "N", 1, 1, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8]
    rows = []
    for i in range(len(base)):
        r = list(base)
        r[i] = None
        rows.append(tuple(r))
    clean = cleaning.clean_trips(spark.createDataFrame(rows, TRIP_SCHEMA))
    kept_rows = clean.collect()
    nulls = set()
    for r in kept_rows:
        for c in TRIP_COLUMNS:
            if r[c] is None:
                nulls.add(c)
    assert nulls == {"vendorid", "store_and_fwd_flag", "pulocationid", "dolocationid"} and len(kept_rows) == 4
