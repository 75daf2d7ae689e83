"""Analyses of the clean trips: fares, passengers, payments, tips and speeds.

Every function takes a DataFrame in the clean layout (the clean table or a
cleaned raw DataFrame) and returns a small result. All are one scan plus a
partial/final aggregate; the shares take their total from a window over the
grouped rows, never over detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import band, flag, round_half_up, speed_mph, wall_seconds
from farebox.operators import (
    approx_quantiles,
    correlation,
    count_rows,
    discrete_quantiles,
    group_shares,
    grouped_means,
    linear_fit_2,
    mean_vs_quartiles,
)
from farebox.plans.checks import DEFAULT, PICKUP, StudyParams, holiday



def monthly_avg_fare(clean: DataFrame) -> DataFrame:
    """Mean total amount and mean fare per month, to 2 places."""
    return grouped_means(
        clean, "mnth", {"avg_total_amt": F.col("total_amount"), "avg_fare_amount": F.col("fare_amount")}, scale=2
    ).orderBy("mnth")


def passenger_distribution(clean: DataFrame) -> DataFrame:
    """Trips per party size, largest group first."""
    return (
        clean.groupBy(F.col("passenger_count").alias("passengers"))
        .agg(F.count(F.lit(1)).alias("number_of_passengers"))
        .orderBy(F.desc("number_of_passengers"), F.asc("passengers"))
    )


def clean_count(clean: DataFrame) -> DataFrame:
    """Rows of the clean table as ``total_rec``."""
    return count_rows(clean, "total_rec")


def passenger_share(clean: DataFrame) -> DataFrame:
    """Each party size's percentage of all clean trips, every group included."""
    return (
        group_shares(clean, "passenger_count", pct_name="percentage_count")
        .select("passenger_count", "percentage_count")
        .orderBy(F.desc("percentage_count"), F.asc("passenger_count"))
    )


def payment_share(clean: DataFrame) -> DataFrame:
    """Each payment type's percentage of all clean trips."""
    return (
        group_shares(clean, "payment_type", pct_name="percentage_count")
        .select("payment_type", "percentage_count")
        .orderBy(F.desc("percentage_count"), F.asc("payment_type"))
    )


def avg_tip(clean: DataFrame) -> DataFrame:
    """Mean tip over all clean trips, cash trips (tip 0) included, to 2 places."""
    return grouped_means(clean, None, {"avg_tip_amount": F.col("tip_amount")}, scale=2)


def tip_quartiles(clean: DataFrame, accuracy: int | None = None) -> DataFrame:
    """25th, 50th and 75th percentile of the tip, each an occurring tip value.

    Exact by default (from distinct-value counts); pass ``accuracy`` to use the
    ``percentile_approx`` sketch instead.
    """
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    if accuracy is not None:
        return approx_quantiles(clean, "tip_amount", qs, accuracy=accuracy)
    return discrete_quantiles(clean, "tip_amount", qs)


def extra_charge_share(clean: DataFrame) -> DataFrame:
    """Percentage of all clean trips with (1) and without (0) an extra charge."""
    flagged = clean.select(flag(F.col("extra") > 0).alias("extra"))
    return (
        group_shares(flagged, "extra", pct_name="percentage_record")
        .select("extra", "percentage_record")
        .orderBy(F.desc("percentage_record"), F.asc("extra"))
    )


def passenger_tip_corr(clean: DataFrame) -> DataFrame:
    """Pearson correlation of party size and tip, to 2 places; NULL when undefined."""
    return correlation(clean, "passenger_count", "tip_amount", name="correlation", scale=2)


def solo_vs_group_tip(clean: DataFrame) -> DataFrame:
    """Mean tip of solo riders (1) against all other parties (0), to 2 places."""
    return grouped_means(
        clean.select(flag(F.col("passenger_count") == 1).alias("solo"), "tip_amount"),
        "solo",
        {"avg_tip": F.col("tip_amount")},
        scale=2,
    ).orderBy("solo")


def tip_bands(clean: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Trips and share of all clean trips in each tip band."""
    banded = clean.select(band("tip_amount", params.tip_band_edges).alias("range_of_tip"))
    return (
        group_shares(
            banded, "range_of_tip", count_name="no_of_records", total_name="total_records", pct_name="tip_segment_fraction"
        )
        .select("range_of_tip", "no_of_records", F.col("total_records").cast("bigint"), "tip_segment_fraction")
        .orderBy(F.desc("tip_segment_fraction"), F.asc("range_of_tip"))
    )


def monthly_avg_speed(clean: DataFrame) -> DataFrame:
    """Mean per-trip speed per month (not total distance over total time), to 2 places."""
    return (
        grouped_means(clean, "mnth", {"avg_speed": speed_mph()}, scale=2)
        .orderBy(F.desc("avg_speed"), F.asc("mnth"))
    )


def special_day_speed(clean: DataFrame, month: int = 12, days: tuple[int, int] = (25, 31)) -> DataFrame:
    """Mean speed on Christmas Day, on New Year's Eve and over all of December, to 3 places.

    All three averages need ``mnth = 12``, so that test is a plain filter which
    prunes the other month's partitions of the clean table.
    """
    dec = clean.where(F.col("mnth") == month).select(F.dayofmonth(PICKUP).alias("d"), speed_mph().alias("s"))
    return dec.agg(
        round_half_up(F.avg(F.when(F.col("d") == days[0], F.col("s"))), 3).alias("avg_speed_christmas_mph"),
        round_half_up(F.avg(F.when(F.col("d") == days[1], F.col("s"))), 3).alias("avg_speed_newyeareve_mph"),
        round_half_up(F.avg(F.col("s")), 3).alias("avg_speed_overall_mph"),
    )


def holiday_speed(clean: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Mean speed on the holidays (1) against all other days (0), to 2 places."""
    return (
        grouped_means(
            clean.select(flag(holiday(params)).alias("holiday"), speed_mph().alias("s")),
            "holiday",
            {"avg_speed": F.col("s")},
            scale=2,
        )
        .orderBy(F.desc("avg_speed"), F.asc("holiday"))
    )


def daily_speed(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips, mean per-trip speed and mean fare."""
    return (
        clean.groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(speed_mph()).alias("avg_speed"), F.avg("fare_amount").alias("avg_fare"))
        .orderBy("pickup_date")
    )


def vendor_monthly_summary(clean: DataFrame) -> DataFrame:
    """Per month and vendor: trips and mean fare, total, tip and speed."""
    return (
        clean.groupBy("mnth", "vendorid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("total_amount").alias("avg_total"),
            F.avg("tip_amount").alias("avg_tip"),
            F.avg(speed_mph()).alias("avg_speed"),
        )
        .orderBy("mnth", "vendorid")
    )


def fare_quantiles_by_month(clean: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Fare percentiles per month, each an occurring fare (exact unless ``accuracy`` asks for the sketch)."""
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    if accuracy is not None:
        return approx_quantiles(clean, "fare_amount", qs, "mnth", accuracy=accuracy).orderBy("mnth")
    return discrete_quantiles(clean, "fare_amount", qs, "mnth").orderBy("mnth")


def trips_by_pickup_zone(clean: DataFrame) -> DataFrame:
    """Per pickup zone: trips, unrounded share of all clean trips, mean fare and tip.

    One zone holds a large share of trips; the partial aggregate collapses it
    inside every task before the shuffle, so no reducer sees its rows.
    """
    grouped = clean.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
    )
    total = F.sum("trips").over(Window.partitionBy())
    return grouped.select(
        "pulocationid", "trips", (F.lit(100.0) * F.col("trips") / total).alias("pct"), "avg_fare", "avg_tip"
    ).orderBy("pulocationid")


def hourly_speed_profile(clean: DataFrame) -> DataFrame:
    """Per weekday/weekend and pickup hour: trips, mean speed and mean distance."""
    kind = F.when(F.dayofweek(PICKUP).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (
        clean.groupBy(kind.alias("day_kind"), F.hour(PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(speed_mph()).alias("avg_speed"), F.avg("trip_distance").alias("avg_distance"))
        .orderBy("day_kind", "hour")
    )


def zone_pair_trips(clean: DataFrame) -> DataFrame:
    """Per pickup-dropoff zone pair: trips, mean speed and mean total."""
    return (
        clean.groupBy("pulocationid", "dolocationid")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(speed_mph()).alias("avg_speed"), F.avg("total_amount").alias("avg_total"))
        .orderBy("pulocationid", "dolocationid")
    )


def tip_linear_fit(clean: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Least-squares fit of tip on fare and party size over clean card trips."""
    card = clean.where(F.col("payment_type") == params.card_payment)
    return linear_fit_2(card, "tip_amount", "fare_amount", "passenger_count", names=("intercept", "coef_fare", "coef_passengers"))


def tip_mean_vs_median(clean: DataFrame) -> DataFrame:
    """Mean tip against its quartiles, and the skewness of the tip distribution."""
    return mean_vs_quartiles(clean, "tip_amount")


def speed_uplift(clean: DataFrame, params: StudyParams = DEFAULT, baseline_month: int = 11) -> DataFrame:
    """Mean speed per group less the baseline group's: December against November, holidays against other days.

    Both comparisons come from one scan and one aggregate over two grouping
    sets; the baseline is then a window over the handful of grouped rows.
    """
    speeds = clean.select(F.col("mnth"), flag(holiday(params)).alias("hol"), speed_mph().alias("s"))
    grouped = speeds.groupingSets([["mnth"], ["hol"]], "mnth", "hol").agg(
        F.avg("s").alias("mean_speed"), F.grouping_id().alias("__g")
    )
    by_month = F.col("__g") == 1
    labelled = grouped.select(
        F.when(by_month, F.lit("month")).otherwise(F.lit("holiday")).alias("comparison"),
        F.when(by_month, F.col("mnth")).otherwise(F.col("hol")).alias("grp"),
        F.when(by_month, F.lit(baseline_month)).otherwise(F.lit(0)).alias("__base"),
        "mean_speed",
    )
    base = F.max(F.when(F.col("grp") == F.col("__base"), F.col("mean_speed"))).over(Window.partitionBy("comparison"))
    return labelled.select(
        "comparison", "grp", "mean_speed", (F.col("mean_speed") - base).alias("delta")
    ).orderBy("comparison", "grp")


def fare_per_mile_by_rate_code(clean: DataFrame) -> DataFrame:
    """Per rate code, over clean trips with a positive distance: trips, mean fare per mile and overall fare per mile.

    The mean of per-trip ratios weights every trip equally; total fare over
    total miles weights long trips more. Flat-fare codes show a much lower
    overall rate than metered ones.
    """
    moved = clean.where(F.col("trip_distance") > 0)
    return (
        moved.groupBy("ratecodeid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(F.col("fare_amount") / F.col("trip_distance")).alias("mean_fare_per_mile"),
            F.try_divide(F.sum("fare_amount"), F.sum("trip_distance")).alias("overall_fare_per_mile"),
        )
        .orderBy("ratecodeid")
    )


def airport_flat_fare(clean: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per month and vendor, clean airport flat-rate trips and how many were not charged the flat fare.

    Airport trips carry a fixed fare, so any other fare under that rate code is
    either a mis-keyed rate code or a metering error; its share per vendor and
    month shows whose meters drift. The rate-code filter reaches the scan.
    """
    airport = clean.where(F.col("ratecodeid") == params.airport_rate_code)
    off = F.col("fare_amount") != F.lit(params.airport_flat_fare)
    return (
        airport.groupBy("mnth", "vendorid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(~off).alias("at_flat_fare"),
            F.count_if(off).alias("off_flat_fare"),
            (F.lit(100.0) * F.count_if(off) / F.count(F.lit(1))).alias("pct_off"),
            F.avg(F.when(off, F.col("fare_amount"))).alias("mean_off_fare"),
        )
        .orderBy("mnth", "vendorid")
    )


def tip_rate_by_hour(clean: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Mean tip as a percentage of the fare for card trips with a positive fare, by day kind and pickup hour."""
    card = clean.where((F.col("payment_type") == params.card_payment) & (F.col("fare_amount") > 0))
    kind = F.when(F.dayofweek(PICKUP).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (
        card.groupBy(kind.alias("day_kind"), F.hour(PICKUP).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(F.lit(100.0) * F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_pct"),
        )
        .orderBy("day_kind", "hour")
    )


# Trip duration band edges in minutes: [0-5), [5-10), [10-20), [20-30), [30-60), [60-120), >=120.
DURATION_BAND_EDGES = (0.0, 5.0, 10.0, 20.0, 30.0, 60.0, 120.0)


def trip_duration_profile(clean: DataFrame, edges: tuple[float, ...] = DURATION_BAND_EDGES) -> DataFrame:
    """Clean trips per month and wall-clock duration band, with the band's unrounded share of the month.

    Shows what the duration rule admits: very short trips and trips of many hours.
    """
    minutes = (wall_seconds(PICKUP, "tpep_dropoff_datetime") / F.lit(60.0))
    grouped = clean.groupBy("mnth", band(minutes, edges).alias("duration_band")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    month_total = F.sum("trips").over(Window.partitionBy("mnth"))
    return grouped.select(
        "mnth", "duration_band", "trips", (F.lit(100.0) * F.col("trips") / month_total).alias("pct")
    ).orderBy("mnth", "duration_band")


def zone_net_flow(clean: DataFrame) -> DataFrame:
    """Per zone and calendar date: clean pickups, dropoffs and their difference (where cabs accumulate).

    Pickups are counted on the pickup date in the pickup zone, dropoffs on the
    dropoff date in the dropoff zone. Both sides are aggregated first (one row
    per zone and day) and only those rows are joined.
    """
    ups = clean.groupBy(F.col("pulocationid").alias("zone"), F.to_date(PICKUP).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    downs = clean.groupBy(
        F.col("dolocationid").alias("zone"), F.to_date("tpep_dropoff_datetime").alias("trip_date")
    ).agg(F.count(F.lit(1)).alias("dropoffs"))
    cond = ups["zone"].eqNullSafe(downs["zone"]) & (ups["trip_date"] == downs["trip_date"])
    joined = ups.join(downs, cond, "full_outer")
    p = F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col("dropoffs"), F.lit(0)).cast("bigint")
    return joined.select(
        F.when(ups["trip_date"].isNotNull(), ups["zone"]).otherwise(downs["zone"]).alias("zone"),
        F.coalesce(ups["trip_date"], downs["trip_date"]).alias("trip_date"),
        p.alias("pickups"),
        d.alias("dropoffs"),
        (p - d).alias("net"),
    ).orderBy("zone", "trip_date")
