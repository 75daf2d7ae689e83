"""How the fleet is used: trips under way, rides that could be shared, unusual fares and expected durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import wall_seconds
from farebox.operators import binned_quantiles, chains, hourly_overlap, join_small
from farebox.plans.checks import DEFAULT, DROPOFF, PICKUP, StudyParams, passes_all
from farebox.schema import TRIP_COLUMNS

SHARING_MICROS = 10 * 60 * 1_000_000
PAIR = ["pulocationid", "dolocationid"]
#: The fences lie this many interquartile ranges beyond the quartiles.
FENCE = 1.5
FARE_BIN = 0.01
#: A group of past trips estimates a duration when it has at least this many.
ENOUGH_TRIPS = 20


def trips_in_progress(clean: DataFrame) -> DataFrame:
    """For every hour with a trip under way, the most at one instant and the average number."""
    hours = hourly_overlap(clean, PICKUP, DROPOFF)
    return hours.select("hour_start", F.col("peak").cast("bigint").alias("peak_trips"), F.col("mean").alias("mean_trips")).orderBy("hour_start")


def shareable_solo_trips(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per zone pair: clean trips of one rider, and how many rides sharing a cab by twos would save.

    Two can share when they start at most ten minutes apart. In a chain of trips
    that each start within ten minutes of the one before, neighbours can always
    be paired off, so a chain of n trips saves n / 2 rides, rounded down, and no
    choice of pairs saves more. Repeated records are one trip.
    """
    solo = raw.where(passes_all(params) & (F.col("passenger_count") == 1) & F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    linked = chains(solo.select(*TRIP_COLUMNS).distinct(), PAIR, PICKUP, SHARING_MICROS)
    saved = F.sum(F.floor(F.col("n") / 2)).cast("bigint")
    return linked.groupBy(*PAIR).agg(F.sum("n").alias("solo_trips"), saved.alias("saved_rides")).orderBy(*PAIR)


def fare_outliers_by_zone_pair(clean: DataFrame) -> DataFrame:
    """Clean standard-rate trips whose fare per mile lies beyond the fences of their own zone pair."""
    metered = clean.where((F.col("ratecodeid") == 1) & (F.col("trip_distance") > 0)).select(
        "vendorid", PICKUP, DROPOFF, *PAIR, "trip_distance", "fare_amount", (F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile")
    )
    quartiles = binned_quantiles(metered, "fare_per_mile", {"q1": 0.25, "q3": 0.75}, PAIR, width=FARE_BIN)
    fences = quartiles.select(F.col(PAIR[0]).alias("__from"), F.col(PAIR[1]).alias("__to"), "q1", "q3")
    same = F.col(PAIR[0]).eqNullSafe(F.col("__from")) & F.col(PAIR[1]).eqNullSafe(F.col("__to"))
    margin = FENCE * (F.col("q3") - F.col("q1"))
    outside = (F.col("fare_per_mile") < F.col("q1") - margin) | (F.col("fare_per_mile") > F.col("q3") + margin)
    return join_small(metered, fences, same).where(outside).drop("__from", "__to")


def distance_class(distance: Column) -> Column:
    """Distances within about a third of one another; at most 41 classes, and null for no distance."""
    return F.when(distance > 0, F.least(F.greatest(F.round(F.log(distance) * 3), F.lit(-20.0)), F.lit(20.0)).cast("int"))


def trip_duration_estimates(clean: DataFrame, learn_month: int = 11, estimate_month: int = 12) -> DataFrame:
    """Estimate how long each trip of one month takes from how long those of another month took.

    The estimate is the trip's distance times the median pace, in whole seconds a
    mile, of earlier trips over similar distances at the same hour of a weekday or
    weekend. Where these are fewer than ``ENOUGH_TRIPS``, any hour counts, then any
    distance. Trips without a distance are compared with one another as if each
    were a mile long. An estimate is at least a second. Without any earlier trip
    there is nothing to estimate from, and no row.
    """
    miles = F.when(F.col("trip_distance") > 0, F.col("trip_distance")).otherwise(1.0)
    rows = clean.select(
        "*", wall_seconds(PICKUP, DROPOFF).alias("duration_s"), miles.alias("__miles"),
        F.coalesce(distance_class(F.col("trip_distance")), F.lit(99)).alias("__class"),
        F.hour(PICKUP).alias("__hour"), F.dayofweek(PICKUP).isin(1, 7).alias("__weekend"),
    )
    pace = F.round(F.col("duration_s") / F.col("__miles")).alias("pace")
    levels = [["__class", "__hour", "__weekend"], ["__class"], []]
    paces = rows.where(F.col("mnth") == learn_month).groupBy(*levels[0], pace).agg(F.count(F.lit(1)).alias("n"))
    found = rows.where(F.col("mnth") == estimate_month)
    for i, keys in enumerate(levels):
        counts = paces.groupBy(*keys, "pace").agg(F.sum("n").alias("n"))
        whole = Window.partitionBy(*keys)
        upto = whole.orderBy("pace").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = counts.select(*keys, "pace", F.sum("n").over(upto).alias("upto"), F.sum("n").over(whole).alias("all"))
        half = counts.where((2 * F.col("upto") >= F.col("all")) & (F.col("all") >= (ENOUGH_TRIPS if keys else 1)))
        # At most 42 classes by 24 hours by 2 kinds of day, so always small enough to broadcast.
        medians = F.broadcast(half.groupBy(*keys).agg(F.min("pace").alias(f"__pace{i}")))
        found = found.join(medians, keys, "left") if keys else found.join(medians, F.col(f"__pace{i}").isNotNull())
    seconds = F.coalesce(*(f"__pace{i}" for i in range(len(levels)))) * F.col("__miles")
    return found.select(
        "vendorid", PICKUP, "passenger_count", "trip_distance", "ratecodeid", *PAIR, "duration_s", F.greatest(seconds, F.lit(1.0)).alias("estimated_s")
    )
