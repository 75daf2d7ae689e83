"""Negative trip records and the trips that they cancel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators import join_small
from farebox.schema import TRIP_COLUMNS

CHARGES = TRIP_COLUMNS[TRIP_COLUMNS.index("fare_amount") :]
#: What both records of a pair have in common.
SHARED = [c for c in TRIP_COLUMNS if c not in CHARGES and c != "payment_type"]
#: Repeated rows are written out by so many at a time.
COPIES = 10_000


def placed(groups: Column) -> Column:
    """Equal records by payment type, nulls last, with how many come before them."""
    return F.transform(
        groups, lambda g, i: F.struct(g["pay"].alias("pay"), g["n"].alias("n"), F.aggregate(F.slice(groups, 1, i), F.lit(0).cast("long"), lambda s, h: s + h["n"]).alias("start"))
    )


def reversed_trips(raw: DataFrame) -> DataFrame:
    """Every record with a negative total, whether it cancels a trip, and that trip's payment type.

    A negative record cancels one that is equal but for its payment type and has
    the opposite of each charge. Each record is in at most one pair, as many pairs
    form as possible, and both sides pair off by payment type, nulls last.

    Equal records are counted, never lined up: the k-th negative one of a kind
    meets the k-th positive one, so ranges of places tell who meets whom. A
    record repeated any number of times stays one row until the result. Only
    trips that look like the opposite of a negative record are shuffled.
    """
    minus = F.col("total_amount") < 0
    # Taken from zero, and not negated, so that zero has no sign.
    charges = [F.when(minus, 0.0 - F.col(c)).otherwise(0.0 + F.col(c)).alias(c) for c in CHARGES]
    records = raw.where(F.col("total_amount") != 0).select(*SHARED, *charges, "payment_type", minus.alias("minus"))
    key = [*SHARED, *CHARGES]
    records = records.withColumn("looks", F.xxhash64(*(F.col(c) + 0.0 if c == "trip_distance" else F.col(c) for c in key)))
    negative = records.where("minus").groupBy(*key, "payment_type", "minus").agg(F.count(F.lit(1)).alias("n"))
    likely = join_small(records.where("not minus"), records.where("minus").select("looks").distinct(), "looks", "left_semi")
    positive = likely.groupBy(*key, "payment_type", "minus").agg(F.count(F.lit(1)).alias("n"))
    group = F.struct(F.col("payment_type").isNull().alias("last"), F.col("payment_type").alias("pay"), "n")
    sides = negative.unionByName(positive).groupBy(*key).agg(
        F.sort_array(F.collect_list(F.when(F.col("minus"), group))).alias("out"), F.sort_array(F.collect_list(F.when(~F.col("minus"), group))).alias("in")
    )
    sides = sides.where(F.size("out") > 0).select(*key, placed(F.col("out")).alias("out"), placed(F.col("in")).alias("in"))
    end = lambda g: g["start"] + g["n"]
    met = lambda o, i: F.struct(
        o["pay"].alias("payment_type"), F.lit(True).alias("cancels"), i["pay"].alias("cancelled_payment_type"),
        (F.least(end(o), end(i)) - F.greatest(o["start"], i["start"])).alias("n"),
    )
    supply = F.aggregate("in", F.lit(0).cast("long"), lambda s, g: s + g["n"])
    alone = lambda o: F.struct(
        o["pay"].alias("payment_type"), F.lit(False).alias("cancels"), F.lit(None).cast("int").alias("cancelled_payment_type"),
        (end(o) - F.greatest(o["start"], supply)).alias("n"),
    )
    pairs = F.flatten(F.transform("out", lambda o: F.transform("in", lambda i: met(o, i))))
    told = sides.select(*key, F.inline(F.concat(pairs, F.transform("out", alone)))).where("n > 0")
    parts = told.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES).cast("long"))))
    rows = parts.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.lit(COPIES), F.col("n") - F.col("from")))))
    own = [(0.0 - F.col(c)).alias(c) if c in CHARGES else F.col(c) for c in TRIP_COLUMNS]
    return rows.select(*own, "cancels", "cancelled_payment_type")
