"""Operators along a time line that never sort all rows in one task.

Times are cut into slices. Each slice is worked on by itself and summed up in
a row; only these rows are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import wall_micros

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def hourly_overlap(spans: DataFrame, start: str, end: str) -> DataFrame:
    """How many spans are under way at once, for every clock hour that one of them touches.

    A span lasts from ``start``, included, to ``end``, excluded; each must end
    after it starts. ``peak`` is the highest number at any instant of the hour and
    ``mean`` the average over the hour. ``hour_start`` is zone-less.

    Starts and ends are counted by instant, so many at the same instant are one
    row. Each minute is then summed up by how far the number rises within it and
    changes until its end. Only minutes are put in order to carry the number on.
    """
    at = lambda c, step: F.struct(wall_micros(c).alias("at"), F.lit(step).alias("step"))
    steps = spans.select(F.inline(F.array(at(start, 1), at(end, -1)))).groupBy("at").agg(F.sum("step").alias("step"))
    minute, hour = F.floor(F.col("at") / MINUTE), F.floor(F.col("at") / HOUR)
    within = Window.partitionBy("minute").orderBy("at")
    minutes = (
        steps.select("at", "step", minute.alias("minute"), hour.alias("hour"))
        .withColumn("rise", F.sum("step").over(within))
        .groupBy("minute", "hour")
        .agg(
            F.max("rise").alias("rise"), F.sum("step").alias("net"), F.min("at").alias("first"),
            F.sum(F.col("step") * ((F.col("hour") + 1) * HOUR - F.col("at"))).alias("time"),
        )
    )
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("open", F.coalesce(F.sum("net").over(before), F.lit(0)))
    hours = minutes.groupBy("hour").agg(
        F.min_by("open", "minute").alias("open"), F.min("first").alias("first"), F.max(F.col("open") + F.col("rise")).alias("peak"),
        F.sum("net").alias("net"), F.sum("time").alias("time"),
    )
    # Between an hour with a start or end and the next such hour the number stays as it is.
    left = F.col("open") + F.col("net")
    until = F.coalesce(F.lead("hour").over(Window.orderBy("hour")), F.col("hour") + 1) - 1
    own = F.col("at") == F.col("hour")
    at_start = F.when(F.col("first") > F.col("hour") * HOUR, F.col("open"))
    return (
        hours.withColumn("until", until)
        .select("*", F.explode(F.sequence("hour", "until")).alias("at"))
        .select(
            (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("at").cast("int"))).alias("hour_start"),
            F.when(own, F.greatest("peak", at_start)).otherwise(left).alias("peak"),
            F.when(own, F.col("open") + F.col("time") / HOUR).otherwise(left).cast("double").alias("mean"),
        )
        .where("peak > 0")
    )


def chains(events: DataFrame, by: Sequence[str], at: str, within: int) -> DataFrame:
    """Chains of events: the next one of the same key follows at most ``within`` microseconds later.

    Returns the key columns and each chain's ``n`` events. Events at the same
    instant are one row from the start. Chains are built within each hour and then
    joined across hours. Two chains of a key are further than ``within`` apart, so
    the second step sees few of them, however many events the key has.
    """
    instants = events.groupBy(*by, wall_micros(at).alias("at")).agg(F.count(F.lit(1)).alias("n"))

    def linked(rows: DataFrame, keys: Sequence[str | Column], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first)
        opens = F.coalesce(F.col(first) - F.lag(last).over(order) > within, F.lit(True))
        return rows.withColumn("opens", opens.cast("int")).withColumn("chain", F.sum("opens").over(order))

    hourly = linked(instants.withColumn("hour", F.floor(F.col("at") / HOUR)), [*by, "hour"], "at", "at")
    parts = hourly.groupBy(*by, "hour", "chain").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n"))
    whole = linked(parts.drop("chain"), by, "first", "last")
    return whole.groupBy(*by, "chain").agg(F.sum("n").alias("n")).drop("chain")
