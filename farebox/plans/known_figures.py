"""Monthly figures as they stood on each date, while trip files arrived late or again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import round_half_up
from farebox.operators import join_small
from farebox.plans.checks import DEFAULT, PICKUP, StudyParams, passes_all
from farebox.plans.files import LEADING_LINES, deliveries, parsed_columns, split_lines

SUMS = ("trips", "total", "fare")


def monthly_figures_as_known(lines: DataFrame, params: StudyParams = DEFAULT, leading: int = LEADING_LINES) -> DataFrame:
    """Per date with a delivery and pickup month: clean trips, mean total and mean fare as known at its end.

    Every delivery is parsed once and summed up by month. It adds its sums on its
    own date and takes them back on that of the delivery that replaces it, so a
    running total over the dates gives the figures of each. Sums are decimals, so
    nothing is left of what was taken back.
    """
    listed = deliveries(lines)
    told = listed.withColumn("__until", F.lead("delivered_at").over(Window.partitionBy("file_name").orderBy("delivered_at")))
    parsed = split_lines(lines, leading).where("is_data").select("file_name", "delivered_at", *parsed_columns())
    exact = lambda c: F.sum(F.when(F.col("mnth").isNotNull(), F.col(c)).cast("decimal(28,9)"))
    sums = (
        parsed.withColumn("mnth", F.when(passes_all(params), F.month(PICKUP)))
        .groupBy("file_name", "delivered_at", "mnth")
        .agg(F.count("mnth").alias("trips"), exact("total_amount").alias("total"), exact("fare_amount").alias("fare"))
        .where("trips > 0")
    )
    change = lambda at, sign: F.struct(F.to_date(at).alias("known_on"), *((F.lit(sign) * F.col(c)).alias(c) for c in SUMS))
    changes = (
        join_small(sums, told, ["file_name", "delivered_at"])
        .select("mnth", F.inline(F.array(change("delivered_at", 1), change("__until", -1))))
        .where("known_on is not null")
    )
    dates = listed.select(F.to_date("delivered_at").alias("known_on")).distinct()
    grid = dates.select("known_on", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mnth"))
    # Added as rows, not joined: a join on the month would filter by it first, parsing every line again for each load rule.
    daily = changes.unionByName(grid, allowMissingColumns=True).groupBy("known_on", "mnth").agg(*(F.sum(c).alias(c) for c in SUMS))
    upto = Window.partitionBy("mnth").orderBy("known_on")
    known = daily.select("known_on", "mnth", *(F.sum(c).over(upto).alias(c) for c in SUMS))
    mean = lambda c: round_half_up(F.col(c).cast("double") / F.col("trips"), 2)
    return (
        known.where("trips > 0")
        .select("known_on", "mnth", "trips", mean("total").alias("avg_total_amt"), mean("fare").alias("avg_fare_amount"))
        .orderBy("known_on", "mnth")
    )
