"""Cleaning: keep the trips that pass every load rule and explain the ones dropped.

All functions are map-only filters and projections over the raw trips, except
the summaries, which are single aggregates. Nothing here shuffles detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import flag, is_true, round_half_up
from farebox.plans.checks import (
    DEFAULT,
    PICKUP,
    StudyParams,
    failed_rule_count,
    first_failed_position,
    first_failed_rule,
    load_rules,
    passes_all,
)
from farebox.schema import CLEAN_DATA_COLUMNS, TRIP_COLUMNS


def to_clean_layout(df: DataFrame) -> DataFrame:
    """The 16 data columns in raw order, then ``mnth`` (pickup month) and ``vendorid``."""
    return df.select(*CLEAN_DATA_COLUMNS, F.month(PICKUP).alias("mnth"), F.col("vendorid"))


def clean_trips(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Raw trips passing all thirteen load rules, in the clean layout; duplicates are kept."""
    return to_clean_layout(raw.where(passes_all(params)))


def rejected_trips(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Raw trips failing at least one load rule, with the first rule failed and how many fail."""
    return raw.where(~is_true(passes_all(params))).select(
        *TRIP_COLUMNS,
        first_failed_rule(params).alias("first_failed_rule"),
        failed_rule_count(params).cast("int").alias("n_failed_rules"),
    )


def rejection_summary(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per load rule, in order: rows failing it and rows for which it is the first failure.

    One scan: a projection evaluates each rule once per row into a 0/1 flag
    and the position of the first failure, then one global aggregate sums
    them (partial sums per task, a single tiny final merge). The thirteen
    counts are then unfolded into rows.
    """
    rules = load_rules(params)
    flags = [flag(~is_true(rule)).alias(f"__f{i}") for i, rule in enumerate(rules.values())]
    first = None
    for i in range(len(rules)):
        hit = F.col(f"__f{i}") == 1
        first = F.when(hit, F.lit(i)) if first is None else first.when(hit, F.lit(i))
    per_row = raw.select(*flags).select("*", first.alias("__first"))
    aggs = []
    for i in range(len(rules)):
        aggs.append(F.sum(f"__f{i}").alias(f"__f{i}"))
        aggs.append(F.count_if(F.col("__first") == i).alias(f"__p{i}"))
    wide = per_row.agg(*aggs)
    pairs = [
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(name).alias("rule"),
            F.coalesce(F.col(f"__f{i}"), F.lit(0)).cast("bigint").alias("n_failed"),
            F.col(f"__p{i}").alias("n_first_failed"),
        )
        for i, name in enumerate(rules)
    ]
    return wide.select(F.inline(F.array(*pairs))).orderBy("pos").drop("pos")


def reconciliation(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per vendor: raw rows, clean rows and rejected rows, where raw = clean + rejected."""
    kept = is_true(passes_all(params))
    return (
        raw.groupBy("vendorid")
        .agg(
            F.count(F.lit(1)).alias("raw_n"),
            F.sum(flag(kept)).cast("bigint").alias("clean_n"),
            F.sum(flag(~kept)).cast("bigint").alias("rejected_n"),
        )
        .orderBy("vendorid")
    )


def vendor_daily_quality(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per vendor and pickup date: raw rows, rows the load rejects, their share and the leading first failure.

    Shows whether a vendor's data quality drifts over the period. ``top_rule``
    is the rule that is the first failure of the most rejected rows that day
    (ties go to the earlier rule), NULL when nothing was rejected. Rows are
    first reduced to (vendor, date, first failed rule) counts, at most
    fourteen per vendor and day, with a partial aggregate in every task, so a
    vendor holding most of the trips never gathers in one task.
    """
    names = list(load_rules(params))
    per_rule = (
        raw.select(
            "vendorid",
            F.to_date(PICKUP).alias("pickup_date"),
            first_failed_position(params).alias("pos"),
        )
        .groupBy("vendorid", "pickup_date", "pos")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rejected = F.col("pos").isNotNull()
    top = F.max_by(F.col("pos"), F.when(rejected, F.struct(F.col("n"), -F.col("pos"))))
    daily = per_rule.groupBy("vendorid", "pickup_date").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(rejected, F.col("n"))), F.lit(0)).cast("bigint").alias("rejected_rows"),
        top.alias("top_pos"),
    )
    return daily.select(
        "vendorid",
        "pickup_date",
        "raw_rows",
        "rejected_rows",
        round_half_up(F.lit(100.0) * F.col("rejected_rows") / F.col("raw_rows"), 2).alias("rejected_pct"),
        F.when(
            F.col("rejected_rows") > 0,
            F.element_at(F.array(*[F.lit(n) for n in names]), F.col("top_pos") + 1),
        ).alias("top_rule"),
    ).orderBy("vendorid", "pickup_date")
