"""All fourteen study analyses from one scan of the clean table.

``analysis_cube`` is a single aggregate over several grouping sets (month,
month and day, party size, payment type, extra flag, solo flag, tip band,
holiday flag, tip amount, and all rows). It reads the clean table once; the
result has one row per group of each set, a few thousand rows whatever the
input size. Each analysis is then a small projection of the cube, so a study
over a very large clean table pays for one column-pruned scan instead of one
per analysis. Every group is reduced by a partial aggregate before the
shuffle, so hot groups never gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import band, flag, round_half_up, speed_mph
from farebox.plans.checks import DEFAULT, PICKUP, StudyParams, holiday

KEYS = ("mnth", "day", "passenger_count", "payment_type", "extra", "solo", "range_of_tip", "holiday", "tip_amount")
SETS: dict[str, tuple[str, ...]] = {
    "month": ("mnth",),
    "month_day": ("mnth", "day"),
    "passengers": ("passenger_count",),
    "payment": ("payment_type",),
    "extra": ("extra",),
    "solo": ("solo",),
    "tip_band": ("range_of_tip",),
    "holiday": ("holiday",),
    "tip_value": ("tip_amount",),
    "all": (),
}


def _gid(keys: tuple[str, ...]) -> int:
    """``grouping_id()`` of a set: one bit per key column not in the set, first column highest."""
    n = len(KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(KEYS) if k not in keys)


def analysis_cube(clean: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Counts, means and co-moments of the clean trips for every grouping set, from one scan."""
    base = clean.select(
        "mnth",
        F.dayofmonth(PICKUP).alias("day"),
        "passenger_count",
        "payment_type",
        flag(F.col("extra") > 0).alias("extra"),
        flag(F.col("passenger_count") == 1).alias("solo"),
        band("tip_amount", params.tip_band_edges).alias("range_of_tip"),
        flag(holiday(params)).alias("holiday"),
        "tip_amount",
        "fare_amount",
        "total_amount",
        speed_mph().alias("speed"),
    )
    set_name = F.lit(None).cast("string")
    for name, keys in SETS.items():
        set_name = F.when(F.grouping_id() == _gid(keys), F.lit(name)).otherwise(set_name)
    return base.groupingSets([list(k) for k in SETS.values()], *KEYS).agg(
        set_name.alias("grouping_set"),
        F.count(F.lit(1)).alias("n"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("speed").alias("avg_speed"),
        F.regr_sxy("tip_amount", "passenger_count").alias("sxy"),
        F.regr_sxx("tip_amount", "passenger_count").alias("sxx"),
        F.regr_syy("tip_amount", "passenger_count").alias("syy"),
    )


def _set(cube: DataFrame, name: str) -> DataFrame:
    return cube.where(F.col("grouping_set") == name)


def _share(cube: DataFrame, name: str, key: str, pct_name: str, extra: list[Column] | None = None) -> DataFrame:
    rows = _set(cube, name)
    total = F.sum("n").over(Window.partitionBy())
    return rows.select(key, *(extra or []), round_half_up(F.lit(100.0) * F.col("n") / total, 2).alias(pct_name))


def monthly_avg_fare(cube: DataFrame) -> DataFrame:
    return _set(cube, "month").select(
        "mnth", round_half_up("avg_total", 2).alias("avg_total_amt"), round_half_up("avg_fare", 2).alias("avg_fare_amount")
    ).orderBy("mnth")


def passenger_distribution(cube: DataFrame) -> DataFrame:
    return (
        _set(cube, "passengers")
        .select(F.col("passenger_count").alias("passengers"), F.col("n").alias("number_of_passengers"))
        .orderBy(F.desc("number_of_passengers"), F.asc("passengers"))
    )


def clean_count(cube: DataFrame) -> DataFrame:
    return cube.agg(F.coalesce(F.sum(F.when(F.col("grouping_set") == "all", F.col("n"))), F.lit(0)).cast("bigint").alias("total_rec"))


def passenger_share(cube: DataFrame) -> DataFrame:
    return _share(cube, "passengers", "passenger_count", "percentage_count").orderBy(
        F.desc("percentage_count"), F.asc("passenger_count")
    )


def payment_share(cube: DataFrame) -> DataFrame:
    return _share(cube, "payment", "payment_type", "percentage_count").orderBy(
        F.desc("percentage_count"), F.asc("payment_type")
    )


def avg_tip(cube: DataFrame) -> DataFrame:
    return cube.agg(round_half_up(F.max(F.when(F.col("grouping_set") == "all", F.col("avg_tip"))), 2).alias("avg_tip_amount"))


def tip_quartiles(cube: DataFrame) -> DataFrame:
    rows = _set(cube, "tip_value")
    whole = Window.partitionBy()
    running = whole.orderBy("tip_amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = rows.select("tip_amount", F.sum("n").over(running).alias("cum"), F.sum("n").over(whole).alias("tot"))
    return cum.agg(
        *[
            F.min(F.when(F.col("cum") >= F.lit(q) * F.col("tot"), F.col("tip_amount"))).alias(name)
            for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))
        ]
    )


def extra_charge_share(cube: DataFrame) -> DataFrame:
    return _share(cube, "extra", "extra", "percentage_record").orderBy(F.desc("percentage_record"), F.asc("extra"))


def passenger_tip_corr(cube: DataFrame) -> DataFrame:
    whole = F.col("grouping_set") == "all"
    r = F.try_divide(
        F.max(F.when(whole, F.col("sxy"))),
        F.sqrt(F.max(F.when(whole, F.col("sxx"))) * F.max(F.when(whole, F.col("syy")))),
    )
    return cube.agg(round_half_up(r, 2).alias("correlation"))


def solo_vs_group_tip(cube: DataFrame) -> DataFrame:
    return _set(cube, "solo").select("solo", round_half_up("avg_tip", 2).alias("avg_tip")).orderBy("solo")


def tip_bands(cube: DataFrame) -> DataFrame:
    rows = _set(cube, "tip_band")
    total = F.sum("n").over(Window.partitionBy())
    return rows.select(
        "range_of_tip",
        F.col("n").alias("no_of_records"),
        total.cast("bigint").alias("total_records"),
        round_half_up(F.lit(100.0) * F.col("n") / total, 2).alias("tip_segment_fraction"),
    ).orderBy(F.desc("tip_segment_fraction"), F.asc("range_of_tip"))


def monthly_avg_speed(cube: DataFrame) -> DataFrame:
    return _set(cube, "month").select("mnth", round_half_up("avg_speed", 2).alias("avg_speed")).orderBy(
        F.desc("avg_speed"), F.asc("mnth")
    )


def special_day_speed(cube: DataFrame, month: int = 12, days: tuple[int, int] = (25, 31)) -> DataFrame:
    day_set = (F.col("grouping_set") == "month_day") & (F.col("mnth") == month)
    return cube.agg(
        round_half_up(F.max(F.when(day_set & (F.col("day") == days[0]), F.col("avg_speed"))), 3).alias("avg_speed_christmas_mph"),
        round_half_up(F.max(F.when(day_set & (F.col("day") == days[1]), F.col("avg_speed"))), 3).alias("avg_speed_newyeareve_mph"),
        round_half_up(
            F.max(F.when((F.col("grouping_set") == "month") & (F.col("mnth") == month), F.col("avg_speed"))), 3
        ).alias("avg_speed_overall_mph"),
    )


def holiday_speed(cube: DataFrame) -> DataFrame:
    return _set(cube, "holiday").select("holiday", round_half_up("avg_speed", 2).alias("avg_speed")).orderBy(
        F.desc("avg_speed"), F.asc("holiday")
    )


# The fourteen analyses of the study, in order, each a projection of the cube.
FROM_CUBE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_avg_fare": monthly_avg_fare,
    "passenger_distribution": passenger_distribution,
    "clean_count": clean_count,
    "passenger_share": passenger_share,
    "payment_share": payment_share,
    "avg_tip": avg_tip,
    "tip_quartiles": tip_quartiles,
    "extra_charge_share": extra_charge_share,
    "passenger_tip_corr": passenger_tip_corr,
    "solo_vs_group_tip": solo_vs_group_tip,
    "tip_bands": tip_bands,
    "monthly_avg_speed": monthly_avg_speed,
    "special_day_speed": special_day_speed,
    "holiday_speed": holiday_speed,
}
