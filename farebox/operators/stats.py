"""Descriptive statistics as single-pass aggregates.

Each statistic is an ordinary Spark aggregate (partial aggregation before the
shuffle, mergeable sketches for quantiles), so none of them gathers a group's
rows in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import pearson, round_half_up
from farebox.operators.joins import join_small

# Relative rank error of the quantile sketch is 1 / accuracy.
DEFAULT_ACCURACY = 10_000


def _keys(by: str | Sequence[str] | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def grouped_means(
    df: DataFrame,
    by: str | Sequence[str] | None,
    means: Mapping[str, Column],
    *,
    count_name: str | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Means of several expressions per key (or over all rows), optionally rounded."""
    keys = _keys(by)
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    for name, expr in means.items():
        m = F.avg(expr)
        aggs.append((round_half_up(m, scale) if scale is not None else m).alias(name))
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    probabilities: Mapping[str, float],
    by: str | Sequence[str] | None = None,
    *,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate quantiles that are always values of the input (no interpolation).

    Backed by ``percentile_approx``, a mergeable sketch whose rank error is at
    most ``1 / accuracy``; partial sketches are combined after the shuffle.
    """
    keys = _keys(by)
    names = list(probabilities)
    arr = F.percentile_approx(value, [probabilities[n] for n in names], accuracy).alias("__q")
    agg = df.groupBy(*keys).agg(arr) if keys else df.agg(arr)
    return agg.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def correlation(df: DataFrame, x: str, y: str, *, name: str = "correlation", scale: int | None = 2) -> DataFrame:
    """Pearson correlation of two columns; NULL for a constant column or fewer than two rows."""
    r = pearson(x, y)
    return df.agg((round_half_up(r, scale) if scale is not None else r).alias(name))


def value_counts_by(df: DataFrame, value: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Rows per (key, non-NULL value): the input reduced to its distinct values with their weights.

    The partial aggregate collapses each task's rows to its distinct values
    before the shuffle, which is spread over reducers by key *and* value.
    """
    keys = _keys(by)
    v = F.col(value)
    return df.where(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))


def discrete_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles without interpolation: for each q, the smallest value whose cumulative share is >= q.

    Works on distinct-value counts, so the per-key step handles one row per
    distinct value rather than one per input row. For amounts in cents the
    number of distinct values is bounded by their range whatever the row
    count, which makes this both exact and cheaper to merge than a quantile
    sketch per scan task. Keys with no values give no row; without keys an
    empty input gives one row of NULLs.
    """
    keys = _keys(by)
    counts = value_counts_by(df, value, keys)
    group = Window.partitionBy(*keys)
    running = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        *keys, "__v", F.sum("__n").over(running).alias("__cum"), F.sum("__n").over(group).alias("__tot")
    )
    aggs = [
        F.min(F.when(F.col("__cum") >= F.lit(q) * F.col("__tot"), F.col("__v"))).alias(name)
        for name, q in probabilities.items()
    ]
    return cum.groupBy(*keys).agg(*aggs) if keys else cum.agg(*aggs)


def binned_quantiles(
    df: DataFrame, value: str, probabilities: Mapping[str, float], by: Sequence[str], *, width: float
) -> DataFrame:
    """Exact quantiles per key, as in ``discrete_quantiles``, of values that hardly ever repeat.

    Values are first counted in bins of ``width``. The counts tell which bin holds
    each quantile and how many smaller values come before it, so only the values
    of these bins are put in order. The bins of a key are spread over the tasks,
    and the result does not depend on ``width``. NULL is a key of its own.
    """
    keys = list(by)
    v = F.col(value)
    binned = df.where(v.isNotNull()).select(*keys, v.alias("__v"), F.floor(v / F.lit(width)).alias("__bin"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = binned.groupBy(*keys, "__bin").agg(F.count(F.lit(1)).alias("__n"))
    bins = bins.select("*", F.sum("__n").over(upto).alias("__upto"), F.sum("__n").over(group).alias("__all"))
    rank = lambda q: F.greatest(F.ceil(F.lit(q) * F.col("__all")), F.lit(1))
    inside = lambda q: (rank(q) <= F.col("__upto")) & (rank(q) > F.col("__upto") - F.col("__n"))
    wanted = F.array_compact(
        F.array(*(F.when(inside(q), F.struct(F.lit(name).alias("name"), (rank(q) - F.col("__upto") + F.col("__n")).alias("rank"))) for name, q in probabilities.items()))
    )
    places = bins.select(*(F.col(k).alias(f"__{k}") for k in keys), F.col("__bin").alias("__place"), wanted.alias("__wanted")).where(F.size("__wanted") > 0)
    same = F.col("__bin") == F.col("__place")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    near = join_small(binned, places, same).groupBy(*keys, "__bin", "__wanted", "__v").agg(F.count(F.lit(1)).alias("__n"))
    ordered = Window.partitionBy(*keys, "__bin").orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = near.withColumn("__upto", F.sum("__n").over(ordered)).select(*keys, "__v", "__upto", F.explode("__wanted").alias("__w"))
    reached = F.col("__upto") >= F.col("__w.rank")
    return found.groupBy(*keys).agg(*(F.min(F.when(reached & (F.col("__w.name") == name), F.col("__v"))).alias(name) for name in probabilities))


def mean_vs_quartiles(df: DataFrame, value: str) -> DataFrame:
    """Mean, exact quartiles, mean less median and population skewness of a column, from one scan.

    Everything is computed from the distinct-value counts: the mean as the
    weighted mean, central moments in a second pass over the distinct values,
    and the quartiles as in ``discrete_quantiles``. Skewness is the mean cubed
    deviation over the population variance to the power 1.5, NULL when the
    variance is zero; all columns are NULL for an empty input.
    """
    counts = value_counts_by(df, value)
    whole = Window.partitionBy()
    running = whole.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.col("__n")
    tot = F.sum(n).over(whole)
    mean = F.sum(n * F.col("__v")).over(whole) / tot
    rows = counts.select("__v", "__n", tot.alias("__tot"), mean.alias("__mean"), F.sum(n).over(running).alias("__cum"))
    dev = F.col("__v") - F.col("__mean")
    quart = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    agg = rows.agg(
        F.first("__mean").alias("mean"),
        *[F.min(F.when(F.col("__cum") >= F.lit(q) * F.col("__tot"), F.col("__v"))).alias(k) for k, q in quart.items()],
        (F.sum(n * dev * dev) / F.first("__tot")).alias("__m2"),
        (F.sum(n * dev * dev * dev) / F.first("__tot")).alias("__m3"),
    )
    return agg.select(
        "mean",
        "p25",
        "p50",
        "p75",
        (F.col("mean") - F.col("p50")).alias("mean_minus_median"),
        F.when(F.col("__m2") > 0, F.col("__m3") / F.pow(F.col("__m2"), 1.5)).alias("skew"),
    )


def uplift(
    df: DataFrame,
    key: Column,
    value: Column,
    baseline,
    *,
    key_name: str = "grp",
    mean_name: str = "mean_speed",
    delta_name: str = "delta",
) -> DataFrame:
    """Mean of ``value`` per ``key`` and its difference from the baseline key's mean.

    The difference is a window over the grouped rows (one per key), NULL when
    the baseline key is absent.
    """
    grouped = df.groupBy(key.alias(key_name)).agg(F.avg(value).alias(mean_name))
    base = F.max(F.when(F.col(key_name) == F.lit(baseline), F.col(mean_name))).over(Window.partitionBy())
    return grouped.select(key_name, mean_name, (F.col(mean_name) - base).alias(delta_name))


def linear_fit_2(
    df: DataFrame,
    y: str,
    x1: str,
    x2: str,
    *,
    names: tuple[str, str, str] = ("intercept", "coef_1", "coef_2"),
    rel_tol: float = 1e-10,
) -> DataFrame:
    """Ordinary least squares ``y ~ b0 + b1*x1 + b2*x2`` from one aggregate pass.

    The population co-moments (numerically stable, mergeable) give the normal
    equations of the centred problem, solved in closed form inside the plan.
    Rows with any NULL among the three columns are left out. Coefficients are
    NULL when the design is singular (a constant or collinear regressor);
    ``r2`` is still the share of variance explained by the best fit, and NULL
    when ``y`` is constant.
    """
    rows = df.where(F.col(y).isNotNull() & F.col(x1).isNotNull() & F.col(x2).isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"),
        F.var_pop(x2).alias("s22"),
        F.var_pop(y).alias("syy"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
    )
    s11, s22, s12, s1y, s2y, syy = (F.col(c) for c in ("s11", "s22", "s12", "s1y", "s2y", "syy"))
    det = s11 * s22 - s12 * s12
    unique = det > F.lit(rel_tol) * s11 * s22
    b1 = F.when(unique, (s22 * s1y - s12 * s2y) / det)
    b2 = F.when(unique, (s11 * s2y - s12 * s1y) / det)
    b0 = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    explained = (
        F.when(unique, b1 * s1y + b2 * s2y)
        .when(s11 > 0, s1y * s1y / s11)
        .when(s22 > 0, s2y * s2y / s22)
        .otherwise(F.lit(0.0))
    )
    r2 = F.when(syy > 0, explained / syy)
    return m.select(
        b0.alias(names[0]), b1.alias(names[1]), b2.alias(names[2]), r2.alias("r2"), F.col("n").cast("bigint")
    )
