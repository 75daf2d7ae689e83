"""Mixing sources: how often each document is taken so that every source gives its share of words."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import sized, store, unused
from farebox.llm.text import or_empty, word_count

#: Rows of one source and size that are ranked together; more are dealt to several groups.
RANKED_ROWS = 100_000
#: Newton steps stop when every source is this close to its target, relative to it.
TOLERANCE, MOST_STEPS = 1e-4, 100
#: Tilts are given for this many words, to keep them near 1.
PER_WORDS = 100.0


def source_targets(totals: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to the ``source`` and ``total`` of every source.

    Sources in code-point order, null last, have the given weights in turn and
    share all words by weight. A target stops at ``most`` times its source's
    total; what is over is shared again by weight. So every target is the lesser
    of this limit and weight times one common level.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    t = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    t = t.withColumn("limit", F.col("total") * float(most)).withColumn("full_at", F.col("limit") / F.col("weight"))
    filled = Window.orderBy("full_at", F.asc_nulls_last("source"))
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    below = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("total").over(everything) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))
    t = t.withColumn("level", left / F.sum("weight").over(rest))
    # The first source that the level doesn't fill tells the level for all.
    t = t.withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), True).over(everything))
    return t.select("source", "total", F.least(F.col("limit"), F.col("weight") * F.coalesce("level", F.lit(float("inf")))).alias("target"))


def _rate(tilt: Column, most: float) -> Column:
    return F.least(F.exp(F.least(tilt * F.col("size") / PER_WORDS, F.lit(50.0))), F.lit(float(most)))


def document_rates(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Rates that meet the targets and stay as close as they can, in entropy, to taking every document once.

    ``sizes`` counts the ``docs`` of every ``source`` and ``size``. The rates
    have the form ``exp(tilt * size)``, at most ``most``; the tilts solve the
    convex dual problem. Newton steps over all sources at once find them, each
    step one aggregate over ``sizes``; a step that would leave the range known
    to hold the tilt halves this range instead. A search that ends short of a
    target raises an error.
    """
    own = sizes.where("size > 0").join(sized(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    own = store(own)
    log_most = math.log(most)
    share = F.col("target") / F.col("total")
    widest = F.max(PER_WORDS / F.col("size"))
    state = own.groupBy("source", "target", "total").agg(widest.alias("widest")).select(
        "source", "target",
        F.when(share < 1, F.log(share) * F.col("widest")).otherwise(0.0).alias("low"),
        F.when(share > 1, F.col("widest") * log_most).otherwise(0.0).alias("high"),
        F.when(share >= most * (1 - TOLERANCE), F.col("widest") * log_most).otherwise(0.0).alias("tilt"),
    )
    state = store(state)
    for _ in range(MOST_STEPS):
        rows = own.join(sized(state.select(F.col("source").alias("_source"), "low", "high", "tilt")), F.col("source").eqNullSafe(F.col("_source")))
        rate = _rate(F.col("tilt"), most)
        words = F.col("docs") * F.col("size") * rate
        slope = F.when(rate < most, words * F.col("size") / PER_WORDS).otherwise(0.0)
        now = rows.groupBy("source", "target", "low", "high", "tilt").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        over = F.col("words") - F.col("target")
        now = now.withColumn("done", F.abs(over) <= F.col("target") * TOLERANCE)
        now = now.withColumns({"low": F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))})
        step = F.col("tilt") - over / F.when(F.col("slope") > 0, F.col("slope"))
        inside = F.when((step > F.col("low")) & (step < F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2)
        state = store(now.select("source", "target", "low", "high", F.when(F.col("done"), F.col("tilt")).otherwise(inside).alias("tilt"), "done"))
        if state.where("not done").isEmpty():
            break
    else:
        open_ = state.where("not done").count()
        raise RuntimeError(f"{open_} sources are not within {TOLERANCE:.2%} of their targets after {MOST_STEPS} steps")
    tilts = state.select(F.col("source").alias("_source"), "tilt")
    return own.join(sized(tilts), F.col("source").eqNullSafe(F.col("_source"))).select("source", "size", "docs", "target", _rate(F.col("tilt"), most).alias("rate"))


def _rounded(rates: pd.DataFrame) -> pd.DataFrame:
    """For one source, copies of every document of a size, and how many of them get one more.

    From the largest size down, what rounding gives or takes too much is made up
    for by the next sizes, so a source misses its target by about half its
    smallest document.
    """
    rates = rates.sort_values("size", ascending=False)
    low = np.floor(rates["rate"].to_numpy() + 1e-9).astype(np.int64)
    more, owed = np.zeros(len(rates), np.int64), 0.0
    for i, (size, docs, rate) in enumerate(zip(rates["size"].tolist(), rates["docs"].tolist(), rates["rate"].tolist())):
        wanted = owed + docs * size * (rate - low[i])
        if rate > low[i] + 1e-9:
            more[i] = min(docs, max(0, round(wanted / size)))
        owed = wanted - float(more[i]) * size
    return rates.assign(low=low, more=more)[["source", "size", "docs", "low", "more"]]


def mix_sources(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
) -> DataFrame:
    """For every document its ``size`` in words and the ``copies`` that the mix takes.

    Returns ``id_col``, ``text_hash``, ``source``, ``size``, ``source_size``,
    ``target`` (of its source) and ``copies``, a whole number up to ``most``.
    Which documents of one source and size get the additional copy is settled by
    a hash of id and text, so reruns agree.

    Null counts as an empty text and as a source of its own. Documents without
    words have size 0 and are taken once. An empty table gives an empty result.
    Other columns are not read.
    """
    text = F.col(text_col)
    rows = store(docs.select(F.col(id_col).alias("_id"), F.xxhash64(or_empty(text)).alias("text_hash"), F.col(source_col).alias("source"), word_count(text).alias("size")))
    sizes = store(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("total"))
    targets = store(source_targets(totals, weights, most))
    rates = document_rates(sizes, targets, most)
    rounded = store(rates.groupBy("source").applyInPandas(_rounded, "source string, size long, docs long, low long, more long"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    planned = rows.join(sized(rounded), same(rows, rounded), "left").drop(rounded["source"]).drop(rounded["size"])
    planned = planned.withColumn("mixed", F.xxhash64("_id", "text_hash"))
    planned = planned.withColumn("part", F.pmod("mixed", F.ceil(F.coalesce("docs", F.lit(1)) / RANKED_ROWS)))
    # Every part of a size gets its share of the additional copies, to the document.
    parts = planned.where("more > 0").groupBy("source", "size", "part", "docs", "more").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part"))
    given = lambda x: F.floor(x * F.col("more") / F.col("docs"))
    quotas = store(parts.select("source", "size", "part", (given(upto) - given(upto - F.col("n"))).alias("quota")))
    q = quotas.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"), "quota")
    met = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("part") == F.col("_part"))
    ranked = planned.join(sized(q), met, "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("mixed", "_id"))
    )
    copies = F.coalesce("low", F.lit(1)) + F.when(F.col("rank") <= F.col("quota"), 1).otherwise(0)
    taken = ranked.select("_id", "text_hash", "source", "size", copies.alias("copies"))
    t = targets.select(F.col("source").alias("_source"), F.col("total").alias("source_size"), "target")
    return taken.join(sized(t), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_id").alias(id_col), "text_hash", "source", "size", "source_size", "target", "copies"
    )


def take_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every document as many times as the mix takes it, with all its columns.

    Rows that repeat id and text are taken alike.
    """
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, **options)
    own, times, copy = (unused(docs, name) for name in ("_own", "_times", "_copy"))
    mix = store(mix.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(F.max("copies").cast("int").alias(times)))
    hashed = docs.withColumn(own, F.xxhash64(or_empty(F.col(text_col))))
    met = hashed.join(sized(mix), hashed[id_col].eqNullSafe(mix["_id"]) & (hashed[own] == mix["_hash"]))
    return met.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*(hashed[f"`{c}`"] for c in docs.columns))
