"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import store


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a`` and ``b``) but the roots, its ``node`` and ``root``.

    The root is the smallest node that links reach. Each round points all
    neighbours of a node to the smallest one known there, first upwards from
    each node, then downwards, until every component is a star around its root.
    The number of links never grows, and the rounds grow with the logarithm of a
    component's diameter. Links with a null end are left out.

    A node may have a large part of all neighbours. What they are told is stored
    apart, so it is sent to every task where it is small, and otherwise joined in
    a shuffle of its own, whose large partitions adaptive execution splits.
    """
    stars = store(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
        least = store(both.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("root")))
        up = store(both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct())
        lowest = store(up.groupBy("node").agg(F.min("root").alias("lowest")))
        met = up.join(lowest, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("lowest").alias("root")),
                    F.struct(F.col("root").alias("node"), F.col("lowest").alias("root")),
                )
            ).alias("link")
        )
        stars = store(met.select("link.*").where("node != root").distinct())
