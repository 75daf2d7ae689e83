"""Source mixing: targets by hand, and what the mix takes of every source."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from farebox.llm.mixing import mix_sources, take_copies
from pyspark.sql import functions as F

from tests.llm.build import SCHEMA


def plain_targets(totals: dict[str | None, int], most: float = 3.0) -> dict[str | None, float]:
    """Share all words by weight; what is over a limit is shared again."""
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(totals.values()) - sum(most * totals[s] for s in full)
        open_ = [s for s in order if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if target[s] > most * totals[s]}
        if not over:
            return target | {s: most * totals[s] for s in full}
        full |= over


def rows():
    rng = random.Random(1)
    out, n = [], 0
    for source, docs in (("a", 900), ("B", 40), ("é", 300), ("￿", 30), ("\U0001f600", 20), (None, 60), ("z", 5)):
        for _ in range(docs):
            size = rng.choice([0, 1, 3, 10, 10, 50, rng.randint(1, 400)])
            out.append((n, " w\n" * size if size else rng.choice([None, "", " "]), None, source, size))
            n += 1
    return out


def test_every_source_comes_near_its_target(spark):
    own = rows()
    docs = spark.createDataFrame(own, SCHEMA).repartition(4)
    found = mix_sources(docs).collect()
    totals = defaultdict(int)
    for _, _, _, source, size in own:
        totals[source] += size
    targets, taken = plain_targets(totals), defaultdict(int)
    assert len(found) == len(own)
    for r in found:
        assert r.size == own[r.doc_id][4] and r.source_size == totals[r.source]
        assert r.target == pytest.approx(targets[r.source], rel=1e-9)
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=5)
    again = mix_sources(docs.repartition(7, "text")).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in found)


def test_documents_are_repeated_as_the_mix_says(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).withColumn("copies", F.lit("kept"))
    taken = take_copies(docs)
    assert taken.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}


def test_one_source_no_words_and_no_documents(spark):
    one = spark.createDataFrame([(1, "a b", None, None, 3), (1, "a b", None, None, 3), (2, None, None, None, None)], SCHEMA)
    assert sorted((r.doc_id, r.copies) for r in mix_sources(one).collect()) == [(1, 1), (1, 1), (2, 1)]
    assert [r.copies for r in mix_sources(one.where("doc_id = 2")).collect()] == [1]
    assert mix_sources(one.limit(0)).count() == 0 and take_copies(one.limit(0)).count() == 0
