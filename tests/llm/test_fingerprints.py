"""SimHash fingerprints against plain Python, and their search against all pairs."""

from __future__ import annotations

import random

from farebox.llm.fingerprints import count_near, fingerprints, likeness, terms
from pyspark.sql import functions as F

from tests.llm.build import SCHEMA, documents

WORDS = [f"{a}{b}{c}" for a in "brst" for b in "aeiou" for c in ("n", "ling", "marks")]
rng = random.Random(7)
LONG = " ".join(rng.choice(WORDS) for _ in range(30_000))
TEXTS = ["the quick brown fox", "The  quick\nbrown fox fox", "", None, " \t", "!!! ???", "漢字かな交じり文", "a" * 70_000, LONG, LONG + " end"]


def test_bits_are_weighted_majorities(spark):
    docs = documents(spark, TEXTS)
    hashed = docs.select("doc_id", F.explode(terms(F.col("text"))).alias("term")).select("doc_id", F.xxhash64("term"), F.length("term")).collect()
    found = {r.doc_id: r.fingerprint for r in fingerprints(docs).collect()}
    for doc_id in range(len(TEXTS)):
        votes = [(h % (1 << 64), w) for i, h, w in hashed if i == doc_id]
        bits = sum(1 << k for k in range(64) if sum(w if h >> k & 1 else -w for h, w in votes) > 0)
        assert found[doc_id] % (1 << 64) == bits
    assert found[0] == found[1] and found[2] == found[3] == found[4] == 0 and found[5] != 0


def test_repeated_rows_and_rows_that_share_an_id(spark):
    # "at", "all" and "v1" are made-up columns of the input named like those that the operator makes.
    rows = [(1, "one", "x", "y", 1), (1, "two", "x", "y", 1), (1, "two", "x", "y", 1), (None, "two", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).toDF("at", "text", "all", "v1", "weight")
    found = fingerprints(docs, carry=["at", "all"]).collect()
    of = {r.text: r.f for r in fingerprints(docs, carry=["text"], name="f").collect()}
    assert sorted(map(tuple, found), key=str) == sorted([(1, "x", of["one"]), (1, "x", of["two"]), (1, "x", of["two"]), (None, None, of["two"])], key=str)
    assert fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_every_near_fingerprint_once(spark):
    base = [rng.getrandbits(64) for _ in range(12)]
    held = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for b in base for _ in range(25)] + base[:3] * 4
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    marked = spark.createDataFrame([(signed(v),) for v in held] + [(None,)], "fingerprint long")
    asked = spark.createDataFrame([(signed(v),) for v in base * 2] + [(None,), (5,)], "fingerprint long")
    for bits in (0, 3):
        found = {r.fingerprint: r.n_near for r in count_near(asked, marked, max_bits=bits).collect()}
        near = {signed(b): sum((b ^ v).bit_count() <= bits for v in held) for b in base}
        assert found == {b: n for b, n in near.items() if n}


def test_likeness_follows_the_edits(spark):
    text = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(400)]
    other = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(400)]
    docs = documents(spark, [" ".join(text), " ".join(text[:300] + other[:100]), " ".join(other)])
    a, b, c = [r.fingerprint for r in fingerprints(docs).orderBy("doc_id").collect()]
    near = spark.range(1).select(likeness(F.lit(a), F.lit(b)), likeness(F.lit(a), F.lit(c)), likeness(F.lit(a), F.lit(a))).first()
    assert near[0] > 0.7 > near[1] and near[2] == 1
