"""SimHash groups against fingerprints and pairs in plain Python."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from farebox.llm.buckets import compare_in_buckets
from farebox.llm.simhash import drop_near_duplicates, grid_masks, linked_fingerprints, near_duplicates, segment_counts, shared_blocks
from pyspark.sql import functions as F

from tests.llm.build import SCHEMA, documents, reached


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["wort", "Ärger", "the", "THE", "x", "été", "😀"]
    out: list[str | None] = [None, "", " \n", "one", "ONE", "one two three", "É é", "a b c", "w " * 70_000]
    for _ in range(12):
        own = rng.choices(words, k=400)
        out += [" ".join(own)] * 2
        for _ in range(6):
            own[rng.randrange(400)] = "new"
            out.append("\t".join(own))
    return out


def test_groups_agree_with_all_pairs(spark):
    own = texts()
    prints = [plain_fingerprint(t) for t in own]
    links = [(a, b) for a, b in combinations(range(len(own)), 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert any(prints[a] != prints[b] for a, b in links)
    found = near_duplicates(documents(spark, own)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in found} == reached(range(len(own)), links)


@pytest.mark.parametrize(("block_rows", "shared"), [(1024, None), (4, None), (1024, 3), (1024, 4)])
def test_no_near_fingerprints_are_missed(spark, monkeypatch, block_rows, shared):
    """Also when frequent cells are cut into blocks, and with the smaller cells of large tables."""
    monkeypatch.setitem(compare_in_buckets.__kwdefaults__, "block_rows", block_rows)
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(5):
            prints.add(p)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [tuple(r) for r in linked_fingerprints(rows, 4, shared).collect()]
    assert reached(signed, links) == reached(signed, pairs)


def test_segment_counts_bound_the_bit_distance(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(50)]
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "f long").select(segment_counts(F.col("f"))).collect()
    counts = np.array([[r[0] % (1 << 64) >> 2 * s & 3 for s in range(32)] for r in rows])
    assert counts.tolist() == [[(p >> 2 * s & 3).bit_count() for s in range(32)] for p in prints]
    for a, b in combinations(range(50), 2):
        assert np.abs(counts[a] - counts[b]).sum() <= (prints[a] ^ prints[b]).bit_count()
    assert len(grid_masks(4)) == 15 and len(grid_masks(4, 4)) == 70
    assert [shared_blocks(n, 4) for n in (0, 1 << 20, 1 << 28, 1 << 32)] == [2, 2, 3, 4]


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "same text here now", None, None, 1), (2, "SAME text here now", None, None, 1), (None, "same text  here now", None, None, 1), (3, None, None, None, None), (5, "other words stand in here", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "root").withColumnRenamed("source", "fingerprint")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
