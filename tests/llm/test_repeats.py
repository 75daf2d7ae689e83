"""Repeated passages against a search for every 50-byte string."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from farebox.llm.repeats import LENGTH, equal_strings, remove_repeats, repeated_ranges
from farebox.llm.storage import shared_folder
from pyspark.sql import functions as F

from tests.llm.build import SCHEMA, documents


def plain(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    """What remains when every byte goes that an earlier text's 50-byte string covers."""
    seen: set[bytes] = set()
    out = []
    for text in texts:
        data = (text or "").encode()
        own = {data[i : i + LENGTH] for i in range(len(data) - LENGTH + 1)}
        gone = [False] * len(data)
        for i in range(len(data) - LENGTH + 1):
            if data[i : i + LENGTH] in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
        seen |= own
    return out


def texts() -> list[str | None]:
    rng = random.Random(6)
    free = lambda n: "".join(rng.choices("abcdefgh éß\n", k=n))
    passages = [free(n) for n in (48, 50, 51, 60, 300, 4000)] + ["ab" * 60, "x" * 130, "é" * 40]
    out: list[str | None] = [None, "", "short", "y" * 49, "y" * 50, "y" * 51, "y" * 500]
    for _ in range(60):
        out.append("".join(rng.choice([free(rng.randint(0, 90)), rng.choice(passages)]) for _ in range(rng.randint(1, 8))))
    for source in rng.sample(out[7:], 12):
        out.append(source)
        out.append(source[10:200] + source[:90])
    return out


@pytest.mark.parametrize("anchor_pieces", [1000, 3])
def test_agrees_with_a_search_for_every_string(spark, monkeypatch, anchor_pieces):
    """Also when common anchors are dealt out window by window."""
    monkeypatch.setattr(repeated_ranges, "__defaults__", (anchor_pieces,))
    own = texts()
    found = remove_repeats(documents(spark, own)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == dict(enumerate(plain(own)))


def test_slices_of_anchors_give_the_same_passages(spark, monkeypatch):
    monkeypatch.setitem(repeated_ranges.__kwdefaults__, "slice_bytes", 20_000)
    own = texts()
    found = remove_repeats(documents(spark, own)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == dict(enumerate(plain(own)))


def test_no_texts_stay_in_the_shared_folder(spark):
    """What is stored on the way goes, so that disk use doesn't add up to several times the documents."""
    rng = random.Random(8)
    free = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    passage = free(2000)
    own = [free(4000) + passage + free(4000) for _ in range(40)]
    tables = Path(shared_folder(spark)) / "tables"
    before = set(tables.glob("*"))
    found = remove_repeats(documents(spark, own))
    left = sum(f.stat().st_size for t in set(tables.glob("*")) - before for f in t.rglob("*.parquet"))
    assert left < sum(map(len, own)) / 5
    assert found.agg(F.sum("n_removed")).first()[0] >= 39 * len(passage)


def test_rows_with_one_id_or_none(spark):
    p = "this passage of more than fifty bytes stands in several rows "
    rows = [(1, p, None, None, 0), (1, p + "b", None, None, 0), (2, p, None, None, 0), (None, p + "c", None, None, 0), (None, p, None, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("old"))
    found = sorted(((r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect()), key=str)
    assert found == sorted([(1, p.encode()), (1, p.encode() + b"b"), (2, b""), (None, b"c"), (None, b"")], key=str)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_merged_transforms_name_equal_strings():
    import numpy as np

    rng = np.random.default_rng(1)
    block = rng.integers(1, 4, 120)
    shards = [np.concatenate([rng.integers(1, 4, n), block, [0]]).astype(np.uint8) for n in (30, 200, 1)]
    same = equal_strings(shards)
    strings = [bytes(np.resize(np.roll(s, -i), LENGTH)) for s in shards for i in range(len(s))]
    assert len(set(zip(strings, same.tolist()))) == len(set(strings)) == len(set(same.tolist()))
