"""Ranked search against a plain scoring of all documents."""

from __future__ import annotations

import math
import random
import re

import pytest
from farebox.llm import lexical_search
from farebox.llm.lexical_search import search_terms

from tests.llm.build import SCHEMA, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, rank string"
rng = random.Random(3)
WORDS = ["the", "The", "tHe-end", "é", "É", "ab", "abc", "bc", "a1", "漢字", "x_y", "\x00", "ﬁn", " wide", "o'clock"]
TEXTS = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 30))) for _ in range(150)] * 2 + [None, "", " - ", "the " * 60_000, "ab" * 50_000]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    told = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, length = sum(bool(t) for _, t in told), sum(len(t) for _, t in told)
    own = {}
    for item_id, text in items:
        own.setdefault(item_id, set()).update(terms(text))
    held = {w: sum(w in t for _, t in told) for w in set().union(*own.values())}
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for w, df in held.items()}
    found = []
    for item_id, words in own.items():
        scored = []
        for doc_id, t in told:
            m = 10 + 90 * len(t) * n_docs // length
            score = sum(weight[w] * (10**9 * t.count(w) // (1000 * t.count(w) + 8 * m)) for w in words if w in t)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("limits", [{}, {"ITEM_BYTES": 40, "ITEMS": 2, "DOCUMENTS": 7}], ids=["one scan", "several scans"])
def test_ranks_agree_with_plain_scoring(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    docs = documents(spark, TEXTS).union(spark.createDataFrame([(None, "é é abc", None, None, 1), (3, "é é abc", None, None, 1)], SCHEMA))
    items = [(1, "The end of ab"), (2, "É bc ab ab nowhere"), (2, "a1"), (3, None), (None, "漢字 fin"), (4, "x y"), (5, "- -"), (6, "the")]
    asked = spark.createDataFrame([(*item, "x") for item in items], ITEMS)
    found = search_terms(docs, asked, top=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == expected([*enumerate(TEXTS), (None, "é é abc"), (3, "é é abc")], items, 5)


def test_nothing_to_search(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert search_terms(docs.limit(0), items).count() == 0
    assert search_terms(docs, items.limit(0)).count() == 0
    assert search_terms(docs.limit(0), items.limit(0)).count() == 0
