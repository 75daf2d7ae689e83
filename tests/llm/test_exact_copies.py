"""Exact copies against a grouping in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial

from farebox.llm import exact_copies
from farebox.llm.exact_copies import drop_copies, mark_copies
from farebox.llm.hot_keys import join_hot
from farebox.llm.mixing import take_copies
from pyspark.sql import functions as F

from tests.llm.build import SCHEMA, documents

TEXTS = ["a b", "a  b", "a\tb", "a\n\r b", "ab", "", None, " ", "  ", "a\u00a0b", "a\u00a0 b", " a b", "é", "e\u0301", "x " * 50_000, "x  " * 50_000, "A b", "alone"]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (own[0], len(own), i == own[0]) for own in groups.values() for i in own}


def test_marks_agree_with_grouping_by_text(spark):
    marked = mark_copies(documents(spark, TEXTS * 3)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked} == expected(TEXTS * 3)


def test_marks_without_broadcasting_all_repeated_hashes(spark, monkeypatch):
    split = partial(join_hot, hot_keys=4)
    monkeypatch.setattr(exact_copies, "join_counted", split)
    texts = TEXTS * 2 + ["hot"] * 60
    marked = mark_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked} == expected(texts) and len(marked) == len(texts)


def test_columns_named_like_helpers_are_kept(spark):
    # Made-up values in columns that carry the names of helper columns.
    docs = documents(spark, ["a", "a ", "b"]).withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("_own", "_times", "_copy", "_hash", "_id", "_kept")})
    for kept in (drop_copies(docs), take_copies(docs)):
        assert kept.columns == docs.columns and kept.count() > 1
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in docs.columns[5:])


def test_texts_that_only_share_a_hash_stay_apart(spark):
    weak = lambda text: F.unhex(F.lpad(F.hex(F.length(text) % 3), 2, "0"))
    marked = mark_copies(documents(spark, TEXTS * 2), hash_of=weak).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked} == expected(TEXTS * 2)


def test_dropping_keeps_one_row_of_each_text_with_its_columns(spark):
    rows = [(3, "a", "de", "s", 1), (1, "a ", "fr", "t", 2), (1, "a ", "fr", "t", 2), (1, "b", "fr", None, 1), (None, "a ", "x", "y", 1), (None, "only", None, None, 4)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "_hash").withColumn("keep_id", F.lit(9))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted([(3, "a"), (1, "a "), (1, "b"), (None, "only")], key=str)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mark_copies(none).count() == 0 and drop_copies(none).count() == 0
