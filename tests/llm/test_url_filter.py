"""URL filter against a plain reading of the rules, and mined rules against counts by hand."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from farebox.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, mine_rules

RULES = (UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/"), UrlRule(BLOCK, "example.org", "/en/1"), UrlRule(BLOCK, "com", "/de/"))
URLS = [
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://Blog.EXAMPLE.org/en/2?x=/es/#y", "blog.example.org", "/en/2", "org/"),
    ("https://example.org/es/", "example.org", "/es/", "example.org/es/"),
    ("https://example.org/es", "example.org", "/es", "org/"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
    ("http://org", "org", "", None),
    ("http://a.com/de/x", "a.com", "/de/x", "com/de/"),
    ("http://a.com?/de/", "a.com", "", None),
    ("http://a.net/x://b.org/", "a.net", "/x://b.org/", None),
    ("x\n://a.org/\ny#z", "a.org", "/\ny", "org/"),
    ("HTTP://ÄB.Org/É", "Äb.org", "/É", "org/"),
    ("a.org/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_listed_rules_decide_by_the_longest_that_fits(spark):
    pages = spark.createDataFrame([(i, url, "old") for i, (url, *_) in enumerate(URLS)], "page_id long, url string, host string")
    rows = sorted(judge_urls(pages, RULES).collect())
    verdicts = {r.name: r.verdict for r in RULES}
    assert [(r.host, r.path, r.rule) for r in rows] == [(host, path, rule) for _, host, path, rule in URLS]
    assert all(r.verdict == verdicts[r.rule] and r.verdict_by == "listed" for r in rows if r.rule)
    assert all(r.verdict in (ALLOW, BLOCK) for r in rows)


def test_mined_rules_judge_what_no_listed_rule_fits(spark):
    urls = [f"http://shop{i}.com/de/casino" for i in range(30)] + [f"http://news{i}.org/read/story" for i in range(30)]
    pages = spark.createDataFrame(enumerate([*urls, "http://x.net/en/casino", "http://x.net/read/else", "http://x.net/other"]), "page_id long, url string")
    told = {r.url: (r.rule, r.verdict, r.verdict_by) for r in judge_urls(pages, RULES, default=ALLOW).collect()}
    assert told["http://x.net/en/casino"] == (None, BLOCK, "mined")
    assert told["http://x.net/read/else"] == (None, ALLOW, "mined")
    assert told["http://x.net/other"] == (None, ALLOW, "default")


def test_rules_keep_to_confidence_and_support(spark):
    rows = [(["a", "b"], BLOCK)] * 8 + [(["a"], ALLOW)] * 8 + [(["b"], BLOCK)] * 3 + [(["c"], BLOCK)]
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), min_support=0.1, min_confidence=0.8)
    assert [(r["tokens"], r["verdict"], r["confidence"]) for r in found] == [(["b"], BLOCK, 1.0)]  # a: half each; c: too rare; a and b: adds nothing
    assert found[0]["support"] == pytest.approx(11 / 20)


def test_words_deep_in_a_path_count(spark):
    deep = "/".join(f"level{i}" for i in range(30))
    urls = [f"http://a{i}.com/de/{deep}/casino" for i in range(20)] + [f"http://a{i}.org/{deep}/story" for i in range(20)]
    pages = spark.createDataFrame(enumerate([*urls, "http://x.net/casino", "http://x.net/story", "http://x.net/level3"]), "page_id long, url string")
    told = {r.url: (r.verdict, r.verdict_by) for r in judge_urls(pages, RULES).collect()}
    assert told["http://x.net/casino"] == (BLOCK, "mined")
    assert told["http://x.net/story"] == (ALLOW, "mined")
    assert told["http://x.net/level3"] == (ALLOW, "default")


def test_rules_agree_with_counts_of_all_combinations(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(300):
        tokens = [t for t in "abcde" if rng.random() < 0.5]
        tokens += ["f", "g"] * ("a" in tokens and "b" in tokens)  # f and g always together
        rows.append((tokens, BLOCK if len({"a", "c"} & set(tokens)) == 2 or rng.random() < 0.3 else ALLOW))
    expected: list[tuple] = []
    for n in range(1, 8):
        for tokens in combinations("abcdefg", n):
            verdicts = [v for own, v in rows if set(tokens) <= set(own)]
            for verdict in (ALLOW, BLOCK):
                sure = verdicts.count(verdict) / max(len(verdicts), 1)
                if verdicts.count(verdict) >= 15 and sure >= 0.7 and not any(v == verdict and c >= sure and set(t) <= set(tokens) for t, v, c in expected):
                    expected.append((tokens, verdict, sure))
    found = mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), min_support=0.05, min_confidence=0.7)
    assert len(expected) > 3 and any("f" in t for t, _, _ in expected)
    assert sorted((tuple(r["tokens"]), r["verdict"], r["confidence"]) for r in found) == sorted(expected)


def test_no_pages_and_no_labels(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, RULES).count() == 0
    assert judge_urls(spark.createDataFrame([(1, "http://a.b/c")], pages.schema), ()).first().verdict_by == "default"


def test_columns_named_like_helpers_are_kept(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "own", "also")], "page_id long, url string, _listed string, _mined string")
    assert judge_urls(pages, RULES).select("_listed", "_mined").first() == ("own", "also")
